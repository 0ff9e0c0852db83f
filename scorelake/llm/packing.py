"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Each document is split into as many full sequences as possible, and its remainder is buffered in a pool.
Each further sequence takes the longest buffered piece plus the combination of other pieces that leaves
the least slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002). A pool of a few thousand pieces almost
always contains an exact fit, so each partition is packed independently and no tokens are shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence, Sized
from itertools import chain, islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.tasks import Batches
from scorelake.llm.texts import split_batches
from scorelake.llm.tokens import ID_TYPE, Encoder, read_tokenizer

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_ENCODE_BATCH_BYTES = 2 << 20
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> Self:
        """Return the slice of ``length`` tokens starting at ``offset``."""
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return self._replace(start=self.start + offset, length=length, ids=ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 4,
    pool_size: int = 16_384,
) -> DataFrame:
    """Tokenise documents, split them into pieces, and pack those into sequences of at most ``capacity`` tokens.

    Every row is packed, including duplicates and rows with a null ``doc_id``. A null or empty text yields only
    ``end_id``, and invalid UTF-8 is replaced. The output is deterministic for a given partitioning.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Path to a byte-level BPE tokenizer in the format of the ``tokenizers`` library.
        capacity: Maximum sequence length in tokens.
        end_id: Token id appended to each document.
        max_slack: If the best fit leaves more unused tokens than this, another piece is split to fill the gap.
        pool_size: Number of pieces to buffer before packing. Only a pool's last sequence can exceed ``max_slack``.

    Returns:
        One row per piece: ``doc_id``; ``start``, its token offset in the document; ``length``;
        ``doc_tokens``; ``sequence_id``; ``offset`` in that sequence; and ``ids``, as little-endian 32-bit integers.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack not negative")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    end_token = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Batches) -> Batches:
        batches = split_batches(batches, _ENCODE_BATCH_BYTES)
        if (first_batch := next(batches, None)) is not None:
            pa.default_memory_pool().release_unused()
            documents = _tokenize_documents(
                chain([first_batch], batches),
                Encoder(tokenizer_broadcast.value),
                end_token,
            )
            sequences = pack_pieces(documents, capacity, max_slack, pool_size)
            yield from _to_record_batches(
                sequences, first_id=first_batch["part"][0].as_py() << 32
            )

    text = F.make_valid_utf8("text").alias("text")
    sorted_docs = docs.select(F.col("doc_id").cast("long"), text).sortWithinPartitions(
        "doc_id", "text"
    )
    schema = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
    return sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``capacity`` and the ``lengths`` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def pack_pieces(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_size: int
) -> Iterator[list[Piece]]:
    """Yield packed sequences that together contain every document token exactly once."""
    pool = []
    for document in documents:
        remainder = document.length % capacity
        for offset in range(0, document.length - remainder, capacity):
            yield [document.part(offset, capacity)]
        if remainder:
            pool.append(document.part(document.length - remainder, remainder))
        if len(pool) >= pool_size:
            yield from _pack_pool(pool, capacity, max_slack)
            pool = []
    yield from _pack_pool(pool, capacity, max_slack)


def find_best_fit(
    pieces_by_length: Sequence[Sized], remaining_capacity: int
) -> Counter[int]:
    """Return how many pieces of each length best fill ``remaining_capacity`` without exceeding it.

    Solves subset sum with a bitset: bit ``n`` of ``reachable`` is set if a subset of the pieces seen so far
    sums to ``n``. Long pieces are tried first, which saves the short ones for smaller gaps.
    """
    reachable = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length in range(remaining_capacity, 0, -1):
        if pieces_by_length[length]:
            for _ in range(
                min(len(pieces_by_length[length]), remaining_capacity // length)
            ):
                history.append((length, reachable))
                reachable |= (reachable << length) & capacity_mask
            if reachable >> remaining_capacity:
                break

    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, previous_reachable in reversed(history):
        if not previous_reachable >> total & 1:
            selected_counts[length] += 1
            total -= length
    return selected_counts


def _pack_pool(
    pool: list[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    pieces_by_length: list[list[Piece]] = [[] for _ in range(capacity)]
    for piece in pool:
        pieces_by_length[piece.length].append(piece)

    for max_length in range(capacity - 1, 0, -1):
        while pieces_by_length[max_length]:
            sequence = [pieces_by_length[max_length].pop()]
            sequence += [
                pieces_by_length[length].pop()
                for length in find_best_fit(
                    pieces_by_length, capacity - max_length
                ).elements()
            ]
            slack = capacity - sum(piece.length for piece in sequence)
            if slack > max_slack and (
                split_candidates := next(
                    filter(None, pieces_by_length[max_length:slack:-1]), None
                )
            ):
                piece_to_split = split_candidates.pop()
                sequence.append(piece_to_split.part(0, slack))
                pieces_by_length[piece_to_split.length - slack].append(
                    piece_to_split.part(slack, piece_to_split.length - slack)
                )
            yield sequence


def _tokenize_documents(
    batches: Batches, encoder: Encoder, end_token: bytes
) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
        ):
            length = len(ids) // ID_TYPE.itemsize + 1
            yield Piece(doc_id, 0, length, length, ids + end_token)


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
            offset += piece.length


def _to_record_batches(sequences: Iterable[list[Piece]], first_id: int) -> Batches:
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    piece_rows = _iter_piece_rows(sequences, first_id)
    while rows := list(islice(piece_rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], schema=schema
        )
