"""Array representations of text batches and their words, so that tasks never loop over characters or words."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    sliding_uint64_view,
    hash_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

SPACE, NEWLINE = b" \n"

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BYTES = [bytes([value]) for value in range(256)]
_FOLD_CASE = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
_FOLD_CASE_AND_PUNCTUATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


def byte_class(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")
_SENTENCE_TERMINATORS = byte_class(b".!?")


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into slices of about ``max_bytes`` bytes."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with one value per range of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat ``dtype`` values and their offsets. Inverse of :func:`to_binary_column`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one buffer. Each is newline-terminated, and eight spaces pad the end."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow column, treating nulls as empty texts."""
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, offsets = from_binary_column(terminated, np.uint8)
        return cls(np.concatenate([data, np.full(8, SPACE, np.uint8)]), offsets)

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:] - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def line_offsets(self) -> np.ndarray:
        """Return the offsets of all lines. Each line includes its trailing newline."""
        return np.append(0, np.flatnonzero(self.data == NEWLINE) + 1)

    def sentence_offsets(self) -> np.ndarray:
        """Return the offsets of all sentences, which end at a newline or at ``.``, ``!`` or ``?`` followed by whitespace."""
        whitespace_positions = np.flatnonzero(self.data[: self.offsets[-1]] <= SPACE)
        is_sentence_end = (
            self.data[whitespace_positions] == NEWLINE
        ) | _SENTENCE_TERMINATORS[self.data[whitespace_positions - 1]]
        return np.append(0, whitespace_positions[is_sentence_end] + 1)

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of the given texts."""
        continuation_positions = np.flatnonzero(self.data & 0xC0 == 0x80)
        char_starts = self.starts - np.searchsorted(continuation_positions, self.starts)
        return (
            positions
            - np.searchsorted(continuation_positions, positions)
            - char_starts[text_indices]
        )


@dataclass(frozen=True)
class Words:
    """Tokenised texts: the span of each word in ``folded``, and the offsets of each text's words.

    ``folded`` is the lowercased text buffer, with every non-word byte replaced by a space.
    Folding preserves byte offsets, so positions in it are also valid in the original.
    """

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: Texts) -> Self:
        """Tokenise on ASCII whitespace, lowercasing only A to Z."""
        return cls._of(texts, _translate(texts.data, _FOLD_CASE))

    @classmethod
    def normalised(cls, texts: Texts) -> Self:
        """Tokenise into lowercased runs of letters, digits and combining marks in any script."""
        return cls._of(
            texts, _fold_non_ascii(_translate(texts.data, _FOLD_CASE_AND_PUNCTUATION))
        )

    @classmethod
    def _of(cls, texts: Texts, folded: np.ndarray) -> Self:
        boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(folded, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.folded, self.starts, self.ends - self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams within each list of values, returning the hashes and their per-list offsets."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    num_windows = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:num_windows].copy()
    for shift in range(1, ngram_size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + num_windows]
    return mix64(ngrams[concat_ranges(offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _fold_non_ascii(data: np.ndarray) -> np.ndarray:
    """Fold multi-byte UTF-8 characters in place, processing each distinct character once."""
    positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[positions] >= 0xE0).astype(np.uint64) + (data[positions] >= 0xF0)
    unique_codes, inverse = np.unique(
        sliding_uint64_view(data)[positions] & ((1 << 8 * widths) - 1),
        return_inverse=True,
    )
    encoded_chars = (
        code.to_bytes(4, "little").rstrip(b"\0") for code in unique_codes.tolist()
    )
    folded = (
        np.array([_fold_character(char_bytes) for char_bytes in encoded_chars], "S4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    for byte_index in range(4):
        has_byte = widths > byte_index
        data[positions[has_byte] + byte_index] = folded[inverse[has_byte], byte_index]
    return data


def _fold_character(char_bytes: bytes) -> bytes:
    """Replace a non-word character with spaces, or lowercase it if that keeps its byte length. Invalid UTF-8 is unchanged."""
    try:
        character = char_bytes.decode()
    except UnicodeDecodeError:
        return char_bytes
    if unicodedata.category(character)[0] not in "LMN":
        return b" " * len(char_bytes)
    lower = character.lower().encode()
    return lower if len(lower) == len(char_bytes) else char_bytes
