from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorelake.llm.packing import (
    Piece,
    assemble_sequences,
    find_best_fit,
    pack_documents,
    pack_pieces,
)
from scorelake.llm.queries import get_tokenizer_path
from scorelake.llm.tokens import ID_TYPE, Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents

FRAGMENTS = [
    *" \n\t.,!'s1é  　\u0085日😀\x1f\x00",
    "  ",
    "word",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer(get_tokenizer_path()))


def ids_in(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_in, encoder.encode(pa.array(texts)))) == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(1, 60))
def test_best_fit_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_best_fit(
        [[None] * lengths.count(length) for length in range(61)], capacity
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )
    assert all(count <= lengths.count(length) for length, count in selected.items())


@pytest.mark.parametrize(("max_slack", "sequences"), [(4, 60), (100, 100)])
def test_splits_pieces_only_when_padding_exceeds_max_slack(max_slack, sequences):
    packed = list(
        pack_pieces(
            (Piece(doc_id, 0, 60, 60, bytes(240)) for doc_id in range(100)),
            100,
            max_slack,
            1000,
        )
    )
    assert len(packed) == sequences
    assert sum(piece.length for sequence in packed for piece in sequence) == 6000


def test_packing_round_trips_documents_with_minimal_padding(spark, tokenizer):
    generator = TextGenerator(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.text(generator.random.randint(1, 12)) for _ in range(600)),
        generator.text(400),
    ]
    pieces = pack_documents(
        make_documents(spark, texts, 2),
        get_tokenizer_path(),
        capacity=256,
        pool_size=200,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 256, pad_id=7).collect()
    }

    restored_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        assert piece.start == len(restored_ids[piece.doc_id])
        restored_ids[piece.doc_id] += ids_in(sequences[piece.sequence_id].ids)[
            piece.offset :
        ][: piece.length]
        sequence_lengths[piece.sequence_id] += piece.length
    assert restored_ids == {
        doc_id: [*tokenizer.encode(text or "").ids, 0]
        for doc_id, text in enumerate(texts)
    }
    assert all(
        ids_in(row.ids)[sequence_lengths[seq_id] :]
        == [7] * (256 - sequence_lengths[seq_id])
        for seq_id, row in sequences.items()
    )
    assert sum(sequence_lengths.values()) > 0.99 * 256 * len(sequences)
