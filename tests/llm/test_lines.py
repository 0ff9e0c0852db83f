from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm import bands, lines, variants
from scorelake.llm.arrays import lengths_to_offsets
from scorelake.llm.edits import (
    BigramCounts,
    are_similar,
    edit_distance,
    is_similar,
    char_histograms,
    letters_fit,
)
from scorelake.llm.lines import remove_repeated_lines
from scorelake.llm.simhash import (
    BLOCKS,
    MAX_HAMMING_DISTANCE,
    find_candidate_indices,
    compute_simhashes,
    may_have_candidate,
)
from scorelake.llm.sketches import NUM_BANDS, Bitmaps, compute_bitmaps
from scorelake.llm.tasks import to_record_batch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    reference_components,
    tokenize_normalized,
)
from tests.support import (
    capture_spark_events,
    collect_sorted_rows,
    count_shuffle_write_rows,
)


def compute_fingerprints(texts):
    lengths = np.array([len(text.encode()) for text in texts])
    return compute_simhashes(
        np.frombuffer("".join(texts).encode() + bytes(8), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )


def are_candidates(first, second):
    diff_bits = [a ^ b for a, b in zip(first, second, strict=True)]
    matching_blocks = sum(not diff_bits[half] & mask for half, mask in BLOCKS)
    return (
        matching_blocks >= 2
        and sum(map(int.bit_count, diff_bits)) <= MAX_HAMMING_DISTANCE
    )


def brute_force_deduplicate_lines(texts):
    lines_by_doc = [
        [line + "\n" for line in (text or "").split("\n")] for text in texts
    ]
    all_lines = [
        (doc_id, line, " ".join(tokenize_normalized(line)))
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for line in doc_lines
    ]
    normalized = [line for _, _, line in all_lines]
    edges = [
        (a, b)
        for a, b in combinations(range(len(all_lines)), 2)
        if normalized[a]
        and 5 * abs(len(normalized[a]) - len(normalized[b]))
        <= max(len(normalized[a]), len(normalized[b]))
        if 5 * edit_distance(normalized[a], normalized[b])
        <= max(len(normalized[a]), len(normalized[b]))
    ]
    deduplicated = [[] for _ in texts]
    for index, root in enumerate(reference_components(len(all_lines), edges)):
        deduplicated[all_lines[index][0]].append(
            all_lines[index][1] if index == root else ""
        )
    return [
        text and "".join(doc_lines[:-1]) + doc_lines[-1][:-1]
        for text, doc_lines in zip(texts, deduplicated, strict=True)
    ]


def make_corpus():
    generator = TextGenerator(5)
    footer = generator.line(3)
    originals = [generator.text() for _ in range(12)]
    edited = [generator.edited(text, 3) for text in originals * 3]
    with_footer = [
        f"{generator.sentence()}\n\n{generator.edited(footer, i % 3)}"
        for i in range(120)
    ]
    return [*EDGE_CASE_TEXTS, *edited, *originals, *with_footer, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("crowded", [False, True])
def test_line_deduplication_matches_brute_force(spark, monkeypatch, crowded):
    if crowded:
        for name, value in {"BLOCK_LINES": 5, "TILE_LINES": 16, "_SAMPLED": 1}.items():
            monkeypatch.setattr(lines, name, value)
        for name, value in {
            "WAVE_BYTES": 2 << 20,
            "TILE_LINES": 48,
            "_SAMPLED": 1,
        }.items():
            monkeypatch.setattr(variants, name, value)
    texts = make_corpus()
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_lines(make_documents(spark, texts))
        )
    ] == brute_force_deduplicate_lines(texts)


def corrupt_line(generator, line, num_edits, kind):
    """The line with at most so many edits, which are made up for the test."""
    noise = "".join(generator.random.choices("chjqwxy", k=num_edits))
    position = generator.random.randrange(len(line) - num_edits)
    if kind == "stretch":
        return line[:position] + noise + line[position + num_edits :]
    if kind == "shift":
        return line[num_edits // 2 :] + noise[num_edits // 2 :]
    characters = list(line)
    for position, new_char in zip(
        generator.random.sample(range(len(line)), num_edits), noise, strict=True
    ):
        characters[position] = generator.random.choice(
            [new_char, "", line[position] + new_char]
        )
    return "".join(characters)


def test_recall_is_high_across_line_lengths_and_similarities(spark):
    generator, texts, cases = TextGenerator(7), [], []
    for length, percent, kind in product(
        (15, 60, 250, 1000), (80, 85, 90, 95), ("stretch", "shift", "scattered")
    ):
        for _ in range(40):
            line = (
                " ".join(generator.random.choices(generator.vocabulary, k=length))[
                    : length - 1
                ]
                + "s"
            )
            variant = " ".join(
                corrupt_line(
                    generator, line, max(length * (100 - percent) // 100, 1), kind
                ).split()
            )
            if 5 * edit_distance(line, variant) <= max(len(line), len(variant)):
                texts += [line, variant]
                cases.append((length, percent, kind))

    rows = collect_sorted_by_id(remove_repeated_lines(make_documents(spark, texts)))
    missed = Counter(
        case for case, row in zip(cases, rows[1::2], strict=True) if row.text
    )
    assert len(cases) > 1800 and missed.total() <= 0.01 * len(cases)
    assert all(
        missed[case] <= 0.1 * num_pairs for case, num_pairs in Counter(cases).items()
    )


def test_ignores_case_and_punctuation_and_reports_code_point_offsets(spark):
    rows = collect_sorted_by_id(
        remove_repeated_lines(
            make_documents(spark, ["Süß, oder?\n---", "😀 new\nSÜß  “oder”\n---"])
        )
    )
    assert [(row.text, row.removed) for row in rows] == [
        ("Süß, oder?\n---", []),
        ("😀 new\n---", [(6, 18)]),
    ]


def test_fingerprints_at_hamming_distance_eight_are_always_candidates():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=(2, 500), dtype=np.uint64)
    flip_masks = (
        np.packbits(rng.random((500, 128)).argsort(axis=1) < 8, axis=1)
        .view(np.uint64)
        .T
    )
    assert all(
        find_candidate_indices(fingerprints ^ flip_masks, fingerprints[:, row]).tolist()
        == [row]
        for row in range(500)
    )

    # The last 100 original fingerprints have no match, while the first has 50,000 exact duplicates.
    rows = np.hstack(
        [
            fingerprints,
            (fingerprints ^ flip_masks)[:, :400],
            np.tile(fingerprints[:, :1], 50_000),
        ]
    )
    has_candidate = may_have_candidate(
        np.zeros(rows.shape[1], np.int64), rows, searched=np.full(rows.shape[1], -1)
    )
    assert np.flatnonzero(~has_candidate).tolist() == list(range(400, 500))


def test_simhash_usually_matches_forty_word_lines_with_one_typo():
    generator = TextGenerator(6)
    originals = [" ".join(generator.words(40)) for _ in range(300)]
    with_typos = [line[:100] + "x" + line[101:] for line in originals]
    assert (
        np.mean(
            list(
                map(
                    are_candidates,
                    compute_fingerprints(originals).T.tolist(),
                    compute_fingerprints(with_typos).T.tolist(),
                )
            )
        )
        > 0.9
    )


@settings(deadline=None)
@given(
    st.text("abé", max_size=90),
    st.text("abé", max_size=12),
    st.integers(0, 90),
    st.integers(0, 12),
)
def test_edit_distance_matches_full_dp_table(first, inserted, position, num_deleted):
    second = (first[:position] + inserted + first[position + num_deleted :]).replace(
        "aéa", "b"
    )
    row = list(range(len(second) + 1))
    for row_index, first_char in enumerate(first, 1):
        prev_row, row = row, [row_index]
        for column, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[column] + (first_char != second_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(first, second) == row[-1]
    assert is_similar(first, second, 80) == (
        5 * row[-1] <= max(len(first), len(second))
    )


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_vectorized_similarity_matches_scalar_similarity(percent):
    generator = TextGenerator(8)
    pairs = [("", ""), ("", "a")]
    for length in [*range(2, 200), 63, 64, 65, 128, 129] * 4 + [900]:
        line = "".join(generator.random.choices("abé😀 ", k=length))
        pairs.append(
            (
                line,
                corrupt_line(
                    generator,
                    line,
                    min(length * (100 - percent) // 90, length - 1),
                    "scattered",
                ),
            )
        )
    expected = [is_similar(*pair, percent) for pair in pairs]
    assert are_similar(*np.array(pairs, object).T, percent).tolist() == expected
    assert 20 < sum(expected) < len(pairs) - 20


def test_bitmaps_yield_each_candidate_pair_in_a_bucket_once():
    generator = TextGenerator(9)
    rng = np.random.default_rng(1)
    originals = [" ".join(generator.words(count)) for count in range(8, 28)]
    texts = [generator.edited(line, 4) for line in originals * 300]
    bitmaps = Bitmaps(compute_bitmaps(texts, 1), np.array(list(map(len, texts))), 1, 80)
    buckets = rng.integers(-4, 4, len(texts)) << 23
    groups = rng.integers(9, size=len(texts))

    left, right = np.nonzero(
        np.triu((buckets[:, None] == buckets) & (groups[:, None] != groups))
    )
    expected = (left << 32 | right)[
        bitmaps.lengths_fit(left, right) & bitmaps.overlap(left, right)
    ]
    actual = [
        np.minimum(*pair) << 32 | np.maximum(*pair)
        for pair in bitmaps.candidates(buckets, groups)
    ]
    assert len(expected) > 1000 and np.array_equal(
        np.sort(np.concatenate(actual)), expected
    )


def test_band_shuffle_is_batched_and_bucket_splitting_preserves_links(
    spark, monkeypatch, tmp_path
):
    generator = TextGenerator(10)
    texts = [
        " ".join(generator.random.choices(generator.vocabulary, k=20))
        for _ in range(3000)
    ]
    texts += [
        corrupt_line(generator, line, len(line) // 6, "scattered")
        for line in texts[:100]
    ]
    lines_df = make_documents(spark, texts).selectExpr(
        "xxhash64(doc_id) AS id", "doc_id AS group", "text AS line"
    )
    links_by_run = []

    def collect_links():
        links_by_run.append(
            collect_sorted_rows(variants.link_variants(lines_df, lambda df: df, 80))
        )

    assert (
        count_shuffle_write_rows(
            capture_spark_events(spark, collect_links, tmp_path / "log")
        )
        < NUM_BANDS * len(texts) / 4
    )
    for name, value in {"SEARCHED_LINES": 1.5, "_SAMPLED": 1}.items():
        monkeypatch.setattr(variants, name, value)
    collect_links()
    assert (
        links_by_run[0] == links_by_run[1]
        and len({group for group, _ in links_by_run[0]}) > 190
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abé😀 ", max_size=12), min_size=1, max_size=8),
    st.integers(0, 100),
    st.sampled_from([1, 60]),
)
def test_bigram_filter_has_no_false_negatives(fragments, percent, repeats):
    texts = np.array(
        [
            prefix + fragment * repeats
            for fragment in fragments
            for prefix in ("", fragments[0])
        ],
        object,
    )
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    similar = [
        is_similar(*pair, percent)
        for pair in zip(texts[left], texts[right], strict=True)
    ]
    assert BigramCounts(texts).may_be_similar(left, right, percent)[similar].all()


def test_repetitive_lines_are_rarely_aligned_with_unrelated_lines(monkeypatch):
    generator = TextGenerator(11)
    alignment_results = []
    repetitive_lines = [
        "".join(f"{word} " * 300 for word in generator.words(3))[:1500]
        for _ in range(60)
    ]
    texts = [
        *repetitive_lines,
        *(" ".join(generator.words(400))[:1500] for _ in range(400)),
    ]
    texts.append(corrupt_line(generator, texts[-1], 150, "scattered"))
    ids = np.arange(len(texts))
    bitmap_batch = pa.concat_batches(
        list(
            variants._emit_line_bitmaps(
                [to_record_batch(id=ids, group=ids, line=pa.array(texts))], 80
            )
        )
    )

    def spy_are_similar(left_texts, right_texts, percent):
        alignment_results.extend(
            similar := are_similar(left_texts, right_texts, percent)
        )
        return similar

    monkeypatch.setattr(variants, "are_similar", spy_are_similar)
    links = variants._verify_candidates(
        bitmap_batch.append_column("tile", pa.array([0] * len(bitmap_batch))), 80
    )
    assert bitmap_batch["id"][-1] in links["line_a"]
    assert alignment_results.count(False) < 50


def make_single_tile(texts, level):
    ids = np.arange(len(texts))
    bitmap_batch = pa.concat_batches(
        list(
            variants._emit_line_bitmaps(
                [to_record_batch(id=ids, group=ids, line=pa.array(texts))], 80
            )
        )
    )
    bitmap_batch = bitmap_batch.filter(bitmap_batch["level"].to_numpy() == level)
    return bitmap_batch.append_column("tile", pa.array([0] * len(bitmap_batch)))


def test_near_duplicate_cluster_needs_about_one_alignment_per_line(monkeypatch):
    generator, aligned_texts = TextGenerator(12), []
    original = " ".join(generator.words(100))[:400]
    tile = make_single_tile(
        [corrupt_line(generator, original, 20, "scattered") for _ in range(200)],
        level=3,
    )

    def spy_are_similar(left_texts, right_texts, percent):
        aligned_texts.extend(left_texts)
        return are_similar(left_texts, right_texts, percent)

    monkeypatch.setattr(variants, "are_similar", spy_are_similar)
    assert (
        variants._verify_candidates(tile, 80)["line_b"].to_pylist()
        == [tile["id"][0].as_py()] * 199
    )
    assert len(aligned_texts) < 2 * len(tile)


def test_long_lines_sharing_a_passage_use_vectorized_alignment(monkeypatch):
    generator = TextGenerator(13)
    passage = " ".join(generator.words(150))[:500]
    texts = [
        passage.join(
            " ".join(generator.words(generator.random.randint(1, 18))) for _ in range(2)
        )
        for _ in range(24)
    ]
    pairs = list(combinations(texts, 2))
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]

    monkeypatch.setattr(
        "scorelake.llm.edits.is_similar",
        lambda *_: pytest.fail("a pair was aligned by itself"),
    )
    assert are_similar(*np.array(pairs, object).T, 80).tolist() == expected
    assert 20 < sum(expected) < len(pairs) - 20


@pytest.mark.parametrize("length", [5, 64, 65, 320, 700])
def test_edit_limit_is_exact_at_both_ends_of_a_line(length):
    line = "".join(TextGenerator(14).random.choices("abé😀 ", k=length))
    max_edits = length // 5
    pairs = [
        (line, edited)
        for count in (max_edits, max_edits + 1)
        for edited in (
            line[count:],
            line[:-count],
            "x" * count + line[count:],
            line[:-count] + "x" * count,
        )
    ]
    shifts = (max_edits // 2, max_edits // 2 + 1)
    pairs += [
        (line, shifted)
        for shift in shifts
        for shifted in (line[shift:] + "x" * shift, ("x" * shift + line)[:length])
    ]
    expected = [edit_distance(*pair) <= max_edits for pair in pairs]
    assert expected[:8] == [True] * 4 + [False] * 4
    assert are_similar(*np.array(pairs * 8, object).T, 80).tolist() == expected * 8


@settings(deadline=None)
@given(
    st.lists(st.text("abé😀 ", max_size=12), min_size=1, max_size=8),
    st.integers(0, 100),
    st.sampled_from([1, 64]),
)
def test_char_histogram_filter_has_no_false_negatives(fragments, percent, repeats):
    texts = np.array(
        [
            prefix + fragment * repeats
            for fragment in fragments
            for prefix in ("", fragments[0])
        ],
        object,
    )
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    similar = [
        is_similar(*pair, percent)
        for pair in zip(texts[left], texts[right], strict=True)
    ]
    assert letters_fit(
        char_histograms(texts), np.array(list(map(len, texts))), left, right, percent
    )[similar].all()


def test_repetitive_lines_produce_few_false_positive_candidates():
    generator = TextGenerator(15)
    repetitive_lines = [
        "".join(f"{word} " * 150 for word in generator.words(3))[:800]
        for _ in range(60)
    ]
    texts = [
        *repetitive_lines,
        *(" ".join(generator.words(250))[:800] for _ in range(400)),
    ]
    texts.append(corrupt_line(generator, texts[-1], 80, "scattered"))
    ids = np.arange(len(texts))
    sketches = pa.Table.from_batches(
        bands.sketch_lines(
            [to_record_batch(id=ids, group=ids, line=pa.array(texts))], [4], 80
        )
    )
    candidate_ids = set(
        bands.find_candidates(sketches, 80)["line_id"].to_pylist()
    ) - set(range(len(repetitive_lines)))
    assert candidate_ids >= set(ids[-2:]) and len(candidate_ids) < 20


def test_merges_buckets_of_a_cluster_even_when_false_positives_chain_all_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(variants, "TILE_LINES", 30)
    clusters = [set(range(first_id, first_id + 20)) for first_id in range(0, 400, 20)]
    buckets = [
        cluster - {excluded_id}
        for cluster in clusters
        for excluded_id in sorted(cluster)[:5]
    ]
    buckets += [{last_id, last_id + 1} for last_id in range(19, 399, 20)]
    members = [(bucket, id_) for bucket, ids in enumerate(buckets) for id_ in ids]
    merged = {}
    for bucket, id_ in variants._merge_buckets(
        spark.createDataFrame(members, "bucket long, id long")
    ).collect():
        merged.setdefault(bucket, set()).add(id_)
    assert all(
        any(ids <= merged_ids for merged_ids in merged.values()) for ids in buckets
    )
    assert sum(map(len, merged.values())) < len(members) / 2


@pytest.mark.parametrize(
    ("level", "length"), [(0, 50), (2, 200), (3, 500), (4, 900), (0, 9000)]
)
@pytest.mark.parametrize("percent", [60, 80, 100])
def test_large_bucket_yields_each_candidate_pair_once_in_few_passes(
    monkeypatch, level, length, percent
):
    generator, passes = TextGenerator(16), []
    originals = [
        " ".join(generator.words(length // 3))[: length - i % 20] for i in range(50)
    ]
    texts = [
        corrupt_line(generator, line, len(line) // 8, "scattered")
        for line in originals * 10
    ] + originals * 2
    bitmaps = Bitmaps(
        compute_bitmaps(texts, level), np.array(list(map(len, texts))), level, percent
    )
    left, right = np.triu_indices(len(texts), 1)
    expected = (left << 32 | right)[
        bitmaps.lengths_fit(left, right) & bitmaps.overlap(left, right)
    ]

    original_share_enough = Bitmaps._share_enough
    monkeypatch.setattr(
        Bitmaps,
        "_share_enough",
        lambda *args: passes.append(1) or original_share_enough(*args),
    )
    pairs = bitmaps.candidates(np.zeros(len(texts), np.int64), np.arange(len(texts)))
    actual = np.concatenate(
        [np.minimum(*pair) << 32 | np.maximum(*pair) for pair in pairs]
    )
    assert len(expected) > 0 and np.array_equal(np.sort(actual), expected)
    assert len(passes) < len(texts) / 5


def test_bigram_filter_skips_already_connected_lines(monkeypatch):
    generator = TextGenerator(17)
    batch_sizes = []
    original_may_be_similar = BigramCounts.may_be_similar
    original = " ".join(generator.words(100))[:400]
    tile = make_single_tile(
        [corrupt_line(generator, original, 20, "scattered") for _ in range(2000)],
        level=3,
    )

    def spy_may_be_similar(bigrams, left, right, percent):
        batch_sizes.append(len(left))
        return original_may_be_similar(bigrams, left, right, percent)

    monkeypatch.setattr(BigramCounts, "may_be_similar", spy_may_be_similar)
    assert len(variants._verify_candidates(tile, 80)) == len(tile) - 1
    assert sum(batch_sizes) < len(tile) ** 2 / 6
