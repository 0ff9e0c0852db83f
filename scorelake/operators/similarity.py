"""Detect students with suspiciously similar incorrect answers.

A sheet is the set of incorrect final answers (mistakes) that one student gave in one test. Correct
answers are not evidence of copying, and neither are a few shared mistakes, so short sheets are ignored.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.id_sets import id_bit, id_block
from scorelake.functions.predicates import all_not_null
from scorelake.operators.components import find_connected_components
from scorelake.operators.frames import union_by_name
from scorelake.operators.joins import tiled_join, lookup
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.schemas import ATTEMPT_KEY
from scorelake.session import checkpoint

MIN_MISTAKES = 5
MIN_SIMILARITY = Fraction(4, 5)

# Identifies a sheet's content within its test by a 128-bit hash.
_CONTENT_KEY = ("test_id", "hash_1", "hash_2")

_BUCKET_KEY = ("test_id", "signature")

# Per-sheet summary used to prune candidate pairs. Each mistake flips one of the 64 bits of ``parity``.
_PREFILTER_COLUMNS = ("length", "parity")

# A signature combines one mistake, plus one more for each threshold that the sheet's length is below.
# Longer signatures yield fewer false positives, but a long sheet would generate too many of them.
_SIGNATURE_DEPTH_THRESHOLDS = (80, 40, 25)

# Maximum number of sheets per exact signature bucket. Larger buckets fall back to MinHash LSH bands.
CROWD = 256

# Probability that the MinHash bands miss a pair that is exactly at the similarity threshold.
_FALSE_NEGATIVE_RATE = 0.01


def matching_groups(interactions: DataFrame) -> DataFrame:
    """Group students who are linked, directly or transitively, by identical sheets.

    Each student is linked only to the sheet's representative (``first_holder``), which yields the
    same connected components as linking all pairs.
    """
    sheets = checkpoint(_fingerprint_answer_sheets(_extract_mistakes(interactions)))
    duplicate_sheets = (
        _deduplicate_answer_sheets(sheets)
        .filter("holders > 1")
        .select(*_CONTENT_KEY, "first_holder")
    )
    edges = checkpoint(
        lookup(sheets, duplicate_sheets, _CONTENT_KEY).select(
            "student_id", "first_holder"
        )
    )

    members = find_connected_components(edges).toDF("student_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    match_counts = edges.groupBy("student_id").agg(F.count("*").alias("matched_tests"))
    return lookup(members, group_sizes, "group_id").join(match_counts, "student_id")


def similar_sheets(interactions: DataFrame) -> DataFrame:
    """Return the pairs of students whose sheets for the same test have a Jaccard similarity of at least 0.8.

    Identical sheets are deduplicated first, and only sheets that share a signature are compared. The
    search is exact unless a signature bucket exceeds ``CROWD`` sheets. For pairs that share only such
    oversized buckets, recall is at least 99%, at a cost far below that of an all-pairs comparison.
    """
    mistakes = checkpoint(_extract_mistakes(interactions))
    sheets = checkpoint(_fingerprint_answer_sheets(mistakes))
    distinct_sheets = _deduplicate_answer_sheets(sheets)

    representatives = distinct_sheets.select(
        "test_id", F.col("first_holder").alias("student_id"), *_PREFILTER_COLUMNS
    )
    near_duplicates = _find_similar_distinct_sheets(
        checkpoint(lookup(mistakes, representatives, ATTEMPT_KEY))
    )
    exact_duplicates = distinct_sheets.filter("holders > 1").select(
        "test_id",
        F.col("first_holder").alias("original_a"),
        F.col("first_holder").alias("original_b"),
        F.col("length").alias("shared_mistakes"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = checkpoint(union_by_name([near_duplicates, exact_duplicates]))

    members = checkpoint(
        lookup(sheets, distinct_sheets, _CONTENT_KEY).select(
            "test_id", "first_holder", "student_id"
        )
    )
    for side in "ab":
        side_members = members.toDF("test_id", f"original_{side}", f"holder_{side}")
        pairs = tiled_join(pairs, side_members, ["test_id", f"original_{side}"])
    return pairs.filter("original_a != original_b OR holder_a < holder_b").select(
        "test_id",
        F.least("holder_a", "holder_b").alias("student_a"),
        F.greatest("holder_a", "holder_b").alias("student_b"),
        "shared_mistakes",
        "similarity",
    )


def _extract_mistakes(interactions: DataFrame) -> DataFrame:
    incorrect = interactions.filter(
        all_not_null("final_answer_option") & ~F.col("is_correct")
    )
    selected_options = incorrect.select(
        *ATTEMPT_KEY, "question_id", F.col("final_answer_option").alias("option")
    )
    return selected_options.withColumn("mistake", F.xxhash64("question_id", "option"))


def _fingerprint_answer_sheets(mistakes: DataFrame) -> DataFrame:
    """Compute each sheet's prefilter columns and content hash. XOR is order-independent, so no sheet is collected."""
    return (
        mistakes.groupBy(*ATTEMPT_KEY)
        .agg(
            F.count("*").alias("length"),
            F.bit_xor(id_bit("mistake")).alias("parity"),
            F.bit_xor("mistake").alias("hash_1"),
            F.bit_xor(F.xxhash64("option", "question_id")).alias("hash_2"),
        )
        .filter(F.col("length") >= MIN_MISTAKES)
    )


def _deduplicate_answer_sheets(sheets: DataFrame) -> DataFrame:
    """Return each test's distinct sheets, with a representative (``first_holder``) and student count (``holders``)."""
    aggregates = (
        F.min("student_id").alias("first_holder"),
        F.count("*").alias("holders"),
    )
    return sheets.groupBy(*_CONTENT_KEY, *_PREFILTER_COLUMNS).agg(*aggregates)


def _find_similar_distinct_sheets(mistakes: DataFrame) -> DataFrame:
    """Find similar pairs among deduplicated sheets, given their mistakes and prefilter columns.

    Sheets are compared in blocks of at most 64 questions, which bounds array size regardless of sheet length.
    """
    entries = F.collect_list(F.concat_ws(":", "question_id", "option"))
    blocks = mistakes.groupBy("test_id", id_block("question_id"), "student_id").agg(
        entries
    )
    blocks_a, blocks_b = (
        blocks.toDF("test_id", "page", f"original_{side}", f"entries_{side}")
        for side in "ab"
    )
    candidates = lookup(
        _generate_candidate_pairs(mistakes), blocks_a, ["test_id", "original_a"]
    )
    candidates = lookup(candidates, blocks_b, ["test_id", "original_b", "page"])

    pair_key = ("test_id", "original_a", "original_b")
    intersection_size = F.col("shared_mistakes")
    union_size = F.col("length_a") + F.col("length_b") - intersection_size
    return (
        candidates.groupBy(*pair_key, "length_a", "length_b")
        .agg(
            F.sum(F.size(F.array_intersect("entries_a", "entries_b"))).alias(
                "shared_mistakes"
            )
        )
        .filter(_meets_similarity_threshold(intersection_size, union_size))
        .select(
            *pair_key,
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _generate_candidate_pairs(mistakes: DataFrame) -> DataFrame:
    """Generate the pairs of sheets that share a signature and pass the length and parity prefilters.

    The length difference and the Hamming distance between parities are both lower bounds on the size
    of two sheets' symmetric difference. This prunes nearly all false positives within the join,
    before any pair is shuffled.
    """
    bucketed = checkpoint(
        _buckets(mistakes).select(*_BUCKET_KEY, "student_id", *_PREFILTER_COLUMNS)
    )
    sides = (
        bucketed.toDF(
            *_BUCKET_KEY, f"original_{side}", f"length_{side}", f"parity_{side}"
        )
        for side in "ab"
    )

    length_a = F.col("length_a")
    length_b = F.col("length_b")
    min_distance = F.greatest(
        F.abs(length_a - length_b),
        F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))),
    )
    may_be_similar = _meets_similarity_threshold(
        length_a + length_b - min_distance, length_a + length_b + min_distance
    )
    return (
        tiled_join(*sides, _BUCKET_KEY)
        .filter((F.col("original_a") < F.col("original_b")) & may_be_similar)
        .select("test_id", "original_a", "original_b", length_a, length_b)
        .distinct()
    )


def _buckets(mistakes: DataFrame) -> DataFrame:
    """Assign sheets to buckets by shared prefix signature, falling back to MinHash bands for oversized buckets."""

    def drop_singleton_buckets(signatures: DataFrame) -> DataFrame:
        signatures = checkpoint(signatures)
        return lookup(
            signatures,
            signatures.groupBy(*_BUCKET_KEY).count().filter("count > 1"),
            _BUCKET_KEY,
        )

    exact_buckets = checkpoint(
        drop_singleton_buckets(_compute_prefix_signatures(mistakes))
    )
    fallback_attempts = exact_buckets.filter(F.col("count") > CROWD).select(
        *ATTEMPT_KEY
    )
    if fallback_attempts.isEmpty():
        return exact_buckets
    bands = _compute_minhash_bands(
        lookup(mistakes, fallback_attempts.distinct(), ATTEMPT_KEY, "left_semi")
    )
    return exact_buckets.filter(F.col("count") <= CROWD).unionByName(
        drop_singleton_buckets(bands)
    )


def _compute_minhash_bands(mistakes: DataFrame) -> DataFrame:
    """Compute MinHash LSH band signatures for each sheet.

    Each tripling of a test's sheet count adds one row per band, and the number of bands grows to
    maintain the target false negative rate.
    """
    sheets = checkpoint(
        mistakes.groupBy(*ATTEMPT_KEY, *_PREFILTER_COLUMNS).agg(
            F.collect_list("mistake").alias("mistakes")
        )
    )
    rows_per_band = F.ceil(F.log(3.0, F.count("*") + 1))
    num_bands = F.ceil(
        math.log(_FALSE_NEGATIVE_RATE)
        / F.log1p(-F.pow(float(MIN_SIMILARITY), rows_per_band))
    )
    lsh_params = sheets.groupBy("test_id").agg(
        rows_per_band.alias("rows"), num_bands.alias("bands")
    )

    def min_hash(row_index: Column) -> Column:
        return F.array_min(
            F.transform(
                "mistakes", lambda mistake: F.xxhash64("band", row_index, mistake)
            )
        )

    banded = lookup(sheets, lsh_params, "test_id").withColumn(
        "band", F.explode(F.sequence(F.lit(1), "bands"))
    )
    signature = F.xxhash64(F.transform(F.sequence(F.lit(1), "rows"), min_hash))
    return banded.select(
        *ATTEMPT_KEY, *_PREFILTER_COLUMNS, signature.alias("signature")
    )


def _compute_prefix_signatures(mistakes: DataFrame) -> DataFrame:
    """Compute prefix-filter signatures from rare mistakes, such that any two similar sheets share at least one.

    Each sheet's mistakes are sorted by ascending frequency. A sheet has at most ``slack`` mistakes
    that a similar sheet lacks, so the first k that they share lie within the first ``slack + k`` of
    each, and every k-combination of that prefix is hashed into a signature. The shorter sheet
    determines k (``depth``), so each sheet also emits signatures at the depth of its shortest possible match.
    """
    with_frequency = checkpoint(
        lookup(mistakes, mistakes.groupBy("mistake").count(), "mistake").drop(
            "question_id", "option"
        )
    )
    ranked = with_preceding_aggregates(
        with_frequency, ATTEMPT_KEY, ["count", "mistake"], sums={"rank": F.lit(1)}
    )

    length, depth = F.col("length"), F.col("depth")
    min_match_length = F.ceil(
        length * MIN_SIMILARITY.numerator / MIN_SIMILARITY.denominator
    )
    depths = F.array_distinct(
        F.array(_signature_depth(length), _signature_depth(min_match_length))
    )
    prefixes = ranked.withColumn("depth", F.explode(depths)).filter(
        F.col("rank") < length - min_match_length + depth
    )

    # Only short sheets combine mistakes. Long sheets keep one row per mistake, so every array stays small.
    combinations = (
        prefixes.groupBy(
            *ATTEMPT_KEY, *_PREFILTER_COLUMNS, depth, F.when(depth == 1, F.col("rank"))
        )
        .agg(F.sort_array(F.collect_list("mistake")).alias("choices"))
        .withColumns({"index": F.lit(-1), "signature": F.lit(0).cast("bigint")})
    )
    for step in range(1 + len(_SIGNATURE_DEPTH_THRESHOLDS)):
        next_indexes = F.when(
            depth > step,
            F.sequence(F.col("index") + 1, F.size("choices") - depth + step),
        )
        combinations = combinations.withColumn("index", F.explode_outer(next_indexes))
        combinations = combinations.withColumn(
            "signature", F.xxhash64("signature", F.get("choices", "index"))
        )
    return combinations.select(*ATTEMPT_KEY, *_PREFILTER_COLUMNS, "signature")


def _signature_depth(length: Column) -> Column:
    return sum(
        ((length < threshold).cast("int") for threshold in _SIGNATURE_DEPTH_THRESHOLDS),
        F.lit(1),
    )


def _meets_similarity_threshold(
    intersection_size: Column, union_size: Column
) -> Column:
    return (
        intersection_size * MIN_SIMILARITY.denominator
        >= union_size * MIN_SIMILARITY.numerator
    )
