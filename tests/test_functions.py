"""Edge case tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scorelake.functions.id_sets import count_ids, id_bit, id_block
from scorelake.functions.measures import percent
from scorelake.functions.text import normalize_email, json_entries, words
from scorelake.functions.times import (
    TimeWindow,
    day_of,
    truncate_to_hour,
    seconds_between,
    timestamp_literal,
)
from tests.support import make_timestamp, make_window, settings


def evaluate_expression(spark, expression, **columns):
    df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in columns.items()}
    )
    return df.select(expression).first()[0]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 3, 33.33),
        (2, 3, 66.67),
        (201, 20_000, 1.01),
        (10**13, 10**13, 100),
        (0, 0, None),
    ],
)
def test_percentages_round_half_up(spark, part, whole, expected):
    assert evaluate_expression(spark, percent(F.lit(part), F.lit(whole))) == expected


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone_and_dst(spark, zone):
    before_dst, in_dst_gap = (
        timestamp_literal(datetime(2024, 3, 31, hour, 30)) for hour in (0, 2)
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, truncate_to_hour("time"), time=in_dst_gap
        ) == datetime(2024, 3, 31, 2)
        assert evaluate_expression(spark, day_of("time"), time=before_dst).day == 31
        assert (
            evaluate_expression(
                spark, seconds_between("start", "end"), start=before_dst, end=in_dst_gap
            )
            == 7200
        )


def test_time_windows_align_to_hour_boundaries():
    assert TimeWindow.covering(
        make_timestamp("10:59"), make_timestamp("11:00")
    ) == make_window(10, 12)
    assert (
        TimeWindow.parse("2024:05:06 23", "2024:05:07 00").last_day
        == make_timestamp("23:00").date()
    )
    with pytest.raises(ValueError, match="whole hours"):
        TimeWindow(make_timestamp("10:00"), make_timestamp("10:30"))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (' {"B": "\\u00e9", "A": "\\"x\\""}\n', [("B", "é"), ("A", '"x"')]),
        ("{}", []),
        *((text, None) for text in ("", "null", '"A"', '[{"A": "x"}]', "{'A': 1}")),
        *(('{"A": "x"}' + suffix, None) for suffix in (" junk", ",{}", "]", ",{}]")),
    ],
)
def test_json_entries_parses_only_valid_json_objects(spark, text, expected):
    assert evaluate_expression(spark, json_entries("text"), text=text) == expected


def test_normalize_email_only_lowercases_ascii_and_trims_spaces(spark):
    assert (
        evaluate_expression(
            spark, normalize_email("email"), email="  ÉVA@Example.org\t "
        )
        == "Éva@example.org\t"
    )


def test_words_tokenizes_long_text_without_truncation(spark):
    assert evaluate_expression(spark, words(F.lit("Río 42, " * 20_000 + "\nlast"))) == [
        "río",
        "last",
    ]


def test_id_bitmap_distinct_count_is_exact_for_boundary_ids(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 63, 63, 64, 127, 2**63 - 1]
    ids_df = spark.createDataFrame([(value,) for value in (*ids, None)], "id bigint")
    bitmaps_df = ids_df.groupBy(id_block("id")).agg(
        F.bit_or(id_bit("id")).alias("bits")
    )
    assert bitmaps_df.agg(count_ids(F.col("bits"))).first()[0] == len(set(ids))
