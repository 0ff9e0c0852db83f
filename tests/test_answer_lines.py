"""Raw answer files, against a parser that reads one character at a time. All lines are made up for the tests."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from scorelake.jobs.ingest import ingest_answer_lines
from scorelake.operators.answer_lines import (
    HEADER,
    find_malformed_lines,
    parse_answer_lines,
)
from scorelake.plans.ingestion import ingest_answer_files, reject_bad_answer_lines
from scorelake.plans.streams import stream_answer_file_upserts
from scorelake.schemas import ANSWER_LINES, ANSWERS, REJECTED_LINES
from scorelake.sources.tables import read_answer_files
from tests.support import (
    make_timestamp,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    settings,
)

# Maps each raw line to its expected parsed answer or rejection reason.
LINE_PARSING_CASES = {
    "1,2,3,4,5,A,2024-05-06 10:00:00": (1, 2, 3, 4, 5, "A", make_timestamp("10:00")),
    '"007","",,4,5," a,""b"" ","2024-05-06 10:00:00.25"': (
        7,
        None,
        None,
        4,
        5,
        ' a,"b" ',
        make_timestamp("10:00:00.25"),
    ),
    f"{'9' * 18},,,,,,": (10**18 - 1, None, None, None, None, None, None),
    '1,,,,,"",""': (1, None, None, None, None, None, None),
    "1,,,,,#\\é\r\n\0,": (1, None, None, None, None, "#\\é\r\n\0", None),
    '1,,,,,"' + '""' * 50_000 + '",': (1, None, None, None, None, '"' * 50_000, None),
    "": "fields",
    "1,2,3,4,5,A": "fields",
    "1,2,3,4,5,A,,": "fields",
    '1,2,3,4,5,A"B,': "fields",
    '1,2,3,4,5,"A"B,': "fields",
    '1,2,3,4,5, "A",': "fields",
    '1,2,3,4,5,"A,': "fields",
    f" {HEADER}": "id",
    ",2,3,4,5,A,junk": "id",
    '"",2,3,4,5,A,': "id",
    '1,"2,3",3,4,5,A,': "id",
    "1,-2,3,4,5,A,": "id",
    "1,2,3,4,5 ,A,": "id",
    "1,2,٣,4,5,A,": "id",
    f"{'1' * 19},2,3,4,5,A,": "id",
    "1,2,3,4,5,A,2023-02-29 10:00:00": "time",
    "1,2,3,4,5,A,2024-05-06 24:00:00": "time",
    "1,2,3,4,5,A,2024-05-06T10:00:00": "time",
    "1,2,3,4,5,A,2024-05-06 10:00:00.": "time",
    "1,2,3,4,5,A,2024-05-06 10:00:00.1234567": "time",
    "1,2,3,4,5,A,2024-05-06 10:00:00\n": "time",
    '1,2,3,4,5,A,"x,2024-05-06 10:00:00"': "time",
    '1,2,3,4,5,A,","': "time",
}


def split_fields(line):
    fields, text, state = [], "", "start"
    for character in line + ",":
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields = [*fields, text or None]
            text = ""
            state = "start"
        elif character == '"' and state != "plain":
            state, text = "quoted", text + ('"' if state == "closed" else "")
        elif character == '"' or state == "closed":
            return []
        else:
            state, text = "plain", text + character
    return fields if state == "start" else []


def parse_line(line):
    fields = split_fields(line)
    if len(fields) != 7:
        return "fields"
    *ids, option, timestamp = fields
    if not ids[0] or not all(
        text.isascii() and text.isdigit() and len(text) <= 18 for text in ids if text
    ):
        return "id"
    if timestamp and not re.fullmatch(
        r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", timestamp, re.ASCII
    ):
        return "time"
    try:
        return (
            *(text and int(text) for text in ids),
            option,
            timestamp and datetime.fromisoformat(timestamp),
        )
    except ValueError:
        return "time"


def read_table(data_dir, spec):
    table = pq.read_table(f"{data_dir}/{spec.name}.parquet", columns=spec.columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def get_latest_answer_versions(data_dir):
    """Return the latest valid version of each answer, with its source file name."""
    lines_in_delivery_order = sorted(
        read_table(data_dir, ANSWER_LINES),
        key=lambda row: (row[2], row[0].encode(), row[1]),
    )
    parsed_lines = (
        (parse_line(line), file_name)
        for file_name, _, _, line in lines_in_delivery_order
    )
    return {
        answer[0]: (answer, file_name)
        for answer, file_name in parsed_lines
        if isinstance(answer, tuple)
    }.values()


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_each_line_is_parsed_or_rejected_with_first_failure_reason(spark):
    rows = [
        ("site.csv", line_no, make_timestamp("10:00"), line)
        for line_no, line in enumerate([*LINE_PARSING_CASES, HEADER])
    ]
    lines_df = create_dataframe(spark, ANSWER_LINES, rows)
    parsed_answers = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            parse_answer_lines(lines_df), "line_no", *ANSWERS.columns
        )
    }
    rejection_reasons = dict(
        collect_sorted_rows(find_malformed_lines(lines_df), "line_no", "reason")
    )

    assert parsed_answers.keys().isdisjoint(rejection_reasons)
    assert parsed_answers | rejection_reasons == dict(
        enumerate(LINE_PARSING_CASES.values())
    )
    assert {line: parse_line(line) for line in LINE_PARSING_CASES} == LINE_PARSING_CASES


def test_ingestion_keeps_latest_valid_version_of_each_answer(spark, data_dir):
    expected = sort_rows(
        (*answer, file_name)
        for answer, file_name in get_latest_answer_versions(data_dir)
    )
    assert collect_sorted_rows(ingest_answer_files(spark, data_dir)) == expected


def test_each_malformed_line_is_reported_once(spark, data_dir):
    parse_results = {
        (file_name, line_no, line, parse_line(line))
        for file_name, line_no, _, line in read_table(data_dir, ANSWER_LINES)
    }
    expected = sort_rows(
        row for row in parse_results if isinstance(row[3], str) and row[2] != HEADER
    )
    assert {reason for *_, reason in expected} == {"fields", "id", "time"}
    assert collect_sorted_rows(reject_bad_answer_lines(spark, data_dir)) == expected


def test_stream_upserts_new_and_changed_answers(spark, data_dir):
    existing_answers = {answer[0]: answer for answer in read_table(data_dir, ANSWERS)}
    expected = sort_rows(
        (*answer, "updated" if answer[0] in existing_answers else "inserted")
        for answer, _ in get_latest_answer_versions(data_dir)
        if existing_answers.get(answer[0]) != answer
    )
    assert {action for *_, action in expected} == {"inserted", "updated"}
    assert collect_sorted_rows(stream_answer_file_upserts(spark, data_dir)) == expected


def test_reingesting_older_file_is_a_noop(spark, warehouse):
    older_df = create_dataframe(
        spark,
        ANSWER_LINES,
        [
            ("z.csv", 1, make_timestamp("10:00"), "1,,,,,A,"),
            ("z.csv", 2, make_timestamp("10:00"), "junk"),
        ],
    )
    newer_df = create_dataframe(
        spark,
        ANSWER_LINES,
        [("a.csv", 1, make_timestamp("11:00"), "1,,,,,B,2024-05-06 09:00:00")],
    )
    for lines_df in (older_df, newer_df, older_df):
        ingest_answer_lines(warehouse, lines_df)
    assert collect_sorted_rows(
        warehouse[ANSWERS].read(), "answer_id", "submitted_option"
    ) == [(1, "B")]
    assert collect_sorted_rows(
        warehouse[REJECTED_LINES].read(), "file_name", "line_no", "reason"
    ) == [("z.csv", 2, "fields")]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for file_name, line_count in (("long.csv", 3000), ("short.csv", 2)):
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, line_count + 1))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_answer_files(spark, str(tmp_path)).collect()
    assert len(lines) == 3002
    assert all(row.line_no == int(row.line) for row in lines)
