"""Parse raw lines of CSV answer files into typed answers, and report malformed lines with a rejection reason.

Spark's CSV parser is unsuitable, as it silently repairs bad quoting and malformed numbers instead of reporting them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.schemas import ANSWER_LINES, ANSWERS, TIMESTAMP

HEADER = ",".join(ANSWERS.columns)

# When an answer has several versions, the latest by this sort order is kept.
DELIVERY_ORDER = ("received_at", "file_name", "line_no")

# A field is either enclosed in quotes, with quotes doubled inside, or has no quote or comma. The
# quantifiers are possessive, so that a field of any length is matched without backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_ID_PATTERN = r"[0-9]{1,18}"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"

_SEVEN_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{6}}\z"
_LEADING_IDS_PATTERN = rf'\A(?:{_ID_PATTERN}|"{_ID_PATTERN}"),(?:(?:{_ID_PATTERN}|"{_ID_PATTERN}"|""|),){{4}}'
_OPTIONAL_TIMESTAMP_PATTERN = (
    rf'\A(?:{_TIMESTAMP_PATTERN}|"{_TIMESTAMP_PATTERN}"|""|)\z'
)


def parse_answer_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into the ``answers`` schema, keeping their delivery metadata."""
    line = F.col("line")
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",")
    )
    typed_columns = (
        _unquote_field(F.get("fields", position))
        .try_cast(field.dataType)
        .alias(field.name)
        for position, field in enumerate(ANSWERS.schema)
    )
    return (
        lines.filter(_rejection_reason().isNull())
        .withColumn("fields", fields)
        .select(*typed_columns, *DELIVERY_ORDER)
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines, excluding headers, with the first rejection ``reason`` that applies.

    The reason is ``fields`` for bad quoting or the wrong number of fields, ``id`` for a malformed id or a
    missing ``answer_id``, and ``time`` for a malformed or invalid timestamp.
    """
    validated = lines.filter(F.col("line") != HEADER).select(
        *ANSWER_LINES.columns, _rejection_reason().alias("reason")
    )
    return validated.filter(F.col("reason").isNotNull())


def _rejection_reason() -> Column:
    """Return the line's rejection reason, or null if the line is valid."""
    line = F.col("line")
    raw_timestamp = F.substring_index(line, ",", -1)
    is_invalid_date = (
        _unquote_field(raw_timestamp).isNotNull()
        & _unquote_field(raw_timestamp).try_cast(TIMESTAMP).isNull()
    )
    return (
        F.when(~line.rlike(_SEVEN_FIELDS_PATTERN), "fields")
        .when(~line.rlike(_LEADING_IDS_PATTERN), "id")
        .when(
            ~raw_timestamp.rlike(_OPTIONAL_TIMESTAMP_PATTERN) | is_invalid_date, "time"
        )
    )


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
