"""String expressions for email addresses, question text and JSON options."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def normalize_email(email_column: str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Non-ASCII letters keep their case."""
    return F.translate(
        F.trim(email_column), string.ascii_uppercase, string.ascii_lowercase
    )


def words(text: Column) -> Column:
    """Tokenize text in any script into distinct lowercase words. Null input gives an empty array."""
    word_pattern = F.lit(r"[\p{L}\p{M}]+")
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), word_pattern, 0)
    )


def json_entries(json_column: str) -> Column:
    """Parse a JSON object into its ordered ``(key, value)`` entries, or null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in
    an array followed by a sentinel derived from its hash, and is valid only if the sentinel is parsed too.
    """
    sentinel = F.xxhash64(json_column).cast("string")
    wrapped = F.concat(
        F.lit("["), F.col(json_column), F.lit(',{"'), sentinel, F.lit('":""}]')
    )
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    return F.when(
        F.map_contains_key(F.get(parsed, 1), sentinel), F.map_entries(F.get(parsed, 0))
    )
