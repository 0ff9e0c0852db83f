"""Span removal, the final step of the operators that deduplicate repeated text."""

from collections.abc import Iterable
from typing import AnyStr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.tasks import Batches, join_doc_results
from scorelake.llm.texts import split_batches

_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove the half-open spans in ``spans_df`` (``doc_id``, ``start``, ``end``) from each document's ``text``.

    Offsets are code points for string text and bytes for binary text, and spans may overlap. The added
    ``removed`` column lists the merged spans as offsets into the original text. Null text stays null.
    """
    span = F.struct(F.col("start").cast("long"), F.col("end").cast("long"))
    joined_df = join_doc_results(
        docs_df, spans_df.groupBy("doc_id").agg(F.collect_list(span).alias("removed"))
    )
    passthrough_columns = [
        f"`{column}`" for column in joined_df.drop("text", "removed").columns
    ]
    packed_df = joined_df.select(
        F.struct(*passthrough_columns).alias("others"),
        "text",
        F.col("removed").cast("array<struct<start: long, end: long>>"),
    )
    cleaned_df = packed_df.mapInArrow(
        _remove_spans_in_batches, packed_df.schema.toNullable()
    ).select("others.*", "text", "removed")
    return cleaned_df.select(
        *(f"`{column}`" for column in docs_df.drop("removed").columns), "removed"
    )


def removed_length() -> Column:
    """Return the total length of the spans in the ``removed`` column."""
    return F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_spans_in_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        rows = zip(batch["text"].to_pylist(), batch["removed"].to_pylist(), strict=True)
        cleaned_texts, removed_spans = zip(
            *(
                _remove_spans_from_text(text, spans) if text and spans else (text, [])
                for text, spans in rows
            ),
            strict=True,
        )
        columns = [
            batch["others"],
            pa.array(cleaned_texts, batch["text"].type),
            pa.array(removed_spans, _SPAN_LIST_TYPE),
        ]
        yield pa.record_batch(columns, names=batch.schema.names)


def _remove_spans_from_text(
    text: AnyStr, spans: Iterable[dict[str, int]]
) -> tuple[AnyStr, list[tuple[int, int]]]:
    segments, merged_spans, prev_end = [], [], 0
    for start, end in sorted(
        (span["start"], min(span["end"], len(text))) for span in spans
    ):
        if end > max(start, prev_end):
            if merged_spans and start <= prev_end:
                start = merged_spans.pop()[0]
            else:
                segments.append(text[prev_end:start])
            merged_spans.append((start, end))
            prev_end = end
    return text[:0].join([*segments, text[prev_end:]]), merged_spans
