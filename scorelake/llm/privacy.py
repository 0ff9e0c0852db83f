"""Detection and redaction of personal data (PII), and of terms that could re-identify it after masking.

Regular expressions detect the protected *entities*: email addresses, IP addresses, card and phone
numbers. The rest follows Sánchez and Batet's information-theoretic sanitisation. Given ``N`` documents,
of which ``n(x)`` contain ``x``, an entity ``c`` has information content ``IC(c) = log(N / n(c))``. A term
``t`` discloses ``PMI(c, t) = log(N n(c, t) / (n(c) n(t)))`` of that, and all of it if it never occurs
without the entity. Terms that disclose too large a fraction are generalised or removed.

There is no minimum document frequency for entities or terms. Low counts are smoothed instead: the
estimate ``n(c, t) / n(t)`` is shrunk towards ``n(c) / N`` with a fractional pseudo-count. The
pseudo-count is ``1 - max_disclosure``, which is small enough that a term that never occurs without
the entity reaches the threshold in a corpus of any size.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.tasks import select_id_and_text, join_doc_results
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

# The possessive quantifiers and lookbehinds don't change what these patterns match. They keep matching
# linear and prevent stack overflows on long runs of letters or digits.
_ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
ENTITY_KINDS = tuple(_ENTITY_PATTERNS)
TERM_KIND = "term"

# Every valid entity contains a match for this pattern. Only matching texts are materialised and shuffled.
_PREFILTER_PATTERN = r"@[A-Za-z0-9-]|[0-9][ ().-]*+[0-9][ ().-]*+[0-9][ ().-]*+[0-9]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3
_PAGE_SIZE = 1024


def sanitise(docs: DataFrame, *, max_disclosure: float = 0.95) -> DataFrame:
    """Add ``spans`` using :func:`find_personal_data`, and redact those spans in ``text``."""
    annotated_df = find_personal_data(docs, max_disclosure=max_disclosure)
    return annotated_df.withColumn(
        "text", F.when(F.size("spans") > 0, _replace_spans()).otherwise(F.col("text"))
    )


def find_personal_data(docs: DataFrame, *, max_disclosure: float = 0.95) -> DataFrame:
    """Add a ``spans`` column locating each document's entities and the terms that disclose them.

    Documents without entities, including null or empty ones, have no spans. Duplicate rows are
    counted separately in the statistics and get the same spans.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and any other columns.
        max_disclosure: Terms that disclose at least this fraction of an entity's information are redacted.

    Returns:
        The documents with ``spans`` sorted by ``start``. Each span has ``start`` and ``end`` in code
        points, ``kind`` and ``replacement``. Spans of different entity kinds may overlap. An entity is
        replaced by its kind. A term is generalised to its prefix if the prefix is common enough
        to stay below the threshold, and is removed otherwise.
    """
    texts = select_id_and_text(docs)
    candidates_df = write_scratch_table(
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN))
    )
    entities_df = write_scratch_table(_extract_entities(candidates_df))
    term_counts_df = write_scratch_table(
        _extract_terms(texts).groupBy("term").agg(F.count("*").alias("term_docs"))
    )
    total_docs = F.lit(max(texts.count(), 1))

    entity_docs_df = _get_protected_entity_docs(entities_df, total_docs, max_disclosure)
    disclosing_df = _find_disclosing_terms(
        candidates_df,
        entity_docs_df,
        term_counts_df,
        total_docs,
        smoothing=max(1 - max_disclosure, 0),
    )
    replacements_df = write_scratch_table(
        _add_replacements(disclosing_df, term_counts_df, total_docs)
    )

    masked_df = entities_df.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    spans_df = masked_df.drop("value", "rows").unionByName(
        _find_term_spans(candidates_df, replacements_df)
    )
    annotated_df = join_doc_results(docs, write_scratch_table(_collect_spans(spans_df)))
    return annotated_df.withColumn("spans", F.coalesce("spans", F.array()))


def _extract_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``gap``, the number of characters since the previous match."""
    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    pairs = F.zip_with(
        F.split(text, pattern),
        values,
        lambda gap, value: _named_struct(gap=F.length(gap), value=value),
    )
    return F.filter(pairs, lambda pair: pair["value"].isNotNull())


def _explode_match_spans(df: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per document, kind and match, with ``value``, ``start`` and ``end``."""
    matches_df = df.select(
        "doc_id", "kind", F.posexplode("matches").alias("number", "match")
    )
    deduped_df = matches_df.groupBy(
        "doc_id", "kind", "number", "match.gap", "match.value"
    ).agg(F.count("*").alias("rows"))
    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_df = deduped_df.withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(running_window)
    )
    return with_end_df.select(
        "doc_id",
        "kind",
        "value",
        "rows",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
    )


def _extract_entities(texts: DataFrame) -> DataFrame:
    matches_by_kind = (
        _named_struct(
            kind=F.lit(kind), matches=_extract_matches(F.col("text"), pattern)
        )
        for kind, pattern in _ENTITY_PATTERNS.items()
    )
    candidates_df = _explode_match_spans(
        texts.select("doc_id", F.inline(F.array(*matches_by_kind)))
    )

    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    return candidates_df.filter(
        F.when(
            kind == "ip",
            F.forall(
                F.split("value", r"\."), lambda octet: octet.cast("double") <= 255
            ),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
        "array<int>"
    )
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return (
        F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        % 10
        == 0
    )


def _extract_terms(texts: DataFrame) -> DataFrame:
    """Explode each row into its distinct lowercase words."""
    tokens = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0))
    return texts.select(
        "doc_id",
        F.explode(F.array_distinct(F.transform(tokens, F.lower))).alias("term"),
    )


def _join_texts(texts: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    """Semi-join ``texts`` on ``doc_id``, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(doc_ids_df.hint("shuffle_hash"), "doc_id", "left_semi")


def _get_protected_entity_docs(
    entities_df: DataFrame, total_docs: Column, max_disclosure: float
) -> DataFrame:
    """Return the documents containing each entity, with the entity's disclosure threshold as ``limit``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are
    merged. A list of thousands of addresses therefore costs no more than a single address.
    """
    doc_entities_df = entities_df.groupBy(
        "doc_id", "kind", F.lower("value").alias("value")
    ).agg(F.max("rows").alias("rows"))
    entity_stats_df = doc_entities_df.groupBy("kind", "value").agg(
        F.sum("rows").alias("entity_docs"),
        F.bit_xor(F.xxhash64("doc_id")).alias("entity"),
    )
    join_key = F.xxhash64("kind", "value").alias("name")
    keyed_stats_df = entity_stats_df.select(join_key, "entity", "entity_docs")
    entity_docs_df = (
        lookup(doc_entities_df.select("doc_id", join_key), keyed_stats_df, "name")
        .drop("name")
        .distinct()
    )
    with_limit_df = entity_docs_df.withColumn(
        "limit", max_disclosure * F.log(total_docs / F.col("entity_docs"))
    )
    return write_scratch_table(with_limit_df.filter(F.col("limit") > 0))


def _find_disclosing_terms(
    texts: DataFrame,
    entity_docs_df: DataFrame,
    term_counts_df: DataFrame,
    total_docs: Column,
    smoothing: float,
) -> DataFrame:
    """Return the terms that disclose an entity in each document, with the lowest ``limit`` each one reaches."""
    # PMI is bounded by the term's information content, so drop common terms before joining to entities.
    min_limits_df = entity_docs_df.groupBy("doc_id").agg(
        F.min("limit").alias("strictest")
    )
    terms_df = _extract_terms(_join_texts(texts, min_limits_df)).withColumn(
        "hash", F.xxhash64("term")
    )
    with_counts_df = lookup(
        terms_df,
        term_counts_df.withColumn("hash", F.xxhash64("term")),
        ["hash", "term"],
    )
    term_ic = F.log(total_docs / F.col("term_docs"))
    rare_terms_df = with_counts_df.join(min_limits_df, "doc_id").filter(
        term_ic >= F.col("strictest")
    )
    cooccurrences_df = write_scratch_table(
        rare_terms_df.join(entity_docs_df, "doc_id").filter(term_ic >= F.col("limit"))
    )

    pair_counts_df = cooccurrences_df.groupBy(
        "entity", "term", "entity_docs", "term_docs", "limit"
    ).agg(F.count("*").alias("together"))
    p_entity_given_term = (
        F.col("together") + smoothing * F.col("entity_docs") / total_docs
    ) / (F.col("term_docs") + smoothing)
    pmi = F.log(total_docs / F.col("entity_docs") * p_entity_given_term)
    disclosing_pairs_df = pair_counts_df.filter(pmi >= F.col("limit")).select(
        "entity", "term"
    )
    return (
        lookup(cooccurrences_df, disclosing_pairs_df, ["entity", "term"])
        .groupBy("doc_id", "term")
        .agg(F.min("limit").alias("limit"))
    )


def _add_replacements(
    disclosing_df: DataFrame, term_counts_df: DataFrame, total_docs: Column
) -> DataFrame:
    """Set each term's ``replacement`` to its stem plus ``*`` if that is safe, or else to an empty string.

    A stem occurs in at least as many documents as its most common word, which bounds what it can disclose.
    """
    stem = F.left("term", F.lit(_STEM_LENGTH))
    stem_counts_df = term_counts_df.groupBy(F.xxhash64(stem).alias("stem")).agg(
        F.max("term_docs").alias("stem_docs")
    )
    is_safe = F.log(total_docs / F.col("stem_docs")) < F.col("limit")
    replacement = (
        F.when(is_safe, F.concat(stem, F.lit("*"))).otherwise("").alias("replacement")
    )
    return lookup(
        disclosing_df.withColumn("stem", F.xxhash64(stem)), stem_counts_df, "stem"
    ).select("doc_id", "term", replacement)


def _find_term_spans(texts: DataFrame, replacements_df: DataFrame) -> DataFrame:
    affected_df = _join_texts(texts, replacements_df.select("doc_id").distinct())
    words_df = affected_df.select(
        "doc_id",
        F.lit(TERM_KIND).alias("kind"),
        _extract_matches(F.col("text"), _TERM_PATTERN).alias("matches"),
    )
    word_spans_df = _explode_match_spans(words_df).withColumn("term", F.lower("value"))
    return word_spans_df.join(replacements_df, ["doc_id", "term"]).select(
        "doc_id", "kind", "start", "end", "replacement"
    )


def _collect_spans(spans_df: DataFrame) -> DataFrame:
    """Collect each document's spans into a sorted array, dropping terms contained in an entity span."""
    is_term = F.col("kind") == TERM_KIND
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", is_term)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end_df = spans_df.withColumn(
        "reached", F.zeroifnull(F.max("end").over(preceding_window))
    )
    spans = F.array_sort(
        F.collect_list(F.struct("start", "end", "kind", "replacement"))
    )
    return (
        with_max_end_df.filter(~is_term | (F.col("end") > F.col("reached")))
        .groupBy("doc_id")
        .agg(spans.alias("spans"))
    )


def _replace_spans() -> Column:
    """Return ``text`` with each of its ``spans`` replaced.

    With starts and ends sorted independently, the text to keep lies between each end and the next
    start. It is sliced from fixed-size pages, because Spark scans from the start of a string to find an offset.
    """

    def redact_pages(pages: Column) -> Column:
        def build_segment(start: Column, span: Column) -> Column:
            length = F.greatest(span["start"] - start, F.lit(0))
            page_text = F.array_join(
                F.slice(
                    pages,
                    F.floor(start / _PAGE_SIZE) + 1,
                    F.floor(length / _PAGE_SIZE) + 2,
                ),
                "",
            )
            return F.concat(
                F.substring(page_text, start % _PAGE_SIZE + 1, length),
                span["replacement"],
            )

        spans = F.transform(
            "spans",
            lambda span: _named_struct(
                start=span["start"], replacement=span["replacement"]
            ),
        )
        spans_with_sentinel = F.array_append(
            spans,
            _named_struct(start=F.length("text").cast("long"), replacement=F.lit("")),
        )
        segment_starts = F.array_prepend(
            F.array_sort("spans.end"), F.lit(0).cast("long")
        )
        return F.array_join(
            F.zip_with(segment_starts, spans_with_sentinel, build_segment), ""
        )

    return F.transform(
        F.array(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)),
        redact_pages,
    )[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
