"""Report queries that run each operator with its production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.cuts import removed_length
from scorelake.llm.decontamination import find_contamination, flag_contaminated
from scorelake.llm.jaccard import near_duplicate_groups
from scorelake.llm.lines import remove_repeated_lines
from scorelake.llm.packing import pack_documents
from scorelake.llm.passages import remove_repeated_passages
from scorelake.llm.privacy import ENTITY_KINDS, TERM_KIND, find_personal_data
from scorelake.llm.search import SearchIndex
from scorelake.llm.sharding import assign_shards
from scorelake.llm.suffixes import remove_repeated_strings
from scorelake.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. One third is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences; return one row per chunk, with a checksum of its token ids."""
    chunks_df = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a Jaccard threshold of 0.9 over three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group; report the removed spans per document."""
    return _build_removal_report(
        remove_repeated_lines(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once; report the removed spans per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _build_removal_report(
        remove_repeated_strings(docs, length=200), size="n_bytes"
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the corpus with every 50th document and return the top 10 BM25 hits for each."""
    docs = read_table(spark, data_dir, "documents")
    queries_df = docs.filter(F.col("doc_id") % 50 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs).search(queries_df, k=10)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data and the terms that could re-identify it."""
    annotated_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return annotated_df.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(_format_spans_by_kind(*ENTITY_KINDS), 256).alias("base_sha256"),
        _format_spans_by_kind(*ENTITY_KINDS, TERM_KIND).alias("spans"),
        F.size(_filter_spans_by_kind(TERM_KIND)).cast("long").alias("n_term"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the best-matching passage."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs.select("doc_id"),
        find_contamination(docs, read_table(spark, data_dir, "benchmark")),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards with equal row counts; report each document's shard and slot."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence of each; report the removed spans per document."""
    return _build_removal_report(
        remove_repeated_passages(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _build_removal_report(deduped_df: DataFrame, size: str = "n_chars") -> DataFrame:
    remaining_text = F.coalesce(
        "text", F.lit("").cast(deduped_df.schema["text"].dataType)
    )
    return deduped_df.select(
        "doc_id",
        (F.length(remaining_text) + removed_length()).alias(size),
        removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(remaining_text, 256).alias("kept_sha256"),
        _format_spans(F.col("removed"), "start", "end").alias("spans"),
    )


def _filter_spans_by_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span["kind"] == kind)


def _format_spans_by_kind(*kinds: str) -> Column:
    return _format_spans(
        F.concat(*map(_filter_spans_by_kind, kinds)), "kind", "start", "end"
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
    )
