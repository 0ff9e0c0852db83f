"""Document toxicity scoring with a string-kernel support vector machine.

Spark draws a bounded sample of labelled documents, on which the SVM in
:mod:`scorelake.llm.sentence_svm` is fitted. The model is small: a few hundred words and weights. It then
scores every sentence of every document in one pass, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.sentence_svm import Sentences, SentenceSvm
from scorelake.llm.tasks import MemoCache, select_id_and_text
from scorelake.llm.texts import text_slices
from scorelake.session import write_scratch_table

_SCORE_BATCH_BYTES = 2 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 2000,
    sample_bytes: int = 4 << 20,
    landmarks: int = 256,
) -> SentenceSvm:
    """Fit a model on a sample of the labelled documents, using only their texts and labels.

    Null labels are ignored, and texts are deduplicated. Unless both classes are present, the model
    scores every document 0. Training is deterministic for the same input tables.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic``, 0 or 1. A document with conflicting labels is treated as toxic.
        sample_documents: Maximum number of documents per class, sampled by a hash of their id.
        sample_bytes: Maximum bytes of text per class. Documents are never truncated to fit.
        landmarks: Number of landmark words used to approximate the kernel.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    non_toxic, toxic = (
        doc_labels.filter(condition).orderBy(*sample_order).limit(sample_documents)
        for condition in ("NOT toxic", "toxic")
    )
    sampled_docs = (
        select_id_and_text(docs)
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .fillna({"text": ""})
    )

    text_bytes = F.octet_length("text")
    deduplicated = (
        sampled_docs.filter(text_bytes <= sample_bytes)
        .groupBy("toxic", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    docs_with_size = write_scratch_table(deduplicated.withColumn("size", text_bytes))
    running_totals = docs_with_size.select(
        "doc_id",
        F.sum("size")
        .over(Window.partitionBy("toxic").orderBy(*sample_order))
        .alias("filled"),
    )
    sample = docs_with_size.join(
        F.broadcast(running_totals.filter(F.col("filled") <= sample_bytes)),
        "doc_id",
        "left_semi",
    )
    examples = sample.toArrow().sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    return SentenceSvm.fit(examples["text"], examples["toxic"].to_numpy(), landmarks)


def score_toxicity(docs: DataFrame, model: SentenceSvm) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the likelihood that the document is toxic, based on its sentences.

    Each row is scored independently on its full ``text``. A null or empty text is scored as non-toxic.
    """

    @F.arrow_udf("double")
    def toxicity_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_cache = MemoCache()
        for texts in text_batches:
            scores = [np.zeros(0)]
            for row_slice in text_slices(texts, _SCORE_BATCH_BYTES):
                sentences = Sentences.of(texts[row_slice])
                scores.append(
                    model.scores(
                        sentences,
                        np.array(
                            word_cache.get(sentences.vocabulary, model.word_values)
                        ),
                    )
                )
            yield pa.array(np.concatenate(scores).round(9))
            pa.default_memory_pool().release_unused()

    return docs.withColumn("score", toxicity_udf("text"))
