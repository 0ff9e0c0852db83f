"""Topic tags for questions, derived from their text.

A single question is too short to cluster well, but the questions of one test share a subject. So
tests are clustered by the words of their questions, and each question is then assigned the topic
of its nearest cluster. Words that occur in most tests are dropped as stop words.

With k set to the true number of topics, k-means tends to split one subject and mix two others. So k
is set deliberately high, and similar clusters are merged afterwards.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.measures import percent
from scorelake.functions.text import words
from scorelake.operators.frames import all_rows_equal
from scorelake.operators.joins import lookup
from scorelake.operators.question_stats import compute_question_metrics
from scorelake.session import write_scratch_table

MAX_TOPICS = 32
UNTAGGED = "untagged"

# Number of hash buckets. Feature hashing keeps the model size independent of the vocabulary size.
NUM_FEATURES = 1 << 15

# Words that occur in a larger fraction of tests are dropped, as they don't distinguish subjects.
_MAX_DOC_FREQUENCY = 0.5

# Clusters are merged if the cosine similarity of their centroids is at least this.
_TOPIC_MERGE_THRESHOLD = 0.3

# IDF weights (natural log) are scaled by this factor and rounded to integers.
_WEIGHT_STEPS = 4

_WORDS_PER_TAG = 3


def tag_questions(questions: DataFrame, max_topics: int = MAX_TOPICS) -> DataFrame:
    """Assign each question a ``topic``, labelled by the topic's top words, or ``untagged`` if it has no informative word."""
    tokens = questions.select(
        "question_id", "test_id", F.explode(words(F.col("question_text"))).alias("word")
    )
    idf_weights = _compute_idf_weights(
        tokens, questions.select("test_id").distinct().count()
    )
    weighted_tokens = write_scratch_table(lookup(tokens, idf_weights, "word"))
    test_vectors = write_scratch_table(
        _build_feature_vectors(weighted_tokens, "test_id")
    )
    if all_rows_equal(test_vectors.select("features")):
        return questions.select("question_id", F.lit(UNTAGGED).alias("topic"))

    model = KMeans(k=max_topics, seed=0, maxIter=10, distanceMeasure="cosine").fit(
        test_vectors
    )
    topic_id = F.get(
        F.lit(_merge_similar_clusters(np.array(model.clusterCenters())).tolist()),
        "prediction",
    ).alias("number")
    topic_labels = _label_topics(
        model.transform(test_vectors).select(topic_id, "words")
    )
    assignments = model.transform(
        _build_feature_vectors(weighted_tokens, "question_id")
    ).select("question_id", topic_id)
    tagged = assignments.join(F.broadcast(topic_labels), "number").drop("number")
    return (
        questions.select("question_id")
        .join(tagged, "question_id", "left")
        .fillna(UNTAGGED, "topic")
    )


def accuracy_by_topic(tags: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each topic's question count, total and correct interaction counts, and accuracy percentage."""
    total_attempts, correct_attempts = (
        F.zeroifnull(F.sum(name)) for name in ("total_attempts", "correct_attempts")
    )
    return (
        tags.join(compute_question_metrics(interactions), "question_id", "left")
        .groupBy("topic")
        .agg(
            F.count("*").alias("questions"),
            total_attempts.alias("total_attempts"),
            correct_attempts.alias("correct_attempts"),
            percent(correct_attempts, total_attempts).alias("accuracy_percent"),
        )
    )


def _compute_idf_weights(tokens: DataFrame, num_tests: int) -> DataFrame:
    """Compute each word's inverse document frequency across tests as ``weight``, dropping common words."""
    doc_frequencies = (
        tokens.select("word", "test_id").distinct().groupBy("word").count()
    )
    weight = (
        F.round(_WEIGHT_STEPS * F.log(num_tests / F.col("count")))
        .cast("int")
        .alias("weight")
    )
    return doc_frequencies.filter(
        F.col("count") <= num_tests * _MAX_DOC_FREQUENCY
    ).select("word", weight)


def _build_feature_vectors(tokens: DataFrame, id_column: str) -> DataFrame:
    """Collect the weighted ``words`` of each test or question and hash them into a ``features`` vector."""
    documents = tokens.groupBy(id_column).agg(
        F.collect_set(F.struct("word", "weight")).alias("words")
    )
    repeated_words = F.flatten(
        F.transform(
            "words", lambda token: F.array_repeat(token["word"], token["weight"])
        )
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="repeated", outputCol="features"
    )
    return hashing_tf.transform(documents.withColumn("repeated", repeated_words)).drop(
        "repeated"
    )


def _merge_similar_clusters(centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's topic id, merging the two most similar topics until no pair meets the threshold."""
    topic_ids = np.arange(len(centroids))
    cluster_gram = centroids @ centroids.T
    while True:
        same_topic = topic_ids[:, None] == topic_ids
        topic_gram = same_topic @ cluster_gram @ same_topic
        similarity = np.where(
            same_topic,
            0.0,
            topic_gram
            / np.sqrt(np.outer(topic_gram.diagonal(), topic_gram.diagonal())),
        )
        i, j = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[i, j] < _TOPIC_MERGE_THRESHOLD:
            return topic_ids
        topic_ids[same_topic[j]] = topic_ids[i]


def _label_topics(clustered_tests: DataFrame) -> DataFrame:
    """Label each topic ``number`` with the words that have the highest total weight in its tests."""
    word_weights = (
        clustered_tests.select("number", F.inline("words"))
        .groupBy("number", "word")
        .agg(F.sum("weight").alias("weight"))
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("weight"), "word")
    )
    top_words = word_weights.withColumn("place", rank).filter(
        F.col("place") <= _WORDS_PER_TAG
    )
    sorted_words = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("number").agg(
        F.array_join(sorted_words, " ").alias("topic")
    )
