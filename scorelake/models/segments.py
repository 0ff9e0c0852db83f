"""Engagement segments: students clustered by accuracy, revisit rate and questions per test."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.frames import all_rows_equal
from scorelake.session import checkpoint

NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_NUM_RESTARTS = 3

_FEATURE_COLUMNS = ["accuracy", "revisit_rate", "questions_per_test"]


def segment_students(
    interactions: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each student's three features and the ``segment`` assigned by k-means on the standardised features."""
    students = checkpoint(
        interactions.groupBy("student_id").agg(
            F.avg(F.col("is_correct").cast("int")).alias("accuracy"),
            F.avg(F.col("revisited").cast("int")).alias("revisit_rate"),
            (F.count("*") / F.count_distinct("test_id")).alias("questions_per_test"),
        )
    )
    if all_rows_equal(students.select(_FEATURE_COLUMNS)):
        return students.withColumn("segment", F.lit(0))

    assembled = VectorAssembler(
        inputCols=_FEATURE_COLUMNS, outputCol="figures"
    ).transform(students)
    scaled = (
        StandardScaler(inputCol="figures", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(scaled)
        for seed in range(_NUM_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(
        *students.columns, F.col("prediction").alias("segment")
    )
