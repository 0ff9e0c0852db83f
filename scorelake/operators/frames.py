"""General DataFrame helpers for unions, deduplication, scoping and batching."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def all_rows_equal(df: DataFrame) -> bool:
    """Return whether ``df`` has at most one distinct row."""
    return len(df.distinct().take(2)) < 2


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    other_columns = [column for column in df.columns if column not in (*key, *order_by)]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(*df.columns)


def with_overall_scope(
    df: DataFrame, scope: str, *, even_if_empty: bool = False
) -> DataFrame:
    """Emit each row twice: under ``scope`` with its ``<scope>_id``, and under ``all`` with a null id.

    Grouping by scope and id then yields per-id and overall metrics in a single pass.
    ``even_if_empty`` adds a row of nulls to ``all`` so that this group always exists.
    """
    id_column = f"{scope}_id"
    scoped = df.withColumn("scope", F.explode(F.lit([scope, "all"])))
    scoped = scoped.withColumn(
        id_column, F.when(F.col("scope") == scope, F.col(id_column))
    )
    if even_if_empty:
        return union_by_name(
            [
                scoped,
                df.sparkSession.range(1, numPartitions=1).select(
                    F.lit("all").alias("scope")
                ),
            ]
        )
    return scoped


def with_change_action(
    after: DataFrame, before: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column marking each row ``inserted``, ``updated`` or ``unchanged`` relative to ``before``."""
    values = F.struct(*(column for column in before.columns if column not in key))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    previous = before.select(*key, values.alias("before"))
    return after.join(previous, list(key), "left").select(
        *after.columns, action.alias("action")
    )


def split_into_batches(df: DataFrame, column: str) -> list[DataFrame]:
    """Split ``df`` into approximate thirds by a non-null numeric or time column.

    The batches are returned out of order: first, last, then middle.
    """
    value = F.col(column)
    tertiles = df.agg(
        F.percentile_approx(value, [1 / 3, 2 / 3], 100).cast("array<string>")
    ).first()[0]
    low, high = (
        F.lit(bound).cast(df.schema[column].dataType)
        for bound in tertiles or (None, None)
    )
    return [
        df.filter(value < low),
        df.filter(value >= high),
        df.filter((value >= low) & (value < high)),
    ]
