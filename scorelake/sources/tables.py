"""Readers that load the source tables with their declared schemas."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake import schemas
from scorelake.functions.times import TimeWindow
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.schemas import PARTITION_COLUMN, TableSpec

# Loads a table. The optional time window is a pruning hint: the reader may skip rows outside it.
Reader = Callable[[TableSpec, TimeWindow | None], DataFrame]

# Used as the CSV reader's nullValue to distinguish a quoted empty string from an empty field, which is null.
_NUL_CHAR = "\0"


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing any missing, extra or mistyped columns."""
    actual_types, expected_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )
    mismatches = [
        f"{column} is {actual_types.get(column, 'absent')} and should be {expected_types.get(column, 'absent')}"
        for column in expected_types | actual_types
        if actual_types.get(column) != expected_types.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")


def _table(spec: TableSpec) -> property:
    return property(lambda sources: sources.read(spec))


class Sources:
    """The source tables as DataFrames, each loaded lazily on first access."""

    students = _table(schemas.STUDENTS)
    teachers = _table(schemas.TEACHERS)
    tests = _table(schemas.TESTS)
    questions = _table(schemas.QUESTIONS)
    sessions = _table(schemas.SESSIONS)
    answers = _table(schemas.ANSWERS)
    submissions = _table(schemas.SUBMISSIONS)
    session_updates = _table(schemas.SESSION_UPDATES)
    answer_lines = _table(schemas.ANSWER_LINES)
    answer_arrivals = _table(schemas.ANSWER_ARRIVALS)
    submission_arrivals = _table(schemas.SUBMISSION_ARRIVALS)
    etl_runs = _table(schemas.ETL_RUNS)

    def __init__(self, reader: Reader) -> None:
        self._read = reader
        self._opened: dict[tuple[str, TimeWindow | None], DataFrame] = {}

    def read(self, spec: TableSpec, focus: TimeWindow | None = None) -> DataFrame:
        if (spec.name, focus) not in self._opened:
            self._opened[spec.name, focus] = self._read(spec, focus)
        return self._opened[spec.name, focus]

    def within(self, spec: TableSpec, window: TimeWindow) -> DataFrame:
        """Return the rows whose ``spec.dated_by`` column falls within ``window``."""
        return self.read(spec, window).filter(window.contains(spec.dated_by))

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with the named tables overridden."""
        return Sources(
            lambda spec, focus: (
                overrides[spec.name]
                if spec.name in overrides
                else self.read(spec, focus)
            )
        )

    @classmethod
    def parquet(
        cls, spark: SparkSession, base_path: str, *, verify: bool = False
    ) -> Self:
        """Read tables from ``<base_path>/<name>.parquet``.

        Spark cannot skip row groups on a ``timestamp_ntz`` filter. Partition large tables as
        ``day=YYYY-MM-DD`` on their ``dated_by`` column so that a load scans only the days it needs.

        A column missing from the files is read as null. Set ``verify`` to validate the file schema first.
        """

        def read(spec: TableSpec, focus: TimeWindow | None) -> DataFrame:
            path = f"{base_path}/{spec.name}.parquet"
            if verify:
                check_schema(
                    spec.name,
                    spark.read.parquet(path).drop(PARTITION_COLUMN).schema,
                    spec.schema,
                )
            df = spark.read.schema(spec.schema).parquet(path)
            if focus and PARTITION_COLUMN in df.columns:
                df = df.filter(
                    F.col(PARTITION_COLUMN).between(focus.first_day, focus.last_day)
                )
            return df.drop(PARTITION_COLUMN)

        return cls(read)

    @classmethod
    def csv(cls, spark: SparkSession, base_path: str) -> Self:
        """Read CSV exports with a header row from ``<base_path>/<name>.csv``.

        A mismatched header or malformed value fails the job.

        Question texts contain line breaks, and Spark cannot split multiline CSV files, so export a
        large questions table as a directory of files.
        """

        def read(spec: TableSpec, _focus: TimeWindow | None) -> DataFrame:
            return spark.read.csv(
                f"{base_path}/{spec.name}.csv",
                spec.schema,
                header=True,
                enforceSchema=False,
                escape='"',
                nullValue=_NUL_CHAR,
                multiLine=spec is schemas.QUESTIONS,
                mode="FAILFAST",
            )

        return cls(read)

    @classmethod
    def landing(
        cls, spark: SparkSession, base_path: str, *, max_batch_bytes: int = 2**38
    ) -> Self:
        """Stream the Parquet files that land in ``<base_path>/<name>/``, splitting a backlog into micro-batches."""

        def read(spec: TableSpec, _focus: TimeWindow | None) -> DataFrame:
            reader = spark.readStream.schema(spec.schema).option(
                "maxBytesPerTrigger", max_batch_bytes
            )
            return reader.parquet(f"{base_path}/{spec.name}")

        return cls(read)


def read_answer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw answer CSV files into the ``answer_lines`` schema. Large files are split like any text input."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place_in_split"),
        F.col("value").alias("line"),
    )
    numbered_df = with_preceding_aggregates(
        lines_df,
        ["file_name"],
        ["split_start", "place_in_split"],
        sums={"before": F.lit(1)},
    )
    return numbered_df.withColumn("line_no", F.col("before") + 1).select(
        *schemas.ANSWER_LINES.columns
    )
