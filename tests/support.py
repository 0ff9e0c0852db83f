"""Helpers for building small test tables and comparing results."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, time
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from scorelake import schemas
from scorelake.functions.times import TimeWindow
from scorelake.jobs.environment import Environment
from scorelake.schemas import TableSpec
from scorelake.sources.warehouse import Warehouse

FEED_TABLES = (schemas.SESSION_UPDATES, schemas.ANSWER_LINES, *schemas.ARRIVAL_LOGS)
SOURCE_TABLES = (*schemas.PLATFORM_TABLES, *FEED_TABLES, schemas.ETL_RUNS)

Tables = Mapping[str, Sequence[tuple]]


def make_timestamp(time_str: str, day: int = 6) -> datetime:
    """Build a timestamp in May 2024 from an ISO time string and a day of the month."""
    return datetime.combine(datetime(2024, 5, day), time.fromisoformat(time_str))


def make_window(start_hour: int, end_hour: int, day: int = 6) -> TimeWindow:
    return TimeWindow(
        datetime(2024, 5, day, start_hour), datetime(2024, 5, day, end_hour)
    )


def make_answer(
    answer_id: int,
    time_str: str,
    option: str | None = "A",
    *,
    student=1,
    test=1,
    question=1,
    session=1,
    day=6,
):
    """Build an ``answers`` row. The defaults give a correct answer for :func:`make_sample_tables`."""
    return (
        answer_id,
        student,
        test,
        question,
        session,
        option,
        make_timestamp(time_str, day),
    )


def make_sample_tables() -> dict[str, list[tuple]]:
    """Build a two-question test with answer keys A and B. Student 1 has sessions 1 and 2; student 2 has session 3."""
    return {
        "tests": [
            (1, 1, "Fractions", make_timestamp("09:00"), make_timestamp("18:00"))
        ],
        "questions": [(1, 1, 1, "First?", None, "A"), (2, 1, 2, "Second?", None, "B")],
        "sessions": [
            (1, 1, 1, make_timestamp("09:30"), make_timestamp("11:30"), "active"),
            (2, 1, 1, make_timestamp("12:00"), make_timestamp("13:00"), "active"),
            (3, 2, 1, make_timestamp("09:45"), make_timestamp("11:45"), "active"),
        ],
    }


def to_arrow_table(spec: TableSpec, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def create_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(spec, rows), spec.schema)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all source tables as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for spec in SOURCE_TABLES:
        pq.write_table(
            to_arrow_table(spec, tables.get(spec.name, ())),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


class SourceTablesFixture:
    """Appendable source tables seeded from :func:`make_sample_tables`, with an environment that reads them."""

    def __init__(self, warehouse: Warehouse, folder: Path) -> None:
        self.folder = folder
        self.tables = make_sample_tables()
        self.env = Environment(warehouse, write_tables(folder, self.tables))

    def add(self, **rows_by_table: Sequence[tuple]) -> None:
        for name, new_rows in rows_by_table.items():
            self.tables.setdefault(name, []).extend(new_rows)
        write_tables(self.folder, self.tables)

    def stored(self, spec: TableSpec, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.env.warehouse[spec].read(), *columns)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against a directory of source tables."""
    with duckdb.connect() as connection:
        for spec in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a tolerance."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    actual, expected = (
        table.sort_by([(name, "ascending") for name in columns])
        for table in (actual, expected)
    )
    for name in columns:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run an action while writing the Spark event log to a new directory, and return the logged events."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_text().splitlines()))


def count_input_rows(events: Iterable[dict]) -> int:
    """Return the total number of rows that tasks read from files."""
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def count_shuffle_write_rows(events: Iterable[dict]) -> int:
    """Return the total number of shuffle records that tasks wrote."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
