"""JDBC reads and writes for the platform's relational database."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.times import TimeWindow
from scorelake.operators.frames import create_empty_df
from scorelake.schemas import STRING, TableSpec
from scorelake.session import checkpoint

_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every node in the cluster.

    Attributes:
        spark: The Spark session used for reads and writes.
        url: The JDBC URL.
        properties: Connection properties, such as ``user`` and ``password``.
        column_names: Mapping from schema column names to database column names, where they differ.
        connections: The maximum number of concurrent connections Spark may open.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    column_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(self, spec: TableSpec, window: TimeWindow | None = None) -> DataFrame:
        """Read a full table with its declared schema, in parallel over primary key ranges.

        Spark pushes filters and column pruning down to the database and runs all joins itself.
        IDs increase over time, so one window's rows would all land in a single partition. Passing
        ``window`` derives the partition bounds from that window instead; it does not filter any rows.
        """
        df = self._load(dbtable=spec.name, **self._key_ranges(spec, window))
        return (
            df.select(*map(self._name, spec.columns))
            .toDF(*spec.columns)
            .to(spec.schema)
        )

    def extract(self, spec: TableSpec, window: TimeWindow | None) -> DataFrame:
        """Like :meth:`read`, but filter to ``window``, if given, and checkpoint so all load steps see one snapshot."""
        df = self.read(spec, window)
        return checkpoint(df.filter(window.contains(spec.dated_by))) if window else df

    def create_if_absent(self, spec: TableSpec, table_name: str | None = None) -> None:
        self.append(create_empty_df(self.spark, spec.schema), spec, table_name)

    def append(
        self, df: DataFrame, spec: TableSpec, table_name: str | None = None
    ) -> None:
        """Insert ``df`` in parallel into ``table_name`` (default: ``spec.name``), creating the table if needed."""
        options = {
            "dbtable": table_name or spec.name,
            "numPartitions": self.connections,
            "batchsize": _JDBC_BATCH_SIZE,
        }
        # Key columns must be comparable, and some databases cannot compare their unbounded text type.
        string_keys = [
            self._name(column)
            for column in spec.key
            if spec.schema[column].dataType == STRING
        ]
        if string_keys:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR(255)" for name in string_keys
            )
        renamed_df = df.select(*spec.columns).toDF(*map(self._name, spec.columns))
        renamed_df.write.save(
            format="jdbc", mode="append", url=self.url, **self.properties, **options
        )

    def upsert(self, df: DataFrame, spec: TableSpec) -> None:
        """Atomically upsert ``df`` into the table by key.

        Executors write to a staging table, which is then merged into the target in one transaction. A task
        retried after committing stages duplicate rows; a unique index detects this and nothing is published.
        """
        staging = f"staging_{uuid.uuid4().hex}"
        columns, key_columns = (
            ", ".join(map(self._quoted, names)) for names in (spec.columns, spec.key)
        )
        join_condition = " AND ".join(
            f"{staging}.{name} = {spec.name}.{name}"
            for name in map(self._quoted, spec.key)
        )
        self.create_if_absent(spec)
        self.create_if_absent(spec, staging)
        try:
            self.append(df, spec, staging)
            self._transact(
                f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({key_columns})",
                f"DELETE FROM {spec.name} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})",
                f"INSERT INTO {spec.name} ({columns}) SELECT {columns} FROM {staging}",
            )
        finally:
            self._transact(f"DROP TABLE {staging}")

    def _name(self, column: str) -> str:
        return self.column_names.get(column, column)

    def _quoted(self, column: str) -> str:
        return f'"{self._name(column)}"'

    def _key_ranges(
        self, spec: TableSpec, window: TimeWindow | None
    ) -> dict[str, object]:
        if spec.schema[spec.key[0]].dataType == STRING:
            return {}
        key_column = self._quoted(spec.key[0])
        bounds_query = f"SELECT MIN({key_column}) AS low, MAX({key_column}) AS high FROM {spec.name}"
        if window:
            time_column = self._quoted(spec.dated_by)
            bounds_query += f" WHERE {time_column} >= '{window.start}' AND {time_column} < '{window.end}'"
        low, high = (bound or 0 for bound in self._load(query=bounds_query).first())
        return {
            "partitionColumn": key_column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }

    def _load(self, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            preferTimestampNTZ=True, fetchsize=_JDBC_BATCH_SIZE
        )
        return reader.load(url=self.url, **self.properties, **options)

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
