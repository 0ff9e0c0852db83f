"""Source and warehouse configuration for a deployment environment such as ``dev`` or ``prod``."""

import os
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas
from scorelake.functions.times import TimeWindow
from scorelake.operators.arrivals import filter_arrived_before
from scorelake.operators.frames import create_empty_df
from scorelake.operators.interactions import apply_key_corrections
from scorelake.operators.keys import prune_to_referenced_range
from scorelake.schemas import TableSpec
from scorelake.session import new_scratch_path
from scorelake.sources.database import Database
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse


class UnknownEnvironmentError(ValueError):
    """Raised when the named environment is not configured."""


@dataclass(frozen=True)
class Environment:
    """A warehouse and its upstream sources.

    Attributes:
        warehouse: The warehouse that jobs write to.
        parquet_folder: Directory containing the platform's tables as Parquet.
        csv_folder: Directory containing CSV exports of the same tables, used if ``parquet_folder`` is unset.
        database: The platform's database. It is the source if neither directory is set, and loads
            publish their fact tables to it.
        ingested: Names of source tables to read from the warehouse instead, where they are kept
            up to date from answer files or session extracts.
        arrival_logs: Whether the platform logs row arrival times. If not, event time is used as arrival time.
    """

    warehouse: Warehouse
    parquet_folder: str | None = None
    csv_folder: str | None = None
    database: Database | None = None
    ingested: Collection[str] = ()
    arrival_logs: bool = False

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, env_vars: Mapping[str, str] = os.environ
    ) -> Self:
        """Build an environment from the ``SCORELAKE_<NAME>_*`` environment variables."""
        prefix = f"SCORELAKE_{name.upper()}_"
        settings = {
            key.removeprefix(prefix): value
            for key, value in env_vars.items()
            if key.startswith(prefix)
        }
        if not settings.get("WAREHOUSE") or not any(
            map(settings.get, ("PARQUET", "CSV", "JDBC_URL"))
        ):
            raise UnknownEnvironmentError(
                f"unknown environment {name!r}: set {prefix}WAREHOUSE and one of {prefix}PARQUET, _CSV and _JDBC_URL"
            )
        return cls(
            Warehouse(spark, settings["WAREHOUSE"]),
            parquet_folder=settings.get("PARQUET"),
            csv_folder=settings.get("CSV"),
            database=(
                _build_database(spark, settings) if settings.get("JDBC_URL") else None
            ),
            ingested=_parse_list(settings.get("INGESTED", "")),
            arrival_logs=settings.get("ARRIVAL_LOGS") == "true",
        )

    @classmethod
    def trial(
        cls, spark: SparkSession, parquet_folder: str, *, arrival_logs: bool = False
    ) -> Self:
        """Create an environment with an empty warehouse in the session's shared scratch directory."""
        return cls(
            Warehouse(spark, new_scratch_path(spark, "warehouse")),
            parquet_folder,
            arrival_logs=arrival_logs,
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def platform(self, *, verify: bool = False) -> Sources:
        """Return the platform's current source tables. See :meth:`Sources.parquet` for ``verify``."""
        if self.parquet_folder:
            return Sources.parquet(self.spark, self.parquet_folder, verify=verify)
        if self.csv_folder:
            return Sources.csv(self.spark, self.csv_folder)
        return Sources(self.database.extract)

    def sources(self, known_at: datetime | None = None) -> Sources:
        """Return the job input tables, reading ingested tables from the warehouse and the rest from the platform.

        Answer key corrections are applied to the questions. Answers whose first logged arrival is at or
        after ``known_at`` are excluded, so that a historical run gets a point-in-time view of them.
        """
        platform = self.platform()

        def read_table(spec: TableSpec, window: TimeWindow | None) -> DataFrame:
            if spec in schemas.ARRIVAL_LOGS and not self.arrival_logs:
                return create_empty_df(self.spark, spec.schema)
            df = (
                self.warehouse[spec].read(window)
                if spec.name in self.ingested
                else platform.read(spec, window)
            )
            if (
                spec is schemas.QUESTIONS
                and self.warehouse[schemas.KEY_CORRECTIONS].exists()
            ):
                return apply_key_corrections(
                    df, self.warehouse[schemas.KEY_CORRECTIONS].read()
                )
            if spec is schemas.ANSWERS and known_at and self.arrival_logs:
                df = df.filter(window.contains(spec.dated_by)) if window else df
                return filter_arrived_before(
                    df,
                    *prune_to_referenced_range(df, platform.answer_arrivals),
                    spec.dated_by,
                    known_at,
                )
            return df

        return Sources(read_table)


def _build_database(spark: SparkSession, settings: Mapping[str, str]) -> Database:
    properties = {
        name: settings.get(f"JDBC_{name.upper()}")
        for name in ("user", "password", "driver")
    }
    return Database(
        spark,
        settings["JDBC_URL"],
        properties={name: value for name, value in properties.items() if value},
        column_names=dict(
            pair.split("=") for pair in _parse_list(settings.get("JDBC_COLUMNS", ""))
        ),
        connections=int(settings.get("JDBC_CONNECTIONS", Database.connections)),
    )


def _parse_list(value: str) -> list[str]:
    return value.replace(",", " ").split()
