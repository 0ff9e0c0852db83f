"""Replay existing tables through a streaming job to test it on historical data."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from scorelake.jobs.environment import Environment
from scorelake.operators.frames import split_into_batches
from scorelake.schemas import TableSpec
from scorelake.session import COMPACT_PARQUET_OPTIONS, new_scratch_path
from scorelake.sources.tables import Sources


def replay(
    env: Environment,
    start_query: Callable[[Environment, Sources], StreamingQuery],
    *specs: TableSpec,
) -> None:
    """Replay all rows of the given source tables through a stream in several out-of-order batches.

    The query is started for each batch and stops after processing it, as it would under a scheduler.
    """
    sources = env.sources()
    landing_path = new_scratch_path(env.spark, "landing")
    batches_per_table = [
        split_into_batches(sources.read(spec), _get_arrival_order_column(spec))
        for spec in specs
    ]
    for batch_dfs in zip(*batches_per_table, strict=True):
        for spec, batch_df in zip(specs, batch_dfs, strict=True):
            batch_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                f"{landing_path}/{spec.name}", mode="append"
            )
        start_query(env, Sources.landing(env.spark, landing_path)).awaitTermination()


def _get_arrival_order_column(spec: TableSpec) -> str:
    return "received_at" if "received_at" in spec.columns else spec.key[0]
