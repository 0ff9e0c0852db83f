"""KPIs computed from the warehouse fact tables, without reading the source tables."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake.jobs.environment import Environment
from scorelake.operators.frames import create_empty_df, union_by_name
from scorelake.operators.question_stats import RANKING_LENGTH, compute_question_metrics
from scorelake.operators.students import work_per_test
from scorelake.schemas import INTERACTION_FACT, INTERACTION_KEY, SUBMISSION_FUNNEL_FACT
from scorelake.session import checkpoint
from scorelake.sources.warehouse import Warehouse

_KPI_SCHEMA = (
    "kpi string, student_id bigint, test_id bigint, question_id bigint, value double"
)


class Kpi(NamedTuple):
    """A KPI definition: one ``column`` of the metrics that ``figures`` returns, limited to the top ten if ``ranked``."""

    figures: Callable[[Warehouse], DataFrame]
    column: str
    ranked: bool = False


def _get_question_metrics(warehouse: Warehouse) -> DataFrame:
    return compute_question_metrics(warehouse[INTERACTION_FACT].read())


def _get_attempt_metrics(warehouse: Warehouse) -> DataFrame:
    return work_per_test(warehouse[INTERACTION_FACT].read())


def _get_test_metrics(warehouse: Warehouse) -> DataFrame:
    return warehouse[SUBMISSION_FUNNEL_FACT].read()


KPIS = {
    "answer_time": Kpi(_get_question_metrics, "avg_time_spent"),
    "slowest": Kpi(_get_question_metrics, "avg_time_spent", ranked=True),
    "most_correct": Kpi(_get_question_metrics, "accuracy_percent", ranked=True),
    "most_revisited": Kpi(_get_question_metrics, "revisit_rate_percent", ranked=True),
    "total_time_spent": Kpi(_get_attempt_metrics, "total_time_spent"),
    "questions_touched": Kpi(_get_attempt_metrics, "questions_touched"),
    "total_correct": Kpi(_get_attempt_metrics, "total_correct"),
    "completion_rate": Kpi(_get_test_metrics, "completion_rate"),
}


def compute_kpis(env: Environment, names: Iterable[str] = KPIS) -> DataFrame:
    """Return one row per requested KPI and key. KPIs at the same grain share one scan of their fact table."""
    selected_kpis = {name: KPIS[name] for name in names}
    metrics_by_loader = {
        loader: checkpoint(loader(env.warehouse))
        for loader in {kpi.figures for kpi in selected_kpis.values()}
    }
    kpi_dfs = [create_empty_df(env.spark, StructType.fromDDL(_KPI_SCHEMA))]
    for name, kpi in selected_kpis.items():
        metrics_df = metrics_by_loader[kpi.figures]
        key_columns = [
            column for column in INTERACTION_KEY if column in metrics_df.columns
        ]
        kpi_df = metrics_df.select(
            F.lit(name).alias("kpi"),
            *key_columns,
            F.col(kpi.column).cast("double").alias("value")
        )
        kpi_dfs.append(
            kpi_df.orderBy(F.desc("value"), *key_columns).limit(RANKING_LENGTH)
            if kpi.ranked
            else kpi_df
        )
    return union_by_name(kpi_dfs)
