"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.jobs import facts
from scorelake.jobs.environment import Environment
from scorelake.jobs.ingest import validate_answers
from scorelake.operators import quality, submissions
from scorelake.operators.frames import union_by_name
from scorelake.sources.tables import Sources


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every key that should be unique for nulls and duplicates."""
    sources = Sources.parquet(spark, data_dir)
    unique_keys = [
        (spec, spec.key) for spec in (*schemas.PLATFORM_TABLES, schemas.SESSION_UPDATES)
    ]
    unique_keys.append((schemas.SUBMISSIONS, schemas.ATTEMPT_KEY))
    return union_by_name(
        _with_labels(
            quality.audit_key(sources.read(spec), key),
            key_name=f"{spec.name}.{'+'.join(key)}",
        )
        for spec, key in unique_keys
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key for values with no matching parent row."""
    sources = Sources.parquet(spark, data_dir)
    parent_dfs = {spec.key[0]: sources.read(spec) for spec in schemas.PLATFORM_TABLES}
    return union_by_name(
        _with_labels(
            quality.audit_foreign_key(
                sources.read(child_spec), parent_dfs[column], column
            ),
            child_table=child_spec.name,
            child_column=column,
        )
        for child_spec in schemas.PLATFORM_TABLES
        for column in child_spec.columns
        if column in parent_dfs and column not in child_spec.key
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student or teacher accounts that share an email address."""
    sources = Sources.parquet(spark, data_dir)
    return union_by_name(
        _with_labels(
            quality.shared_emails(sources.read(spec), spec.key[0]), table_name=spec.name
        )
        for spec in (schemas.STUDENTS, schemas.TEACHERS)
    )


def invalid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session and submission statuses that are not among the allowed values."""
    sources = Sources.parquet(spark, data_dir)
    checks = [
        (schemas.SESSIONS, "status", schemas.SESSION_STATUSES),
        (schemas.SUBMISSIONS, "completion_status", schemas.COMPLETION_STATUSES),
    ]
    return union_by_name(
        _with_labels(
            quality.find_invalid_values(
                sources.read(spec), column, allowed, spec.key[0]
            ),
            table_name=spec.name,
        )
        for spec, column, allowed in checks
    )


def repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests that a student submitted more than once, along with the effective submission."""
    return submissions.repeated_submissions(
        Sources.parquet(spark, data_dir).submissions
    )


def quarantine_inconsistent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate answers, quarantine the invalid ones and return their rejection reasons."""
    env = Environment.trial(spark, data_dir)
    validate_answers(env.warehouse, env.sources())
    return env.warehouse[schemas.REJECTED_ANSWERS].read().select("answer_id", "reason")


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw answer counts with the fact tables per test, breaking down dropped answers by reason."""
    env = Environment.trial(spark, data_dir)
    sources = env.sources()
    facts.build_interactions(env.warehouse, sources)
    facts.build_summaries(env.warehouse, sources)
    fact_dfs = (
        env.warehouse[spec].read()
        for spec in (schemas.INTERACTION_FACT, schemas.SUMMARY_FACT)
    )
    return quality.reconcile_answer_counts(
        sources.answers, sources.questions, sources.sessions, *fact_dfs
    )


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")
