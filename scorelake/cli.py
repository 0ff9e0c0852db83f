"""Command-line interface: ``python -m scorelake COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas
from scorelake.functions.times import TimeWindow, floor_to_hour
from scorelake.jobs import dashboard, facts, ingest, repairs
from scorelake.jobs.alerts import ALERTS, alert_failure, alert_handlers
from scorelake.jobs.audit import find_answer_count_mismatches
from scorelake.jobs.environment import Environment, UnknownEnvironmentError
from scorelake.jobs.kpis import KPIS, compute_kpis
from scorelake.jobs.loads import (
    HOURLY_JOBS,
    LoadFailed,
    backfill,
    refuse_unfinished,
    run_loads,
)
from scorelake.jobs.run_log import refresh_metadata, utc_now
from scorelake.jobs.setup import set_up_warehouse
from scorelake.operators.filters import DashboardFilter
from scorelake.plans.catalog import discover_queries
from scorelake.session import build_session, checkpoint
from scorelake.sources.tables import Sources, read_answer_files
from scorelake.streaming import facts as fact_streams
from scorelake.streaming import monitors

_HOURLY_JOBS_BY_NAME = {job.name: job for job in HOURLY_JOBS}
_REBUILD_JOBS = {
    schemas.QUESTION_TAGS.name: dashboard.rebuild_topic_tags,
    schemas.SUBMISSION_FUNNEL_FACT.name: facts.rebuild_submission_funnel,
    schemas.ACCURACY_FACT.name: facts.rebuild_accuracy_fact,
    schemas.ENRICHED_ANSWERS.name: ingest.stage_enriched_answers,
    schemas.VALID_ANSWERS.name: ingest.validate_answers,
}
_STREAMING_JOBS = {
    schemas.ANSWERS.name: fact_streams.keep_answers,
    schemas.INTERACTION_FACT.name: fact_streams.keep_interaction_fact,
    schemas.SUMMARY_FACT.name: fact_streams.keep_summary_fact,
    schemas.FUNNEL_FACT.name: fact_streams.keep_funnel_fact,
    schemas.HOURLY_ACTIVITY.name: monitors.keep_hourly_activity,
    schemas.ACTIVITY_SPELLS.name: monitors.keep_activity_spells,
    schemas.UNSUBMITTED_SESSIONS.name: monitors.keep_unsubmitted_sessions,
}
# Maps each dashboard filter to the parser for its command-line value.
_FILTER_PARSERS = {
    "first_day": date.fromisoformat,
    "last_day": date.fromisoformat,
    "student_id": int,
    "question_id": int,
    **dict.fromkeys(
        ("title", "completion", "session_status", "difficulty", "topic"), str
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command in ("load", "backfill"):
        try:
            if window := TimeWindow.if_given(args.start, args.end):
                refuse_unfinished(window, utc_now())
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorelake").setLevel(logging.INFO)
    for handler in alert_handlers():
        ALERTS.addHandler(handler)

    spark = build_session(f"scorelake-{args.command}")
    if args.command == "query":
        return _run_named_query(spark, args) or 0
    try:
        env = Environment.named(spark, args.env)
    except UnknownEnvironmentError as error:
        parser.error(str(error))
    return _run_job(env, args)


def _run_job(env: Environment, args: argparse.Namespace) -> int:
    """Run a job and send an alert on failure, unless the job has already sent one."""
    try:
        return args.run(env, args) or 0
    except LoadFailed:
        raise
    except Exception as error:
        alert_failure(f"The job {args.command} in {args.env}", error)
        raise


def _setup(env: Environment, _args: argparse.Namespace) -> None:
    """Create any missing warehouse tables."""
    set_up_warehouse(env)


def _load(env: Environment, args: argparse.Namespace) -> int:
    """Load the fact tables since their last successful run, or between --start and --end if both are given."""
    jobs = [_HOURLY_JOBS_BY_NAME[name] for name in args.job or _HOURLY_JOBS_BY_NAME]
    runs = run_loads(
        env, args.start, args.end, loads=jobs, look_back_hours=args.look_back
    )
    for run in runs:
        print(run.load.name, run.window, run.status)
    return int(any(run.status != schemas.SUCCESS for run in runs))


def _backfill(env: Environment, args: argparse.Namespace) -> None:
    """Backfill one fact table for an explicit time window."""
    try:
        backfill(env, _HOURLY_JOBS_BY_NAME[args.job], args.start, args.end)
    finally:
        refresh_metadata(env.warehouse)


def _merge_late(env: Environment, _args: argparse.Namespace) -> None:
    """Merge late-arriving answers into the fact tables maintained by the hourly loads."""
    repairs.merge_late_answers(env.warehouse, env.sources())


def _repair(env: Environment, args: argparse.Namespace) -> None:
    """Backfill and list the windows missed by failed runs."""
    _write_or_show(repairs.backfill_gaps(env), args.output)


def _regrade(env: Environment, args: argparse.Namespace) -> None:
    """Apply answer key corrections to the stored fact tables and all future loads."""
    schema = schemas.KEY_CORRECTIONS.schema
    repairs.regrade(
        env,
        env.spark.read.csv(
            args.path, schema, header=True, enforceSchema=False, mode="FAILFAST"
        ),
    )


def _run_reconciliation(env: Environment, args: argparse.Namespace) -> int:
    """List tests whose answer counts differ between the source and the fact tables, and fail if there are any."""
    mismatches = checkpoint(
        find_answer_count_mismatches(
            env.warehouse, env.sources(), args.until or floor_to_hour(utc_now())
        )
    )
    _write_or_show(mismatches, args.output)
    return int(not mismatches.isEmpty())


def _rebuild(env: Environment, args: argparse.Namespace) -> None:
    """Fully rebuild a table from the sources."""
    _REBUILD_JOBS[args.table](env.warehouse, env.sources())


def _ingest(env: Environment, args: argparse.Namespace) -> None:
    """Upsert CSV answer files into the answers table."""
    ingest.ingest_answer_lines(env.warehouse, read_answer_files(env.spark, args.path))


def _update_sessions(env: Environment, _args: argparse.Namespace) -> None:
    """Upsert the staged session extracts into the sessions table."""
    ingest.apply_session_updates(env.warehouse, env.sources().session_updates)


def _refresh(env: Environment, args: argparse.Namespace) -> None:
    """Refresh the dashboard tables."""
    as_of = args.as_of or utc_now()
    dashboard.refresh_tabs(
        env.warehouse, env.sources(), as_of, from_facts=args.from_facts
    ).show(vertical=True)


def _show_tab(env: Environment, args: argparse.Namespace) -> None:
    """Query a dashboard tab with the given filters."""
    view = DashboardFilter(**{name: getattr(args, name) for name in _FILTER_PARSERS})
    _write_or_show(
        dashboard.TABS[args.tab](env.warehouse, {"chosen": view}).drop("view_name"),
        args.output,
    )


def _show_kpis(env: Environment, args: argparse.Namespace) -> None:
    """Compute KPIs from the stored fact tables."""
    _write_or_show(compute_kpis(env, args.kpi or KPIS), args.output)


def _run_stream(env: Environment, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from the files in a landing directory."""
    _STREAMING_JOBS[args.table](
        env, Sources.landing(env.spark, args.landing), args.every
    ).awaitTermination()


def _compact(env: Environment, args: argparse.Namespace) -> None:
    """Compact a table into fewer files. No other job may write to it concurrently."""
    env.warehouse[schemas.TABLES[args.table]].compact()


def _list_superseded(env: Environment, _args: argparse.Namespace) -> None:
    """List the warehouse directories superseded by later writes."""
    for table in env.warehouse.tables():
        for path in table.folder.superseded():
            print(path)


def _run_sql(env: Environment, args: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    env.warehouse.register_views()
    _write_or_show(env.spark.sql(args.statement), args.output)


def _run_named_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a directory of Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scorelake", description="Analytics for a multiple-choice test platform."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(
        name: str, handler: Callable[[Environment, argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--env", required=True, help="the environment, such as dev or prod"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_job("setup", _setup)
    load_parser = add_job("load", _load)
    backfill_parser = add_job("backfill", _backfill)
    load_parser.add_argument(
        "--job",
        action="append",
        choices=_HOURLY_JOBS_BY_NAME,
        help="run only this load; may be repeated",
    )
    load_parser.add_argument(
        "--look-back",
        type=int,
        default=0,
        metavar="HOURS",
        help="also reload the hours before",
    )
    backfill_parser.add_argument("job", choices=_HOURLY_JOBS_BY_NAME)
    for subparser in (load_parser, backfill_parser):
        for flag in ("--start", "--end"):
            subparser.add_argument(
                flag, required=subparser is backfill_parser, metavar="'YYYY:MM:DD HH'"
            )
    add_job("merge-late", _merge_late)
    repair_parser = add_job("repair", _repair)
    add_job("regrade", _regrade).add_argument(
        "path", help="a CSV file with the header question_id,correct_option"
    )
    reconcile_parser = add_job("reconcile", _run_reconciliation)
    reconcile_parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="default: the last whole hour, in UTC",
    )
    add_job("rebuild", _rebuild).add_argument("table", choices=_REBUILD_JOBS)
    add_job("ingest", _ingest).add_argument("path", help="a file, folder or glob")
    add_job("update-sessions", _update_sessions)
    refresh_parser = add_job("refresh", _refresh)
    refresh_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    refresh_parser.add_argument(
        "--from-facts",
        action="store_true",
        help="read the stored facts, which must be complete",
    )
    tab_parser = add_job("tab", _show_tab)
    tab_parser.add_argument("tab", choices=dashboard.TABS)
    for name, parse in _FILTER_PARSERS.items():
        tab_parser.add_argument(f"--{name.replace('_', '-')}", type=parse)
    kpis_parser = add_job("kpis", _show_kpis)
    kpis_parser.add_argument(
        "--kpi",
        action="append",
        choices=KPIS,
        help="answer only this figure; may be repeated",
    )
    stream_parser = add_job("stream", _run_stream)
    stream_parser.add_argument("table", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="holds a folder of Parquet files per input table",
    )
    stream_parser.add_argument(
        "--every",
        help="such as '5 minutes'; default: work off what has landed and stop",
    )
    add_job("compact", _compact).add_argument(
        "table", choices=schemas.TABLES, metavar="TABLE"
    )
    add_job("superseded", _list_superseded)
    sql_parser = add_job("sql", _run_sql)
    sql_parser.add_argument("statement")

    queries = discover_queries()
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help=_run_named_query.__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of source tables"
    )
    for subparser in (
        reconcile_parser,
        repair_parser,
        tab_parser,
        kpis_parser,
        sql_parser,
        query_parser,
    ):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; default: print its first rows",
        )
    return parser
