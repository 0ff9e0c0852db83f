"""Schema, key and partitioning definitions for all input and output tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# An attempt is one student's work on one test; an interaction is their work on one of its questions.
ATTEMPT_KEY = ("student_id", "test_id")
INTERACTION_KEY = ("student_id", "test_id", "question_id")

# Partition column for Parquet tables.
PARTITION_COLUMN = "day"

# Tables whose key includes this column are sorted by it within each file.
CLUSTER_COLUMN = "test_id"

COMPLETED = "completed"
COMPLETION_STATUSES = (COMPLETED, "timeout", "skipped", "incomplete")
SESSION_STATUSES = ("active", "expired")
SUCCESS = "success"
FAILED = "failed"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    Attributes:
        name: The table's name on the file system or in the database.
        schema: The columns exposed to readers.
        key: The merge key, used to match incoming changes to stored rows.
        dated_by: The timestamp column, if any, that assigns a row to a load window and a partition.
        partition_days: Days per partition. Tables with about one row per answer use daily partitions; the
            others are much smaller and use weekly ones. Must not change once data has been written.
        bookkeeping: Additional metadata columns that the warehouse stores to support incremental merges.
        unique: Whether the stored table has one row per key, which rules out key skew.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    partition_days: int = 7
    bookkeeping: StructType = field(default_factory=StructType)
    unique: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.bookkeeping])


def _build_schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in column_types.items()),
        ]
    )


# Platform source tables.

STUDENTS = TableSpec(
    "students",
    _build_schema(student_id=BIGINT, name=STRING, email=STRING),
    key=("student_id",),
)
TEACHERS = TableSpec(
    "teachers",
    _build_schema(teacher_id=BIGINT, name=STRING, email=STRING, department=STRING),
    key=("teacher_id",),
)
TESTS = TableSpec(
    "tests",
    _build_schema(
        test_id=BIGINT,
        teacher_id=BIGINT,
        title=STRING,
        start_time=TIMESTAMP,
        deadline=TIMESTAMP,
    ),
    key=("test_id",),
    dated_by="start_time",
)
QUESTIONS = TableSpec(
    "questions",
    _build_schema(
        question_id=BIGINT,
        test_id=BIGINT,
        sequence_no=BIGINT,
        question_text=STRING,
        options=STRING,
        correct_option=STRING,
    ),
    key=("question_id",),
)
SESSIONS = TableSpec(
    "sessions",
    _build_schema(
        session_id=BIGINT,
        student_id=BIGINT,
        test_id=BIGINT,
        start_time=TIMESTAMP,
        expiry_time=TIMESTAMP,
        status=STRING,
    ),
    key=("session_id",),
    dated_by="start_time",
    bookkeeping=_build_schema(extracted_at=TIMESTAMP),
)
ANSWERS = TableSpec(
    "answers",
    _build_schema(
        answer_id=BIGINT,
        student_id=BIGINT,
        test_id=BIGINT,
        question_id=BIGINT,
        session_id=BIGINT,
        submitted_option=STRING,
        answered_at=TIMESTAMP,
    ),
    key=("answer_id",),
    dated_by="answered_at",
    partition_days=1,
    bookkeeping=_build_schema(received_at=TIMESTAMP, file_name=STRING, line_no=BIGINT),
)
SUBMISSIONS = TableSpec(
    "submissions",
    _build_schema(
        submission_id=BIGINT,
        student_id=BIGINT,
        test_id=BIGINT,
        submit_time=TIMESTAMP,
        completion_status=STRING,
    ),
    key=("submission_id",),
    dated_by="submit_time",
)
PLATFORM_TABLES = (STUDENTS, TEACHERS, TESTS, QUESTIONS, SESSIONS, ANSWERS, SUBMISSIONS)

# Change feeds not yet applied to the platform tables.

SESSION_UPDATES = TableSpec(
    "session_updates", SESSIONS.stored_schema, key=("session_id",)
)
ANSWER_LINES = TableSpec(
    "answer_lines",
    _build_schema(file_name=STRING, line_no=BIGINT, received_at=TIMESTAMP, line=STRING),
    key=("file_name", "line_no"),
)

# Arrival logs: when each row reached the platform database. A row may have duplicate entries or none at all.

ANSWER_ARRIVALS = TableSpec(
    "answer_arrivals",
    _build_schema(answer_id=BIGINT, arrived_at=TIMESTAMP),
    dated_by="arrived_at",
)
SUBMISSION_ARRIVALS = TableSpec(
    "submission_arrivals",
    _build_schema(submission_id=BIGINT, arrived_at=TIMESTAMP),
    dated_by="arrived_at",
)
ARRIVAL_LOGS = (ANSWER_ARRIVALS, SUBMISSION_ARRIVALS)

# ETL run history and the latest run of each job.

ETL_RUNS = TableSpec(
    "etl_runs",
    _build_schema(
        run_id=BIGINT,
        job_name=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        status=STRING,
        recorded_at=TIMESTAMP,
    ),
    key=("run_id",),
)
ETL_METADATA = TableSpec(
    "etl_metadata",
    _build_schema(job_name=STRING, last_run_time=TIMESTAMP, status=STRING),
    key=("job_name",),
    bookkeeping=_build_schema(run_id=BIGINT, recorded_at=TIMESTAMP),
)
# High-water mark for the late-answer merge: the highest ID processed and the latest timestamp up to that ID.
LATE_MERGE_MARK = TableSpec(
    "late_merge_mark", _build_schema(answer_id=BIGINT, answered_at=TIMESTAMP)
)

# Corrections that override the platform's answer keys.
KEY_CORRECTIONS = TableSpec(
    "key_corrections",
    _build_schema(question_id=BIGINT, correct_option=STRING),
    key=("question_id",),
)

# Fact tables.

# Partial aggregate of an interaction's answers within one clock hour.
INTERACTION_HOUR_SCHEMA = _build_schema(
    first_answer_time=TIMESTAMP,
    last_answer_time=TIMESTAMP,
    last_answer_id=BIGINT,
    final_answer_option=STRING,
    is_correct=BOOLEAN,
    answer_count=BIGINT,
)
INTERACTION_FACT = TableSpec(
    "question_interaction_fact",
    _build_schema(
        student_id=BIGINT,
        test_id=BIGINT,
        question_id=BIGINT,
        first_answer_time=TIMESTAMP,
        last_answer_time=TIMESTAMP,
        answer_count=BIGINT,
        final_answer_option=STRING,
        is_correct=BOOLEAN,
        revisited=BOOLEAN,
        time_spent=DOUBLE,
    ),
    key=INTERACTION_KEY,
    dated_by="last_answer_time",
    partition_days=1,
    bookkeeping=_build_schema(
        last_answer_id=BIGINT, hours=ArrayType(INTERACTION_HOUR_SCHEMA)
    ),
    unique=True,
)
# The interaction fact as written by a loader that appends each window's rows instead of merging them.
APPENDED_INTERACTIONS = TableSpec(
    "appended_interactions",
    INTERACTION_FACT.schema,
    key=INTERACTION_KEY,
    bookkeeping=_build_schema(windows_merged=BIGINT),
)
SUMMARY_FACT = TableSpec(
    "test_summary_fact",
    _build_schema(
        student_id=BIGINT,
        test_id=BIGINT,
        test_start_time=TIMESTAMP,
        test_submit_time=TIMESTAMP,
        completion_status=STRING,
        total_sessions=BIGINT,
        total_questions=BIGINT,
        questions_answered=BIGINT,
        questions_revisited=BIGINT,
        avg_time_per_question=DOUBLE,
        total_time_spent=DOUBLE,
        score=DOUBLE,
    ),
    key=ATTEMPT_KEY,
    dated_by="first_answer_time",
    bookkeeping=_build_schema(first_answer_time=TIMESTAMP),
    unique=True,
)
FUNNEL_FACT = TableSpec(
    "test_funnel_fact",
    _build_schema(
        test_id=BIGINT,
        questions_created=BIGINT,
        students_enrolled=BIGINT,
        students_started=BIGINT,
        students_completed=BIGINT,
        students_answered_all=BIGINT,
        students_dropped_midway=BIGINT,
    ),
    key=("test_id",),
    dated_by="start_time",
    bookkeeping=_build_schema(start_time=TIMESTAMP),
    unique=True,
)
SUBMISSION_FUNNEL_FACT = TableSpec(
    "submission_funnel_fact",
    _build_schema(
        test_id=BIGINT,
        total_submissions=BIGINT,
        completed_submissions=BIGINT,
        incomplete_submissions=BIGINT,
        completion_rate=DOUBLE,
        avg_submit_time=DOUBLE,
    ),
    key=("test_id",),
)
ACCURACY_FACT = TableSpec(
    "test_accuracy_fact",
    _build_schema(
        student_id=BIGINT,
        test_id=BIGINT,
        total_questions=BIGINT,
        questions_attempted=BIGINT,
        questions_revisited=BIGINT,
        correct_answers=BIGINT,
        avg_time_per_question=DOUBLE,
        accuracy_percent=DOUBLE,
        total_sessions=BIGINT,
        test_start_time=TIMESTAMP,
        test_submit_time=TIMESTAMP,
        completion_status=STRING,
        time_spent=DOUBLE,
    ),
    key=ATTEMPT_KEY,
)

# Staging and quarantine tables.

ENRICHED_ANSWERS = TableSpec(
    "enriched_answers",
    _build_schema(
        *ANSWERS.schema,
        correct_option=STRING,
        is_correct=BOOLEAN,
        session_start=TIMESTAMP,
        expiry_time=TIMESTAMP,
        submit_time=TIMESTAMP,
        completion_status=STRING,
    ),
    key=ANSWERS.key,
)
VALID_ANSWERS = TableSpec("valid_answers", ANSWERS.schema, key=ANSWERS.key)
REJECTED_ANSWERS = TableSpec(
    "rejected_answers", _build_schema(*ANSWERS.schema, reason=STRING), key=ANSWERS.key
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    _build_schema(*ANSWER_LINES.schema, reason=STRING),
    key=(*ANSWER_LINES.key, "received_at"),
    dated_by="received_at",
)

# State tables for incremental jobs, used where the published rows lack the detail needed to merge new input.

ATTEMPT_PROGRESS = TableSpec(
    "attempt_progress",
    _build_schema(
        student_id=BIGINT,
        test_id=BIGINT,
        session_id=BIGINT,
        session_start=TIMESTAMP,
        question_block=BIGINT,
        question_bits=BIGINT,
        first_answer_time=TIMESTAMP,
        last_answer_time=TIMESTAMP,
        answer_count=BIGINT,
        correct_count=BIGINT,
    ),
    key=ATTEMPT_KEY,
    dated_by="first_answer_time",
    bookkeeping=_build_schema(hour=TIMESTAMP),
)
PARTICIPATION = TableSpec(
    "participation",
    _build_schema(
        student_id=BIGINT,
        test_id=BIGINT,
        question_block=BIGINT,
        question_bits=BIGINT,
        started=BOOLEAN,
        completed=BOOLEAN,
        dropped=BOOLEAN,
    ),
    key=("test_id",),
)
DISTINCT_ANSWERS = TableSpec(
    "distinct_answers",
    _build_schema(*ANSWERS.schema[1:], hour_start=TIMESTAMP),
    key=("test_id", "hour_start"),
    dated_by="hour_start",
    partition_days=1,
)
SUBMIT_TIMES = TableSpec(
    "submit_times",
    _build_schema(student_id=BIGINT, test_id=BIGINT, submit_time=TIMESTAMP),
    key=ATTEMPT_KEY,
)

# Monitoring tables maintained by streaming jobs.

HOURLY_ACTIVITY = TableSpec(
    "hourly_test_activity",
    _build_schema(
        test_id=BIGINT,
        hour_start=TIMESTAMP,
        answer_count=BIGINT,
        students=BIGINT,
        correct_count=BIGINT,
    ),
    key=("test_id", "hour_start"),
    dated_by="hour_start",
)
ACTIVITY_SPELLS = TableSpec(
    "activity_spells",
    _build_schema(
        session_id=BIGINT,
        spell_start=TIMESTAMP,
        spell_end=TIMESTAMP,
        answer_count=BIGINT,
    ),
    key=("session_id",),
    dated_by="spell_start",
)
UNSUBMITTED_SESSIONS = TableSpec(
    "unsubmitted_sessions",
    _build_schema(
        session_id=BIGINT,
        student_id=BIGINT,
        test_id=BIGINT,
        start_time=TIMESTAMP,
        expiry_time=TIMESTAMP,
    ),
    key=ATTEMPT_KEY,
    dated_by="start_time",
)

# Serving tables for the dashboard tabs.

DASHBOARD_HEADLINES = TableSpec(
    "dashboard_headlines",
    _build_schema(
        tests_started=BIGINT,
        tests_completed=BIGINT,
        most_attempted_test_id=BIGINT,
        peak_submission_hour=INT,
        active_sessions=BIGINT,
        expired_sessions=BIGINT,
        avg_score=DOUBLE,
        completion_rate=DOUBLE,
        tests_not_completed=BIGINT,
        avg_completion_seconds=DOUBLE,
        best_test_id=BIGINT,
        worst_test_id=BIGINT,
        most_revisited_question_id=BIGINT,
        most_incorrect_question_id=BIGINT,
        slowest_question_id=BIGINT,
        avg_question_accuracy=DOUBLE,
        abandoned_sessions=BIGINT,
        avg_duration_seconds=DOUBLE,
    ),
)
DASHBOARD_ACCURACY = TableSpec(
    "dashboard_accuracy",
    _build_schema(
        student_id=BIGINT,
        test_id=BIGINT,
        title=STRING,
        answer_date=DATE,
        answer_count=BIGINT,
        correct_count=BIGINT,
    ),
)
DASHBOARD_ATTEMPTS = TableSpec(
    "dashboard_attempts",
    _build_schema(
        student_id=BIGINT,
        test_id=BIGINT,
        title=STRING,
        attempt_date=DATE,
        completion=STRING,
        score=DOUBLE,
        total_time_spent=DOUBLE,
    ),
)
DASHBOARD_TESTS = TableSpec(
    "dashboard_tests",
    _build_schema(
        test_id=BIGINT,
        title=STRING,
        students_started=BIGINT,
        students_completed=BIGINT,
        total_attempts=BIGINT,
        avg_score=DOUBLE,
        avg_time_spent=DOUBLE,
        completion_rate=DOUBLE,
        has_highest_rate=BOOLEAN,
        has_lowest_rate=BOOLEAN,
    ),
)
QUESTION_TAGS = TableSpec(
    "question_topic_tags",
    _build_schema(question_id=BIGINT, topic=STRING),
    key=("question_id",),
)
DASHBOARD_QUESTIONS = TableSpec(
    "dashboard_questions",
    _build_schema(
        question_id=BIGINT,
        test_id=BIGINT,
        title=STRING,
        total_attempts=BIGINT,
        accuracy_percent=DOUBLE,
        revisit_count=BIGINT,
        avg_time_spent=DOUBLE,
        difficulty=STRING,
        topic=STRING,
    ),
)
DASHBOARD_SESSIONS = TableSpec(
    "dashboard_sessions",
    _build_schema(
        session_id=BIGINT,
        test_id=BIGINT,
        title=STRING,
        start_time=TIMESTAMP,
        expiry_time=TIMESTAMP,
        status=STRING,
        stored_status_differs=BOOLEAN,
    ),
)

# Registry of all table specs above, keyed by name.
TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
