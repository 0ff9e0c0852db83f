"""Small source tables that are as awkward as their keys allow. All content is made up for the tests.

Every column but the primary key has nulls, references point nowhere, ids are negative or huge, times
tie and lie on and next to the moments that the queries cut at, and one stuck device gives a third of
the answers.
"""

import random
from datetime import datetime, timedelta

from scorelake.functions.times import HOUR, TimeWindow
from scorelake.operators.answer_lines import HEADER
from scorelake.plans.defaults import (
    AS_OF,
    BACKFILL_BOUNDS,
    FORECAST_CUTOFF,
    PREDICTION_CUTOFF,
    TERM_BOUNDS,
)

UNKNOWN_ID = 424_242
STUDENT_IDS = [-3, 0, *range(1, 13), 2**31, 2**62]
TEACHER_IDS = [1, 2, 3, 2**40]
TEST_IDS = [-1, 0, 5, 6, 7, 8, 2**33]

_TERM = TimeWindow.parse(*TERM_BOUNDS)
_BACKFILL = TimeWindow.parse(*BACKFILL_BOUNDS)
_BOUNDARY_TIMES = [
    _TERM.start,
    _BACKFILL.start,
    datetime(2024, 5, 1),
    PREDICTION_CUTOFF,
    FORECAST_CUTOFF,
    _BACKFILL.end,
    AS_OF,
]
_MICROSECOND = timedelta(microseconds=1)
_OFFSETS = [
    timedelta(minutes=minutes) + micros * _MICROSECOND
    for minutes in (-60, -10, 0, 10, 60)
    for micros in (-1, 0, 0, 1)
]

_CHOICES = [*"AAAABBBCD", "a", " A", "", "É", 'B,"C"']
_OPTIONS = [
    '{"A": "one", "B": "two", "C": "three"}',
    '{"A": "\\u00e9 \\"x\\"", "É": "", "": "blank key"}',
    '{"A": "first", "B": "other", "A": "last"}',
    "{}",
    '["A", "B"]',
    '{"A": "cut short"',
    '{"A": "x"} and more',
    "{'A': 'single quotes'}",
    "",
]
_EMAILS = [
    "ann@example.org",
    " Ann@Example.org ",
    "ÉVA@example.org",
    "éva@example.org",
    "\tann@example.org",
    "",
    " ",
]
_SESSION_STATUSES = ["active", "expired", "Active", ""]
_COMPLETION_STATUSES = [
    "completed",
    "completed",
    "completed",
    "timeout",
    "skipped",
    "incomplete",
    "Completed ",
    "",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    questions = _generate_questions(rng)
    sessions = _generate_sessions(rng)
    answers = _generate_answers(rng, questions, sessions)
    tables = {
        "students": [
            rng.row(student_id, "Made Up", rng.choice(_EMAILS))
            for student_id in STUDENT_IDS
        ],
        "teachers": [
            (teacher_id, "Made Up", rng.choice(_EMAILS[:2]), department)
            for teacher_id, department in zip(
                TEACHER_IDS, ("Maths", "Maths", "maths", None), strict=True
            )
        ],
        "tests": _tests(rng),
        "questions": questions,
        "sessions": sessions,
        "answers": answers,
        "submissions": _generate_submissions(rng, sessions),
        "session_updates": _generate_session_updates(rng, sessions),
        "answer_lines": _generate_answer_lines(rng, answers),
        "etl_runs": _generate_runs(rng),
    }
    return tables | {
        "answer_arrivals": _generate_arrivals(
            rng, [(row[0], row[6]) for row in answers]
        ),
        "submission_arrivals": _generate_arrivals(
            rng, [(row[0], row[3]) for row in tables["submissions"]]
        ),
    }


class _RandomDataGenerator(random.Random):
    def row(self, key: object, *values: object) -> tuple:
        """Build a row in which any value except the key may be randomly set to null."""
        return (key, *(None if self.random() < 0.05 else value for value in values))

    def reference(self, ids: list[int]) -> int:
        return self.choice([*ids, UNKNOWN_ID])

    def near(self, base_time: datetime | None = None) -> datetime:
        jitter = timedelta(microseconds=self.randrange(3 * 3600 * 10**6))
        return (base_time or self.choice(_BOUNDARY_TIMES)) + (
            jitter if self.random() < 0.25 else self.choice(_OFFSETS)
        )


def _tests(rng: _RandomDataGenerator) -> list[tuple]:
    titles = [
        "General placement quiz",
        "General placement quiz",
        "general placement quiz",
        'Unit "4"',
        None,
    ]
    attempted_tests = [
        rng.row(
            test_id,
            rng.reference(TEACHER_IDS),
            titles[index % len(titles)],
            _BOUNDARY_TIMES[index],
            rng.near(),
        )
        for index, test_id in enumerate(TEST_IDS)
    ]
    return [
        *attempted_tests,
        (100, 1, "Nobody takes this", _BACKFILL.end - _MICROSECOND, None),
        (101, None, "Never opens", None, None),
    ]


def _generate_questions(rng: _RandomDataGenerator) -> list[tuple]:
    question_ids = [*range(-5, 60), *(rng.randrange(2**62) for _ in range(15))]
    texts = [
        "Add the fractions.",
        "Name the capital,\nof Perú.",
        "解方程",
        "",
        "Derive it. " * 500,
    ]
    return [
        rng.row(
            question_id,
            rng.reference(TEST_IDS),
            rng.randrange(-1, 9),
            rng.choice(texts),
            rng.choice(_OPTIONS),
            rng.choice("AAABBa"),
        )
        for question_id in question_ids
    ]


def _generate_sessions(rng: _RandomDataGenerator) -> list[tuple]:
    sessions = []
    for index in range(-2, 150):
        start = rng.near()
        status = rng.choice(_SESSION_STATUSES)
        attempt_key = (
            (rng.reference(STUDENT_IDS), rng.reference(TEST_IDS))
            if index % 3
            else (STUDENT_IDS[0], TEST_IDS[0])
        )
        sessions.append(
            rng.row(index * 2**30, *attempt_key, start, rng.near(start), status)
        )
    return sessions


def _generate_answers(
    rng: _RandomDataGenerator, questions: list[tuple], sessions: list[tuple]
) -> list[tuple]:
    question_ids_by_test = {
        test_id: [question[0] for question in questions if question[1] == test_id]
        for test_id in TEST_IDS
    }
    base_answers = []
    for session_id, student_id, test_id, start, *_ in sessions:
        question_ids = question_ids_by_test.get(test_id, [1, 2, 3])
        extra_ids = rng.choices([*question_ids, UNKNOWN_ID, 7], k=rng.randrange(5))
        for question_id in rng.choice(
            [[], question_ids, question_ids[:3] + extra_ids, question_ids + extra_ids]
        ):
            answer_session_id = (
                session_id if rng.random() < 0.9 else rng.choice([UNKNOWN_ID, 0])
            )
            base_answers.append(
                rng.row(
                    0,
                    student_id,
                    test_id,
                    question_id,
                    answer_session_id,
                    rng.choice(_CHOICES),
                    rng.near(start),
                )[1:]
            )
    duplicate_answers = rng.sample(base_answers, 30)
    hot_key = (STUDENT_IDS[0], TEST_IDS[0], question_ids_by_test[TEST_IDS[0]][0], 0)
    skewed_answers = [
        (*hot_key, rng.choice("AB"), rng.near()) for _ in range(len(base_answers) // 2)
    ]

    # In each of two tests, three extra students submit identical wrong answers, and a fourth matches all but one.
    copied_answers = [
        (student_id, test_id, question_id, 0, "D", rng.near(PREDICTION_CUTOFF))
        for test_id, colluding_ids in (
            (TEST_IDS[2], (21, 22, 23, 24)),
            (TEST_IDS[3], (23, 25, 26, 27)),
        )
        for student_id in colluding_ids
        for question_id in range(5 if student_id == colluding_ids[-1] else 6)
    ]
    rows = base_answers + duplicate_answers + skewed_answers + copied_answers
    rows.sort(
        key=lambda row: (row[-1] or AS_OF) + rng.choice([0, 0, 0, 0, 2, 400]) * HOUR
    )
    return [(index * 2**33 - 5, *row) for index, row in enumerate(rows)]


def _generate_submissions(
    rng: _RandomDataGenerator, sessions: list[tuple]
) -> list[tuple]:
    submissions = []
    for submission_id, (_, student_id, test_id, start, expiry, _) in enumerate(
        rng.choices(sessions, k=140)
    ):
        submit_time = rng.choice([start, expiry, rng.near(start)])
        submissions.append(
            rng.row(
                submission_id,
                student_id,
                test_id,
                submit_time,
                rng.choice(_COMPLETION_STATUSES),
            )
        )
    return submissions


def _generate_session_updates(
    rng: _RandomDataGenerator, sessions: list[tuple]
) -> list[tuple]:
    versions = {}
    for session in rng.choices([*sessions[:30], (UNKNOWN_ID, *sessions[0][1:])], k=90):
        extracted_at = AS_OF - rng.randrange(6) * HOUR
        updated_session = rng.row(
            *session[:3], rng.choice([session[3], rng.near()]), rng.near(), "expired"
        )
        versions[session[0], extracted_at] = (
            *rng.choice([session, updated_session]),
            extracted_at,
        )
    updates = list(versions.values())
    return updates + updates[:10]


def _generate_answer_lines(
    rng: _RandomDataGenerator, answers: list[tuple]
) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    def corrupt_line(line: str) -> str:
        position = rng.randrange(len(line))
        return (
            line[:position]
            + rng.choice(['"', ",", " ", "", "9", "x", "٣"])
            + line[position + rng.randrange(2) :]
        )

    lines = []
    new_answers = [(answer_id, *answers[answer_id][1:]) for answer_id in range(20)]
    for index, file_name in enumerate(
        ["a.csv", "B.csv", "é.csv", "late.csv", "later.csv", "last.csv"]
    ):
        sampled_answers = rng.choices(answers[:40] + new_answers, k=50)
        corrected_answers = [
            (*row[:5], rng.choice([row[5], row[5], "C"]), row[6])
            for row in sampled_answers
        ]
        csv_lines = [",".join(map(format_csv_field, row)) for row in corrected_answers]
        csv_lines = [
            HEADER,
            *(corrupt_line(text) if rng.random() < 0.3 else text for text in csv_lines),
            "",
        ]
        lines += [
            (file_name, line_no, _BOUNDARY_TIMES[index // 2], text)
            for line_no, text in enumerate(csv_lines, 1)
        ]
    return lines + lines[:60]


def _generate_arrivals(rng: _RandomDataGenerator, rows: list[tuple]) -> list[tuple]:
    delivered_rows = rng.choices([*rows, (UNKNOWN_ID, None)], k=2 * len(rows))
    return [
        (key, rng.near(event_time) + rng.choice([0, 0, 0, 2, 30, 400]) * HOUR)
        for key, event_time in delivered_rows
    ] * 2


def _generate_runs(rng: _RandomDataGenerator) -> list[tuple]:
    jobs = ["question_interaction_fact", "test_summary_fact", "Test_Summary_Fact"]
    statuses = ["success", "success", "success", "failed", "failed", "SUCCESS"]
    runs = []
    for run_id in range(120):
        start = rng.near(rng.choice(_BOUNDARY_TIMES[:-1]))
        runs.append(
            (
                run_id,
                *rng.row(
                    rng.choice(jobs),
                    start - HOUR,
                    start,
                    rng.choice(statuses),
                    rng.near(),
                ),
            )
        )
    return [
        *runs,
        (-1, "ran_once", None, None, "failed", None),
        (-2, "ahead", AS_OF, AS_OF + HOUR, "success", AS_OF),
    ]
