"""Tests for the models: holdout accuracy, absence of data leakage, and agreement with a dense solver."""

import random
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from scorelake.models.ability import estimate_abilities_and_difficulties
from scorelake.models.topics import UNTAGGED, tag_questions
from scorelake.plans import models
from scorelake.plans.defaults import FORECAST_CUTOFF, PREDICTION_CUTOFF
from scorelake.plans.sql import with_shared_definitions
from scorelake.schemas import QUESTIONS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_answer,
    assert_same_table,
    capture_spark_events,
    create_dataframe,
    collect_sorted_rows,
    count_shuffle_write_rows,
    run_duckdb_sql,
    settings,
    make_sample_tables,
    write_tables,
)

# Maps each model to its prediction column and the SQL for its holdout rows with their actual outcomes.
PREDICTION_CASES = {
    models.predict_completion: (
        "probability",
        f"""SELECT student_id, test_id, bool_or(c.test_id IS NOT NULL) AS completed
            FROM sessions LEFT JOIN completed c USING (student_id, test_id)
            WHERE student_id IS NOT NULL AND test_id IS NOT NULL
            GROUP BY ALL HAVING min(start_time) >= '{PREDICTION_CUTOFF}'""",
    ),
    models.predict_student_score: (
        "predicted_score",
        f"SELECT student_id, test_id, score FROM attempts WHERE first_answer_time >= '{PREDICTION_CUTOFF}'",
    ),
    models.predict_answer_correctness: (
        "probability",
        f"""SELECT student_id, test_id, question_id, is_correct FROM interactions
            WHERE first_answer_time >= '{PREDICTION_CUTOFF}'""",
    ),
    models.predict_question_difficulty: (
        "predicted_share",
        f"""SELECT question_id, avg(is_correct::INT) AS share_correct
            FROM questions LEFT JOIN interactions USING (question_id)
            GROUP BY ALL HAVING count(*) FILTER (first_answer_time < '{PREDICTION_CUTOFF}') = 0""",
    ),
    models.forecast_hourly_volume: (
        "predicted_rows",
        f"""SELECT window_start, count(answer_id) AS actual_rows
            FROM (SELECT TIMESTAMP '{FORECAST_CUTOFF}' + to_hours(range) AS window_start FROM range(168))
            LEFT JOIN answers ON date_trunc('hour', answered_at) = window_start GROUP BY ALL""",
    ),
}


@pytest.fixture
def one_answer_dir(tmp_path):
    return write_tables(
        tmp_path, make_sample_tables() | {"answers": [make_answer(1, "10:00")]}
    )


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def perturb_data_from_cutoff(tables, cutoff):
    """From the cutoff onward, duplicate every answer, set its option to B, and mark every submission completed."""

    def is_before_cutoff(timestamp):
        return timestamp is not None and timestamp < cutoff

    past_answers = [row for row in tables["answers"] if is_before_cutoff(row[6])]
    future_answers = [row for row in tables["answers"] if not is_before_cutoff(row[6])]
    return tables | {
        "answers": past_answers
        + [
            (row[0] + id_offset, *row[1:5], "B", row[6])
            for row in future_answers
            for id_offset in (0, 1)
        ],
        "submissions": [
            row if is_before_cutoff(row[3]) else (*row[:4], "completed")
            for row in tables["submissions"]
        ],
    }


@pytest.mark.parametrize("query", PREDICTION_CASES)
def test_predicts_every_holdout_row_without_data_leakage(
    spark, odd_dir, tmp_path, query
):
    prediction_col, actuals_sql = PREDICTION_CASES[query]
    is_forecast = query is models.forecast_hourly_volume
    result = query(spark, odd_dir).toArrow()
    assert_same_table(
        result.drop(prediction_col),
        run_duckdb_sql(odd_dir, with_shared_definitions(actuals_sql)),
    )
    assert all(
        0 <= value <= (np.inf if is_forecast else 1)
        for value in result[prediction_col].to_pylist()
    )

    perturbed_tables = perturb_data_from_cutoff(
        generate_edge_case_tables(),
        FORECAST_CUTOFF if is_forecast else PREDICTION_CUTOFF,
    )
    perturbed_result = query(spark, write_tables(tmp_path, perturbed_tables)).toArrow()
    label_col = result.column_names[-2]
    assert np.nansum(result[label_col]) != np.nansum(perturbed_result[label_col])
    assert_same_table(result.drop(label_col), perturbed_result.drop(label_col))


def test_completion_model_beats_random_baseline(spark, large_sample_dir):
    predictions = models.predict_completion(spark, large_sample_dir).toPandas()
    assert compute_roc_auc(predictions.completed, predictions.probability) >= 0.62


def test_answer_correctness_model_beats_random_baseline(spark, large_sample_dir):
    predictions = models.predict_answer_correctness(spark, large_sample_dir).toPandas()
    assert compute_roc_auc(predictions.is_correct, predictions.probability) >= 0.63


def test_score_model_beats_mean_baseline(spark, large_sample_dir):
    predictions = models.predict_student_score(spark, large_sample_dir).toPandas()
    assert np.sqrt(
        ((predictions.score - predictions.predicted_score) ** 2).mean()
    ) <= 0.92 * predictions.score.std(ddof=0)


def test_question_text_predicts_difficulty_of_unseen_questions(spark, large_sample_dir):
    predictions = models.predict_question_difficulty(spark, large_sample_dir).toPandas()
    assert predictions.share_correct.corr(predictions.predicted_share) >= 0.15


def test_forecast_beats_mean_hourly_volume_baseline(spark, large_sample_dir):
    baseline_sql = f"""SELECT count(*) / date_diff('hour', TIMESTAMP '2024-04-01', TIMESTAMP '{FORECAST_CUTOFF}') AS mean
                  FROM answers WHERE answered_at < '{FORECAST_CUTOFF}'"""
    (mean_volume,) = run_duckdb_sql(large_sample_dir, baseline_sql)["mean"].to_pylist()
    forecast = models.forecast_hourly_volume(spark, large_sample_dir).toPandas()
    assert (forecast.actual_rows - forecast.predicted_rows).abs().mean() <= 0.8 * (
        forecast.actual_rows - mean_volume
    ).abs().mean()


def test_forecast_after_long_gap_trains_on_previous_term(spark, platform):
    platform.add(
        answers=[
            make_answer(2 * day + i, "10:15", day=day)
            for day in range(6, 11)
            for i in range(2)
        ]
    )
    forecast_df = models.forecast_hourly_volume(
        spark, str(platform.folder), datetime(2024, 9, 2)
    )
    assert collect_sorted_rows(forecast_df.where("predicted_rows > 0")) == [
        (datetime(2024, 9, day, 10), 0, 2) for day in range(2, 7)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "one_answer_dir"])
def test_abilities_and_difficulties_match_newtons_method(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    responses = run_duckdb_sql(
        data_dir, with_shared_definitions("FROM interactions")
    ).to_pandas()
    fitted = models.ability_and_difficulty(spark, data_dir).toPandas()
    index_by_entity = {
        key: index
        for index, key in enumerate(zip(fitted.kind, fitted.entity_id, strict=True))
    }
    student_idx, question_idx = (
        [index_by_entity[kind, id_] for id_ in responses[f"{kind}_id"]]
        for kind in ("student", "question")
    )
    correct = responses.is_correct.to_numpy(float)

    def sum_by_entity(student_weights, question_weights):
        return np.bincount(student_idx, student_weights, len(fitted)) + np.bincount(
            question_idx, question_weights, len(fitted)
        )

    optimum = np.zeros(len(fitted))
    for _ in range(8):
        probability = 1 / (1 + np.exp(optimum[question_idx] - optimum[student_idx]))
        variance = probability * (1 - probability)
        hessian = np.diag(1 + sum_by_entity(variance, variance))
        np.subtract.at(
            hessian,
            (student_idx + question_idx, question_idx + student_idx),
            np.tile(variance, 2),
        )
        optimum += np.linalg.solve(
            hessian,
            sum_by_entity(correct - probability, probability - correct) - optimum,
        )

    np.testing.assert_allclose(fitted.estimate, optimum, atol=0.01)
    assert list(fitted.responses) == list(sum_by_entity(None, None))
    assert list(fitted.correct_responses) == list(sum_by_entity(correct, correct))


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_behaviour_clusters_have_low_inertia(request, spark, tables):
    students = models.student_behaviour_groups(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = students[["accuracy", "revisit_rate", "questions_per_test"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(students.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == students.segment).mean() >= 0.95
    assert (
        squared_distances[students.index, students.segment].sum()
        <= 0.55 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "one_answer_dir"])
def test_behaviour_features_match_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    features_sql = """SELECT student_id, avg(is_correct::INT) AS accuracy, avg(revisited::INT) AS revisit_rate,
                        count(*) / count(DISTINCT test_id) AS questions_per_test
                 FROM interactions GROUP BY ALL"""
    students = models.student_behaviour_groups(spark, data_dir).toArrow()
    assert_same_table(
        students.drop("segment"),
        run_duckdb_sql(data_dir, with_shared_definitions(features_sql)),
    )
    assert set(students["segment"].to_pylist()) <= {0, 1, 2, 3}


def test_questions_on_same_subject_share_topic(spark):
    rng = random.Random(4)
    subjects = [
        words.split()
        for words in (
            "angle circle square edge",
            "río valle monte lago",
            "verb noun tense mood",
        )
    ]
    questions = [
        (
            question_id,
            question_id % 12,
            1,
            f"Explain the {' and '.join(rng.sample(subjects[question_id % 3], 2))}.",
            None,
            "A",
        )
        for question_id in range(72)
    ]
    untaggable_questions = [
        (100, 0, 1, None, None, "A"),
        (101, None, 1, "Explain the 42.", None, "A"),
    ]
    topics = dict(
        collect_sorted_rows(
            tag_questions(
                create_dataframe(spark, QUESTIONS, questions + untaggable_questions)
            )
        )
    )

    assert topics.pop(100) == topics.pop(101) == UNTAGGED
    assert len(set(topics.values())) == 3
    assert all(
        set(topic.split()) <= set(subjects[question_id % 3])
        for question_id, topic in topics.items()
    )


def test_tags_subject_with_rare_terms_in_large_vocabulary(spark):
    rng = random.Random(5)
    vocabulary = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    subjects = [vocabulary[:4200], vocabulary[4200:8400], vocabulary[8400:]]
    texts = [
        " ".join(rng.sample(subjects[question_id % 3], (800, 800, 90)[question_id % 3]))
        for question_id in range(180)
    ]
    questions = [
        (question_id, question_id % 18, 1, text, None, "A")
        for question_id, text in enumerate(texts)
    ]
    tags = collect_sorted_rows(
        tag_questions(create_dataframe(spark, QUESTIONS, questions))
    )
    assert len({topic for _, topic in tags}) == 3
    assert all(
        set(topic.split()) <= set(subjects[question_id % 3])
        for question_id, topic in tags
    )


def test_topics_match_subjects_in_test_titles(spark, large_sample_dir):
    subjects_sql = "SELECT question_id, lower(split_part(title, ' ', 1)) AS subject FROM questions JOIN tests USING (test_id)"
    tags = models.question_topic_tags(spark, large_sample_dir).toPandas()
    counts = tags.merge(
        run_duckdb_sql(large_sample_dir, subjects_sql).to_pandas()
    ).value_counts(["topic", "subject"])
    for level in ("topic", "subject"):
        assert counts.groupby(level).max().sum() >= 0.85 * counts.sum()


def test_single_subject_leaves_questions_untagged(spark):
    questions = [(1, 1, 1, "Add the fractions.", None, "A"), (2, 2, 1, None, None, "A")]
    assert collect_sorted_rows(
        tag_questions(create_dataframe(spark, QUESTIONS, questions))
    ) == [(1, UNTAGGED), (2, UNTAGGED)]


def test_topic_totals_reconcile_with_question_and_interaction_counts(spark, odd_dir):
    counts_sql = "SELECT (SELECT count(*) FROM questions), count(*), count(*) FILTER (is_correct) FROM interactions"
    (expected,) = (
        run_duckdb_sql(odd_dir, with_shared_definitions(counts_sql))
        .to_pandas()
        .values.tolist()
    )
    topics = models.question_topics(spark, odd_dir).toPandas()
    assert (
        topics[["questions", "total_attempts", "correct_attempts"]].sum().tolist()
        == expected
    )
    tags = models.question_topic_tags(spark, odd_dir).toPandas()
    assert tags.topic.value_counts().to_dict() == dict(
        zip(topics.topic, topics.questions, strict=True)
    )


def test_ability_fit_iterations_do_not_shuffle_individual_responses(spark, tmp_path):
    select_exprs = (
        "id DIV 128 AS student_id",
        "id % 128 - 64 AS question_id",
        "pmod(hash(id), 150) < id % 128 AS is_correct",
    )
    responses_df = spark.range(64_000).selectExpr(*select_exprs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        events = capture_spark_events(
            spark,
            lambda: estimate_abilities_and_difficulties(responses_df).collect(),
            tmp_path / "log",
        )
    assert count_shuffle_write_rows(events) < 2 * 64_000
