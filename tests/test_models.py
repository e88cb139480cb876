"""Tests for model accuracy on held-out data and behaviour on sparse or edge-case data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, reverse

from pacetally.functions.times import HOUR
from pacetally.models.churn import score_churn
from pacetally.models.exercise import forecast_exercise
from pacetally.models.intake import fit_least_squares
from pacetally.models.recommendations import (
    candidate_teams,
    recommend_teams,
    team_affinity,
    teams_played,
)
from pacetally.models.robots import score_robots
from pacetally.models.traffic import forecast_traffic
from pacetally.plans import predictions, sql
from pacetally.sources.dataset import PLAYER_LABELS, read_complete_events
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    make_game_events,
    run_sql,
    collect_sorted_rows,
)

PLAYS_BEFORE_CHURN_CUTOFF = f"(FROM {sql.PLAYS} WHERE received_at < '2025-11-06')"


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_all_users_scored(scores_df, data_dir, events_sql):
    rows = collect_sorted_rows(scores_df)
    event_counts = run_sql(
        data_dir,
        f"SELECT user_name, count(DISTINCT event_id) FROM {events_sql} GROUP BY user_name",
    )
    assert [row[:2] for row in rows] == collect_sorted_rows(event_counts)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_robot_classifier_meets_auc_threshold_on_held_out_users(spark, large_dir):
    labels_pdf = run_sql(large_dir, "FROM player_labels WHERE held_out").to_pandas()
    users_pdf = (
        predictions.robot_classifier(spark, large_dir)
        .where("events >= 10")
        .toArrow()
        .to_pandas()
        .merge(labels_pdf)
    )
    assert compute_roc_auc(users_pdf.robot_score, users_pdf.is_robot) >= 0.9


def test_every_user_gets_a_robot_score(spark, data_dir):
    assert_all_users_scored(
        predictions.robot_classifier(spark, data_dir), data_dir, sql.PLAYS
    )


def test_scoring_without_a_model_is_logged(spark, caplog):
    labels_df = create_df(spark, [("ada", True)], "user_name string, is_robot boolean")
    assert (
        score_robots(
            create_df(spark, make_game_events([("ada", "red", 1, timestamp_at())])),
            labels_df,
        ).count()
        == 1
    )
    assert "is_robot has only 0 false and 1 true examples" in caplog.text


def test_robot_scores_do_not_depend_on_user_names(spark, medium_dir):
    def reverse_names(df):
        return df.withColumn("user_name", reverse("user_name"))

    labels_df = PLAYER_LABELS.read(spark, medium_dir).where("NOT held_out")
    scores_df = reverse_names(
        score_robots(
            reverse_names(read_complete_events(spark, medium_dir)),
            reverse_names(labels_df),
        )
    )
    assert_rows_equal(
        scores_df, collect_sorted_rows(predictions.robot_classifier(spark, medium_dir))
    )


def test_churn_model_meets_auc_threshold(spark, large_dir):
    retained_sql = f"""
        SELECT DISTINCT user_name FROM {sql.PLAYS} WHERE received_at >= '2025-11-06' AND received_at < '2025-11-10'"""
    users_pdf = predictions.player_churn_model(spark, large_dir).toArrow().to_pandas()
    assert (
        compute_roc_auc(
            users_pdf.churn_score,
            ~users_pdf.user_name.isin(run_sql(large_dir, retained_sql)[0].to_pylist()),
        )
        >= 0.72
    )


def test_every_user_seen_before_cutoff_gets_a_churn_score(spark, data_dir):
    assert_all_users_scored(
        predictions.player_churn_model(spark, data_dir),
        data_dir,
        PLAYS_BEFORE_CHURN_CUTOFF,
    )


def test_churn_scores_ignore_events_after_cutoff(spark, medium_dir):
    history_df = read_complete_events(spark, medium_dir).where(
        col("received_at") < predictions.CHURN_CUTOFF
    )
    assert_rows_equal(
        score_churn(history_df, predictions.CHURN_CUTOFF),
        collect_sorted_rows(predictions.player_churn_model(spark, medium_dir)),
    )


def test_traffic_forecast_error_is_within_tolerance(spark, large_dir):
    hourly_sql = f"SELECT {sql.time_bucket(sql.to_utc('received_at'), 60)}, count(DISTINCT event_id) FROM game_events GROUP BY 1"
    actual = dict(collect_sorted_rows(run_sql(large_dir, hourly_sql)))
    forecast = dict(
        collect_sorted_rows(predictions.hourly_traffic_forecast(spark, large_dir))
    )
    assert sum(abs(forecast[hour] - actual[hour]) for hour in forecast) <= 0.25 * sum(
        map(actual.get, forecast)
    )


def test_every_hour_gets_a_traffic_forecast(spark, data_dir):
    forecast = dict(
        collect_sorted_rows(predictions.hourly_traffic_forecast(spark, data_dir))
    )
    assert list(forecast) == [
        predictions.TRAFFIC_CUTOFF + hour * HOUR for hour in range(48)
    ]
    assert all(0 <= event_count < math.inf for event_count in forecast.values())


def test_traffic_forecast_repeats_steady_pattern_and_ignores_events_after_cutoff(spark):
    daily_events = make_game_events(
        ("ada", "red", 1, timestamp_at(hours=1, days=-day))
        for day in (1, 2, 3)
        for _ in range(4)
    )
    events_df = create_df(
        spark,
        daily_events
        + daily_events
        + make_game_events([("ada", "red", 1, timestamp_at(0))], 100),
    )
    assert_rows_equal(
        forecast_traffic(events_df, timestamp_at(0), hours=3),
        [(timestamp_at(0), 0.0), (timestamp_at(60), 4.0), (timestamp_at(120), 0.0)],
    )


def test_traffic_forecast_clips_single_spike(spark):
    plays = [
        ("ada", "red", 1, timestamp_at(days=-day))
        for day in range(1, 11)
        for _ in range(2000 if day == 3 else 10)
    ]
    ((_, clipped),) = collect_sorted_rows(
        forecast_traffic(
            create_df(spark, make_game_events(plays)), timestamp_at(0), hours=1
        )
    )
    assert 10 <= clipped <= 13
    ((_, unclipped),) = collect_sorted_rows(
        forecast_traffic(
            create_df(spark, make_game_events(plays)),
            timestamp_at(0),
            hours=1,
            spike_limit=None,
        )
    )
    assert unclipped > 100


def test_traffic_older_than_eight_weeks_contributes_with_decayed_weight(spark):
    plays = [
        ("ada", "red", 1, timestamp_at(days=-day))
        for day in range(58, 91)
        for _ in range(10)
    ]
    weights = {day: 2 ** (-day / 7) * (1 if day % 7 else 2) for day in range(1, 91)}
    expected = 10 * sum(weights[day] for day in range(58, 91)) / sum(weights.values())
    assert_rows_equal(
        forecast_traffic(
            create_df(spark, make_game_events(plays)), timestamp_at(0), hours=1
        ),
        [(timestamp_at(0), expected)],
    )


def test_exercise_forecast_outperforms_global_mean_baseline(spark, large_dir):
    daily_pdf = run_sql(
        large_dir, f"FROM {sql.MEMBER_DAYS} WHERE exercise_calories_burned IS NOT NULL"
    ).to_pandas()
    global_mean = daily_pdf[
        daily_pdf.record_date < predictions.EXERCISE_CUTOFF
    ].exercise_calories_burned.mean()
    forecast_pdf = predictions.exercise_forecast(spark, large_dir).toArrow().to_pandas()
    joined_pdf = forecast_pdf.rename(columns={"forecast_date": "record_date"}).merge(
        daily_pdf
    )
    actual = joined_pdf.exercise_calories_burned
    assert len(joined_pdf) >= 500
    assert (actual - joined_pdf.expected_burned).abs().mean() <= 0.7 * (
        actual - global_mean
    ).abs().mean()


def test_exercise_forecast_requires_history_ignores_future_data_and_is_non_negative(
    spark,
):
    histories = {1: [300] * 14, 2: [300] * 13 + [None], 3: [-5] * 14}
    daily_records = [
        (member_id, timestamp_at(days=-days_ago).date(), calories_burned)
        for member_id, history in histories.items()
        for days_ago, calories_burned in enumerate([9000, *history])
    ]
    daily_records = create_df(
        spark,
        daily_records,
        "member_id bigint, record_date date, exercise_calories_burned bigint",
    )
    assert_rows_equal(
        forecast_exercise(daily_records, timestamp_at().date(), 1),
        [(1, timestamp_at().date(), 300.0), (3, timestamp_at().date(), 0.0)],
    )


def test_segments_cover_members_with_sufficient_history(spark, data_dir):
    means_sql = f"""
        SELECT member_id, avg(hours_sleep), avg(calories_consumed), avg(exercise_calories_burned)
        FROM {sql.MEMBER_DAYS} WHERE hours_sleep + calories_consumed + exercise_calories_burned IS NOT NULL
        GROUP BY member_id HAVING count(*) >= 7"""
    rows = collect_sorted_rows(predictions.member_segments(spark, data_dir))
    assert_rows_equal(
        [row[:-1] for row in rows], collect_sorted_rows(run_sql(data_dir, means_sql))
    )
    assert {row[-1] for row in rows} <= {0, 1, 2, 3}


def test_segments_converge_and_outperform_quartile_baselines(spark, large_dir):
    members_pdf = predictions.member_segments(spark, large_dir).toArrow().to_pandas()
    features_pdf = (
        members_pdf.filter(like="mean_") / members_pdf.filter(like="mean_").std()
    )

    def compute_inertia(labels):
        return (
            ((features_pdf - features_pdf.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features_pdf.groupby(members_pdf.segment).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        features_pdf.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert len(centroids) == 4
    assert (nearest_cluster == members_pdf.segment).mean() >= 0.98
    assert all(
        compute_inertia(members_pdf.segment)
        <= compute_inertia(pd.qcut(features_pdf[column], 4, labels=False))
        for column in features_pdf
    )


def test_regression_matches_numpy(spark, medium_dir):
    columns = ", ".join(["calories_consumed", *predictions.INTAKE_PREDICTORS])
    samples = (
        run_sql(medium_dir, f"SELECT {columns} FROM {sql.MEMBER_DAYS}")
        .to_pandas()
        .dropna()
        .to_numpy()
    )
    intake = samples[:, 0]
    design_matrix = np.column_stack([np.ones(len(samples)), samples[:, 1:]])
    weights, (residual_sum_squares,), *_ = np.linalg.lstsq(design_matrix, intake)
    r_squared = 1 - residual_sum_squares / (intake.var() * len(samples))
    terms = ["intercept", *predictions.INTAKE_PREDICTORS]
    expected = [
        (term, weight, len(samples), r_squared)
        for term, weight in zip(terms, weights, strict=True)
    ]
    assert_rows_equal(
        predictions.calorie_intake_regression(spark, medium_dir), expected
    )


@pytest.mark.parametrize(
    ("rows", "coefficients", "r_squared"),
    [
        pytest.param(
            [(1, 0, 0), (3, 1, 0), (0, 0, 1), (2, 1, 1), (None, 9, 9)],
            [1.0, 2.0, -1.0],
            1.0,
            id="exact",
        ),
        pytest.param(
            [(5, 0, 0), (5, 1, 0), (5, 0, 1)],
            [5.0, 0.0, 0.0],
            None,
            id="constant target",
        ),
        pytest.param(
            [(1, 1, 4), (7, 2, 7), (2, 3, 10), (0, 10**9, 3 * 10**9 + 1)],
            [None] * 3,
            None,
            id="collinear",
        ),
        pytest.param(
            [(1, 0, 0), (2**62 + 1, 2**61, 0), (0, 0, 1)],
            [1.0, 2.0, -1.0],
            1.0,
            id="huge",
        ),
        pytest.param([], [None] * 3, None, id="no rows"),
    ],
)
def test_regression_corner_cases(spark, rows, coefficients, r_squared):
    fit_df = fit_least_squares(
        create_df(spark, rows, "y bigint, a bigint, b bigint"), "y", ["a", "b"]
    )
    complete_row_count = sum(None not in row for row in rows)
    terms = zip(["intercept", "a", "b"], coefficients, strict=True)
    assert_rows_equal(
        fit_df,
        [(term, weight, complete_row_count, r_squared) for term, weight in terms],
    )


def test_recommendations_rank_teammate_transfers_above_robot_transfers(spark):
    team_histories = {
        "a": "red blue",
        "b": "red blue",
        "robot": "red green " * 20,
        "stayer": "red",
        "loner": "grey",
    }
    plays = [
        (user, team, 1, timestamp_at(minute))
        for user, teams in team_histories.items()
        for minute, team in enumerate(teams.split())
    ]
    recommendations_df = recommend_teams(
        create_df(spark, make_game_events(plays)), places=2
    ).where("user_name IN ('stayer', 'loner')")
    assert_rows_equal(
        recommendations_df.drop("score"),
        [
            ("stayer", 1, "blue", "red"),
            ("stayer", 2, "green", "red"),
            ("loner", 1, "red", None),
            ("loner", 2, "blue", None),
        ],
    )


def create_player_history_df(spark, team_histories):
    plays = [
        (user, team, 1, timestamp_at(minute))
        for user, teams in team_histories.items()
        for minute, team in enumerate(teams)
    ]
    return create_df(spark, make_game_events(plays))


def test_user_with_many_teams_does_not_inflate_candidates_for_other_users(spark):
    events_df = create_player_history_df(
        spark,
        {
            "ada": ["red", "blue"],
            "bo": ["red"],
            "robot": [f"t{n}" for n in range(5000)],
        },
    )
    candidate_counts = dict(
        collect_sorted_rows(
            candidate_teams(events_df, teams_played(events_df), 3)
            .groupBy("user_name")
            .count()
        )
    )
    assert (candidate_counts["ada"], candidate_counts["bo"]) == (2 + 5, 1 + 4)
    assert candidate_counts["robot"] <= 3 * 5000


def test_recommendations_outperform_popularity_baseline_on_held_out_transfers(spark):
    rng = random.Random(1)
    leagues = [[f"{league}-{i}" for i in range(6)] for league in range(12)]
    team_histories = {
        f"user{i}": rng.sample(rng.choice(leagues), 3) for i in range(400)
    }
    train_histories = {user: teams[:2] for user, teams in team_histories.items()}
    popular_teams = [
        team
        for team, _ in Counter(
            team for teams in train_histories.values() for team in teams
        ).most_common()
    ]
    baseline_hits = sum(
        held_out in [team for team in popular_teams if team not in seen][:3]
        for *seen, held_out in team_histories.values()
    )
    recommendations = collect_sorted_rows(
        recommend_teams(create_player_history_df(spark, train_histories))
    )
    assert sum(
        team == team_histories[user][-1] for user, _, team, *_ in recommendations
    ) > max(200, 5 * baseline_hits)


def test_candidate_pruning_matches_brute_force_scores(spark, data_dir):
    edges = collect_sorted_rows(team_affinity(read_complete_events(spark, data_dir)))
    affinity = defaultdict(
        float, {(source, target): value for source, target, value in edges}
    )
    event_counts = run_sql(
        data_dir,
        f"SELECT user_name, team, count(DISTINCT event_id) FROM {sql.PLAYS} GROUP BY ALL",
    )
    counts_by_user = defaultdict(Counter)
    for user, team, event_count in collect_sorted_rows(event_counts):
        counts_by_user[user][team] = event_count
    teams = set().union(*counts_by_user.values())
    expected = []
    for user, counts in counts_by_user.items():
        scores = [
            max(
                counts[source] / counts.total() * affinity[source, team]
                for source in counts
            )
            for team in teams - counts.keys()
        ]
        expected += [
            (user, rank, score)
            for rank, score in enumerate(sorted(scores, reverse=True)[:3], 1)
        ]
    actual = collect_sorted_rows(predictions.team_recommendations(spark, data_dir))
    assert all(team not in counts_by_user[user] for user, _, team, *_ in actual)
    assert_rows_equal(
        [(user, rank, score) for user, rank, _, score, _ in actual], expected
    )
