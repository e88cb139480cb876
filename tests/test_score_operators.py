"""Tests for game event operators on small inputs, checked against hand-computed or brute-force results."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, lit

from pacetally.functions.times import MINUTE, to_micros
from pacetally.operators import panes
from pacetally.operators.activity import compute_peak_rates
from pacetally.operators.ranking import with_ranks, with_row_numbers
from pacetally.operators.sessions import (
    find_sessions,
    mean_session_durations,
    peak_concurrency,
)
from pacetally.operators.spam import clean_team_scores, find_spammers, flag_spam_events
from pacetally.operators.thresholds import find_threshold_crossings
from pacetally.session import configured
from tests.support import assert_rows_equal, timestamp_at, create_df, make_game_events


def test_spammer_is_excluded_from_all_teams_only_in_flagged_hour(spark):
    normal_plays = [(f"user{i}", "red", 10, timestamp_at(1)) for i in range(8)]
    robot_plays = [
        ("robot", "red", 60, timestamp_at(2)),
        ("robot", "lone", 60, timestamp_at(3)),
        ("robot", "lone", 500, timestamp_at(60)),
    ]
    events_df = create_df(spark, make_game_events(normal_plays + robot_plays))
    assert_rows_equal(
        find_spammers(events_df), [(timestamp_at(0), "robot", 120, 200 / 9)]
    )
    assert_rows_equal(
        clean_team_scores(flag_spam_events(events_df)),
        [(timestamp_at(0), "red", 80), (timestamp_at(60), "lone", 500)],
    )


def test_spam_mean_is_computed_over_users_not_events(spark):
    normal_scores = [(f"user{i}", 13) for i in range(10)] + [("user10", 12)]
    scores = [*normal_scores, ("fast", 100), ("fast", 16), ("slow", 33), ("slow", 33)]
    events_df = create_df(
        spark,
        make_game_events(
            (user, "red", score, timestamp_at()) for user, score in scores
        ),
    )
    assert_rows_equal(
        find_spammers(events_df).drop("window_start"),
        [("fast", 116, 324 / 13), ("slow", 66, 324 / 13)],
    )


def test_spam_threshold_is_exclusive_for_positive_and_negative_means(spark):
    plays_at_threshold = [
        (user, "red", score, timestamp_at(0))
        for user, score in zip("abcde", [7, 7, 0, 0, 0], strict=True)
    ]
    events_df = create_df(
        spark,
        make_game_events([*plays_at_threshold, ("a", "red", -4, timestamp_at(60))]),
    )
    assert_rows_equal(find_spammers(events_df), [(timestamp_at(60), "a", -4, -4.0)])


def test_event_at_exact_gap_duration_starts_new_session(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(5, microseconds=-1),
        timestamp_at(10, microseconds=-1),
    ]
    sessions_df = find_sessions(
        create_df(
            spark,
            make_game_events(("ada", "red", 1, timestamp) for timestamp in timestamps),
        )
    )
    assert_rows_equal(
        sessions_df,
        [
            ("ada", timestamp_at(0), timestamps[3], 3),
            ("ada", timestamps[3], timestamp_at(15, microseconds=-1), 1),
        ],
    )


def test_session_ending_on_boundary_belongs_to_previous_window(spark):
    plays = [
        ("ada", "red", 1, timestamp_at(21.5)),
        ("ada", "red", 1, timestamp_at(25)),
        ("bo", "red", 1, timestamp_at(1)),
    ]
    sessions_df = find_sessions(
        create_df(
            spark,
            make_game_events(
                [*plays, ("cy", "red", 1, timestamp_at(25, milliseconds=1))]
            ),
        )
    )
    assert_rows_equal(
        mean_session_durations(sessions_df),
        [(timestamp_at(0), 2, 6.5), (timestamp_at(30), 1, 5.0)],
    )


def test_concurrency_carries_across_hours_and_adjacent_sessions_do_not_overlap(spark):
    intervals = [
        (timestamp_at(50), timestamp_at(180)),
        (timestamp_at(130), timestamp_at(140)),
        (timestamp_at(140), timestamp_at(150)),
    ]
    peaks_df = peak_concurrency(
        create_df(spark, intervals, "session_start timestamp, session_end timestamp")
    )
    assert_rows_equal(
        peaks_df,
        [
            (timestamp_at(0), 1, timestamp_at(50)),
            (timestamp_at(60), 1, timestamp_at(60)),
            (timestamp_at(120), 2, timestamp_at(130)),
        ],
    )


def test_peak_rate_window_can_cross_slice_boundary(spark):
    events = make_game_events(
        ("ada", "red", 1, timestamp_at(minute))
        for minute in (0, 0.5, 9.5, 10, 10.25, 10.5)
    )
    assert_rows_equal(
        compute_peak_rates(create_df(spark, events + events[:2])),
        [("ada", 6, 3, timestamp_at(9.5))],
    )


def test_peak_rates_match_brute_force(spark):
    rng = random.Random(5)
    micros_by_user = {
        user: rng.choices(range(0, 600_000_000, step), k=300)
        for user, step in (("a", 1), ("b", 20_000_000))
    }
    expected = []
    for user, times in micros_by_user.items():
        peak, negated_start = max(
            (sum(start <= time < start + 60_000_000 for time in times), -start)
            for start in times
        )
        expected.append((user, 300, peak, timestamp_at(microseconds=-negated_start)))
    plays = [
        (user, "red", 1, timestamp_at(microseconds=time))
        for user, times in micros_by_user.items()
        for time in times
    ]
    assert_rows_equal(
        compute_peak_rates(create_df(spark, make_game_events(plays))), expected
    )


def test_crossing_multiple_thresholds_alerts_once_and_totals_are_per_team(spark):
    scores = [
        ("red", 99),
        ("blue", 70),
        ("red", 1),
        ("red", 0),
        ("blue", 80),
        ("red", 100),
        ("red", 201),
        ("blue", 50),
    ]
    events_df = create_df(
        spark,
        make_game_events(
            ("ada", team, score, timestamp_at(minute))
            for minute, (team, score) in enumerate(scores)
        ),
    )
    alerts_df = find_threshold_crossings(events_df, ["team"], "event_time", 100).select(
        "team", "total_score"
    )
    assert_rows_equal(
        alerts_df,
        [("red", 100), ("red", 200), ("red", 401), ("blue", 150), ("blue", 200)],
    )


@pytest.mark.parametrize("threshold", [1, 10])
def test_threshold_crossings_when_running_totals_change_sign(spark, threshold):
    rng = random.Random(threshold)
    plays = [
        (
            "ada",
            rng.choice("abcdef"),
            rng.randint(-14, 14),
            timestamp_at(rng.randrange(9)),
        )
        for _ in range(300)
    ]
    events = [
        event
        for event in make_game_events(plays)
        for _ in range(rng.choice([1, 1, 2, 9]))
    ]
    totals, expected = dict.fromkeys("abcdef", 0), []
    for event_id, _, team, score, event_time, _ in sorted(
        events, key=lambda event: (event[4], event[0])
    ):
        previous_total, totals[team] = totals[team], totals[team] + score
        if int(Fraction(previous_total, threshold)) < int(
            Fraction(totals[team], threshold)
        ):
            expected.append((team, event_id, event_time, totals[team]))
    assert_rows_equal(
        find_threshold_crossings(
            create_df(spark, events), ["team"], "event_time", threshold
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("received", "fired"),
    [
        pytest.param(
            {16: 10, 19: 2},
            [(20, "ON_TIME", 12)],
            id="too close to the end for an early pane",
        ),
        pytest.param(
            {0: 5, 10: 3, 15: 2},
            [(5, "EARLY", 5), (15, "EARLY", 8), (20, "ON_TIME", 10)],
            id="early",
        ),
        pytest.param(
            {-60: 4}, [(-55, "EARLY", 4), (20, "ON_TIME", 4)], id="device clock ahead"
        ),
        pytest.param(
            {19: 7, 60: 10, 79: 10},
            [(20, "ON_TIME", 7), (70, "LATE", 17), (80, "LATE", 27)],
            id="late",
        ),
        pytest.param({20: 6, 29: 1}, [(30, "LATE", 7)], id="only late"),
        pytest.param({19: 18, 80: 3}, [(20, "ON_TIME", 18)], id="too late"),
    ],
)
def test_pane_firings_for_single_window(spark, received, fired):
    config = panes.TriggerConfig(window=20 * MINUTE, lateness=60 * MINUTE)
    events_df = create_df(
        spark,
        make_game_events(
            ("ada", "red", score, timestamp_at(1), timestamp_at(minute))
            for minute, score in received.items()
        ),
    )
    firings_df = panes.compute_team_firings(
        panes.aggregate_team_panes(
            panes.get_unexpired_team_events(events_df, config), config
        ),
        config,
    )
    assert_rows_equal(
        firings_df,
        [
            (timestamp_at(0), "red", timestamp_at(minute), timing, total)
            for minute, timing, total in fired
        ],
    )


def team_firings(spark, arrivals, config):
    events_df = create_df(
        spark,
        make_game_events(
            ("ada", team, score, timestamp_at(1), timestamp_at(minute))
            for team, minute, score in arrivals
        ),
    )
    panes_df = panes.aggregate_team_panes(
        panes.get_unexpired_team_events(events_df, config), config
    )
    return panes.compute_team_firings(panes_df, config).drop("window_start")


def test_late_event_is_excluded_from_on_time_pane_when_delays_are_equal(spark):
    firings_df = team_firings(
        spark,
        [("red", 59, 7), ("red", 61, 100)],
        panes.TriggerConfig(late_delay=5 * MINUTE),
    )
    assert_rows_equal(
        firings_df,
        [
            ("red", timestamp_at(60), "ON_TIME", 7),
            ("red", timestamp_at(66), "LATE", 107),
        ],
    )


@pytest.mark.parametrize("busy_events", [25, 1000])
@pytest.mark.parametrize("early", [3, 10, 17])
def test_team_panes_match_minute_by_minute_simulation(
    spark, monkeypatch, early, busy_events
):
    monkeypatch.setattr(panes, "BUSY_EVENTS", busy_events)
    rng = random.Random(early)
    arrivals = [
        (rng.choice("aaaaaabbc"), rng.randrange(200), rng.randint(1, 9))
        for _ in range(150)
    ]
    expected = []
    for team in "abc":
        total, fire_at = 0, None
        for minute in range(181):
            if minute == 60:
                expected += [(team, timestamp_at(60), "ON_TIME", total)] * (total > 0)
                fire_at = None
            elif fire_at is not None and minute in (fire_at, 180):
                expected.append(
                    (
                        team,
                        timestamp_at(minute),
                        "EARLY" if minute < 60 else "LATE",
                        total,
                    )
                )
                fire_at = None
            if points := sum(
                score
                for event_team, arrival_minute, score in arrivals
                if (event_team, arrival_minute) == (team, minute)
            ):
                total = total + points
                fire_at = fire_at or minute + (early if minute < 60 else 10)
    assert_rows_equal(
        team_firings(spark, arrivals, panes.TriggerConfig(early_delay=early * MINUTE)),
        expected,
    )


@pytest.mark.parametrize("look_ahead", [12, 1000])
def test_splitting_hot_keys_does_not_change_panes(spark, monkeypatch, look_ahead):
    monkeypatch.setattr(panes, "BUSY_EVENTS", 50)
    monkeypatch.setattr(panes, "LOOK_AHEAD", look_ahead)
    rng = random.Random(look_ahead)
    seconds_by_user = {
        "steady": range(0, 3600, 4),
        "dense": rng.choices(range(3600), k=1500),
        "patchy": rng.choices(range(3600), k=90),
        "quiet": rng.choices(range(3600), k=20),
    }
    expected = []
    for user, seconds in seconds_by_user.items():
        fire_at = 0
        for second in sorted(seconds):
            if second >= fire_at:
                expected.append([user, timestamp_at(seconds=second), 0])
                fire_at = second + 60
            expected[-1][2] += second
    plays = [
        (user, "red", second, timestamp_at(seconds=second))
        for user, seconds in seconds_by_user.items()
        for second in seconds
    ]
    panes_df = panes.aggregate_panes(
        create_df(spark, make_game_events(plays)), ["user_name"], lit(to_micros(MINUTE))
    )
    assert_rows_equal(panes_df, map(tuple, expected))


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(900).selectExpr("if(id < 800, 'large', 'small') AS key", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_numbers(df, ["key"], [desc("id")])
    assert_rows_equal(
        numbered_df,
        [
            ("large", n, 800 - n) if n < 800 else ("small", n, 900 - n)
            for n in range(900)
        ],
    )


def test_ranks_match_brute_force_across_bigint_range(spark):
    rng = random.Random(3)
    scores = [
        sign * 2**power + rng.randint(-2, 2)
        for power in range(63)
        for sign in (1, -1)
        for _ in range(3)
    ]
    scores += [-(2**63), 2**63 - 1] + [5] * 100
    expected = []
    for name, score in enumerate(scores):
        higher_scores = [other for other in scores if other > score]
        lower_count = sum(other < score for other in scores)
        expected.append(
            (
                score,
                name,
                len(higher_scores) + 1,
                lower_count,
                len(scores),
                min(higher_scores, default=None),
            )
        )
    assert_rows_equal(
        with_ranks(
            create_df(spark, enumerate(scores), "name int, score bigint"),
            [],
            "score",
            "name",
        ),
        expected,
    )
