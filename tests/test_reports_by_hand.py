"""Test named queries on small synthetic datasets against manually calculated results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from pacetally.functions.times import to_epoch_millis
from pacetally.operators.csv_rows import FITNESS
from pacetally.plans import engagement, ingest, live_monitoring, members, scores
from pacetally.sources.dataset import (
    CALORIE_NEED_LINES,
    FITNESS_DAYS,
    FITNESS_FILES,
    GAME_EVENTS,
    GAME_MESSAGES,
    SLEEP_NEED_LINES,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    timestamp_at,
    make_game_events,
)

# This member turns 18 on 3 March 2025, a Monday.
BIRTH_DATE = date(2007, 3, 3)
SLEEP_BANDS = [
    (1, "Teen,13,17,8,10"),
    (2, "Adult,18,60,7,9,,"),
    (3, "Overlap,18,60,1,2"),
]


def march_date(day):
    return date(2025, 2, 28) + timedelta(days=day)


def make_daily_record(
    day,
    member=1,
    *,
    name="Ann",
    gender="F",
    born=BIRTH_DATE,
    height=70,
    weight=None,
    sleep=None,
    ate=None,
    ran=None,
):
    return (
        member,
        name,
        "Lee",
        gender,
        born,
        height,
        weight,
        sleep,
        ate,
        ran,
        march_date(day),
        timestamp_at(),
    )


@pytest.fixture
def dataset(spark, tmp_path):
    def write_table(table, rows):
        pq.write_table(
            create_arrow_table(rows, table.schema), table.path(str(tmp_path))
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def days(dataset):
    """Return a function that writes daily records. Later records supersede earlier ones for the same member and date."""
    return lambda *records: dataset(
        FITNESS_DAYS,
        [(record_id, *record) for record_id, record in enumerate(records, 1)],
    )


def test_profile_history(spark, days):
    input_dir = days(
        make_daily_record(1),
        make_daily_record(4),
        make_daily_record(5, height=None),
        make_daily_record(6, height=None),
        make_daily_record(7, name="Wrong"),
        make_daily_record(7),
    )
    assert_rows_equal(
        members.member_profile_history(spark, input_dir).select(
            "version_no", "height", "valid_from", "valid_to"
        ),
        [
            (1, 70, march_date(1), march_date(5)),
            (2, None, march_date(5), march_date(7)),
            (3, 70, march_date(7), None),
        ],
    )


def test_calorie_balance(spark, dataset, days):
    dataset(
        CALORIE_NEED_LINES,
        [
            (1, "F,14,17,1800,2000,2400"),
            (2, "F,18,25,2000,2200,2500,"),
            (3, "F,0,99,1,2,3"),
        ],
    )
    input_dir = days(
        make_daily_record(2, ate=2500, ran=300),
        make_daily_record(3, ate=2500, ran=600),
        make_daily_record(4, ate=9),
        make_daily_record(5, gender="f", ate=9, ran=1),
    )
    assert_rows_equal(
        members.calorie_balance(spark, input_dir),
        [
            (1, march_date(2), 17, 1800, 2000, 2400, 400),
            (1, march_date(3), 18, 2000, 2200, 2500, -100),
            (1, march_date(4), 18, 2000, 2200, 2500, None),
            (1, march_date(5), 18, None, None, None, None),
        ],
    )


def test_sleep_adequacy(spark, dataset, days):
    dataset(SLEEP_NEED_LINES, SLEEP_BANDS)
    sleep_hours = {0: 10, 2: 7, 3: 7, 4: 10, 5: 4, 6: None}
    input_dir = days(
        *(make_daily_record(day, sleep=hours) for day, hours in sleep_hours.items()),
        make_daily_record(7, born=None, sleep=1),
    )
    expected = [(1, date(2025, 2, 1), 0, 1, 0, 0, 0), (1, march_date(1), 2, 1, 1, 2, 4)]
    assert_rows_equal(members.sleep_adequacy(spark, input_dir), expected)


def test_short_sleep_streaks(spark, dataset, days):
    dataset(SLEEP_NEED_LINES, SLEEP_BANDS)
    sleep_hours = {
        0: 7,
        1: 6,
        2: 7,
        3: 7,
        4: 5,
        5: 5,
        7: 5,
        8: None,
        9: 6,
        10: 6,
        11: 3,
        12: 6,
    }
    input_dir = days(
        *(make_daily_record(day, sleep=hours) for day, hours in sleep_hours.items())
    )
    expected = [
        (1, march_date(0), march_date(2), 3, 4),
        (1, march_date(9), march_date(12), 4, 7),
    ]
    assert_rows_equal(members.short_sleep_streaks(spark, input_dir), expected)


def test_cohort_rollup(spark, days):
    unknown_cohort_record = make_daily_record(
        1, member=2, gender=None, born=None, height=0, weight=99, sleep=10, ran=50
    )
    input_dir = days(
        make_daily_record(1, height=10, weight=2, sleep=6, ate=100),
        make_daily_record(2, height=10, weight=4, sleep=8),
        unknown_cohort_record,
    )
    known_metrics = (1, 2, 7.0, 100.0, None, 21.09)
    unknown_metrics = (1, 1, 10.0, None, 50.0, None)
    total_metrics = (2, 3, 8.0, 100.0, 50.0, 21.09)
    assert_rows_equal(
        members.cohort_health_rollup(spark, input_dir),
        [
            (3, march_date(1), "F", 10, *known_metrics),
            (3, march_date(1), None, None, *unknown_metrics),
            (2, march_date(1), "F", None, *known_metrics),
            (2, march_date(1), None, None, *unknown_metrics),
            (1, march_date(1), None, None, *total_metrics),
            (0, None, None, None, *total_metrics),
        ],
    )


def test_weekly_summary(spark, days):
    week_records = [
        make_daily_record(3, weight=149, sleep=6, ate=10),
        make_daily_record(5, weight=147, sleep=9, ate=20, ran=5),
        make_daily_record(9),
    ]
    assert_rows_equal(
        members.member_weekly_summary(
            spark,
            days(
                make_daily_record(2, weight=150),
                *week_records,
                make_daily_record(17, weight=140),
            ),
        ),
        [
            (1, march_date(-4), 1, None, None, None, 150, None),
            (1, march_date(3), 3, 7.5, 30, 5, 147, -3),
            (1, march_date(17), 1, None, None, None, 140, None),
        ],
    )


def test_rolling_averages(spark, days):
    input_dir = days(
        make_daily_record(1, sleep=4, ran=10),
        make_daily_record(7, sleep=8, ate=5, ran=20),
        make_daily_record(8, ran=60),
        make_daily_record(29, ran=100),
    )
    assert_rows_equal(
        members.rolling_member_averages(spark, input_dir),
        [
            (1, march_date(1), 4.0, None, 10.0, 10.0),
            (1, march_date(7), 6.0, 5.0, 15.0, 15.0),
            (1, march_date(8), 8.0, 5.0, 40.0, 30.0),
            (1, march_date(29), None, None, 100.0, 60.0),
        ],
    )


def test_reporting_gaps(spark, days):
    input_dir = days(
        make_daily_record(9),
        make_daily_record(1),
        make_daily_record(2),
        make_daily_record(4),
        make_daily_record(4),
        make_daily_record(6, member=2),
        make_daily_record(7, member=None),
    )
    assert_rows_equal(
        members.reporting_gaps(spark, input_dir),
        [(1, march_date(3), march_date(3), 1), (1, march_date(5), march_date(8), 4)],
    )


def test_weight_trend(spark, days):
    weights = {1: 150, 2: 150, 3: 0, 6: 143}
    input_dir = days(
        *(make_daily_record(day, weight=weight) for day, weight in weights.items()),
        make_daily_record(1, member=2, weight=90),
    )
    # The day offsets from the mean are -2, -1 and 3, so the slope is 3 * -7 / 14 pounds per day.
    assert_rows_equal(
        members.member_weight_trend(spark, input_dir), [(1, 3, 150, 143, -10.5)]
    )


def test_unusual_days(spark, days):
    weights = [148] * 7 + [152] * 5 + [160, 161]
    sleep_hours = [8] * 12 + [99, None]
    input_dir = days(
        *(
            make_daily_record(day, weight=weights[day], sleep=sleep_hours[day])
            for day in range(14)
        )
    )
    assert_rows_equal(
        members.unusual_member_days(spark, input_dir),
        [(1, march_date(13), "weight", 161, 150.0, 2.0)],
    )


@pytest.fixture
def visits(dataset):
    active_days = {"ada": [0, 0, 1, 8], "bo": [0, 7], "cy": [1], None: [3]}
    return dataset(
        GAME_EVENTS,
        make_game_events(
            (user, "red", 1, timestamp_at(days=n))
            for user, offsets in active_days.items()
            for n in offsets
        ),
    )


def test_daily_active_users(spark, visits):
    counts_by_day = {1: (2, 2, 0, 2), 2: (2, 1, 1, 3), 8: (1, 0, 0, 3), 9: (1, 0, 0, 2)}
    expected = [
        (date(2025, 11, day), *user_counts)
        for day, user_counts in counts_by_day.items()
    ]
    assert_rows_equal(engagement.daily_active_users(spark, visits), expected)


def test_retention_cohorts(spark, visits):
    first_cohort = date(2025, 11, 1)
    second_cohort = date(2025, 11, 2)
    retention_rows = [(first_cohort, offset, 2, 1, 0.5) for offset in (1, 7, 8)]
    assert_rows_equal(
        engagement.retention_cohorts(spark, visits),
        [(first_cohort, 0, 2, 2, 1.0), *retention_rows, (second_cohort, 0, 1, 1, 1.0)],
    )


def test_team_stints(spark, dataset):
    plays = [
        ("red", 1, timestamp_at(0)),
        ("red", 2, timestamp_at(5000)),
        ("blue", 4, timestamp_at(5000)),
        ("red", 8, timestamp_at(5001)),
    ]
    events = make_game_events(("ada", *play) for play in plays)
    assert_rows_equal(
        engagement.team_stints(spark, dataset(GAME_EVENTS, events + events[:1])),
        [
            ("ada", 1, "red", timestamp_at(0), timestamp_at(5000), 3, 4),
            ("ada", 2, "blue", timestamp_at(5000), timestamp_at(5000), 1, 4),
            ("ada", 3, "red", timestamp_at(5001), timestamp_at(5001), 1, 8),
        ],
    )


def test_daily_standings(spark, dataset):
    # Midnight in Los Angeles is 07:00 UTC on this day.
    plays = [
        ("red", 9, timestamp_at(419)),
        ("blue", 5, timestamp_at(0)),
        ("blue", 6, timestamp_at(420)),
        ("grey", 11, timestamp_at(420)),
    ]
    previous_day = date(2025, 10, 31)
    current_day = date(2025, 11, 1)
    assert_rows_equal(
        scores.daily_team_standings(
            spark,
            dataset(GAME_EVENTS, make_game_events(("ada", *play) for play in plays)),
        ),
        [
            (previous_day, "red", 9, 9, 1, None),
            (previous_day, "blue", 5, 5, 2, None),
            (current_day, "red", 0, 9, 3, -2),
            (current_day, "blue", 6, 11, 1, 1),
            (current_day, "grey", 11, 11, 1, None),
        ],
    )


def test_reconciliation(spark, dataset):
    plays = [
        ("red", 1, timestamp_at(5), timestamp_at(179)),
        ("red", 10, timestamp_at(5), timestamp_at(180)),
        ("blue", 7, timestamp_at(5)),
    ]
    events = make_game_events(("ada", *play) for play in plays)
    input_dir = dataset(GAME_EVENTS, events + events[:2] + events[:1])
    assert_rows_equal(
        scores.reconcile_leaderboard(spark, input_dir),
        [(timestamp_at(0), "red", 3, 11, 10, 2)],
    )


def test_upload_audit(spark, dataset):
    body = f"{FITNESS.header}\r\n\r1,Ann{FITNESS.header}\n{FITNESS.header.lower()}\n"
    files = [
        (1, "a", timestamp_at(1), body),
        (2, "b", timestamp_at(0), body),
        (3, "c", timestamp_at(0), body),
        (4, "d", timestamp_at(2), f"﻿{body}"),
    ]
    assert_rows_equal(
        ingest.fitness_upload_audit(
            spark, dataset(FITNESS_FILES, [*files, (5, "e", timestamp_at(0), "")])
        ),
        [
            (1, False, 4, 1, 2, 2),
            (2, False, 4, 1, 2, None),
            (3, False, 4, 1, 2, 2),
            (4, True, 4, 1, 2, None),
            (5, False, 0, 0, 0, None),
        ],
    )


def test_column_profile(spark, days):
    input_dir = days(
        make_daily_record(1, name="", weight=9),
        make_daily_record(1, weight=10),
        make_daily_record(10, name="a"),
    )
    profile_df = ingest.fitness_column_profile(spark, input_dir)
    assert profile_df.count() == 11
    assert_rows_equal(
        profile_df.where(
            "column_name IN ('first_name', 'weight', 'hours_sleep', 'record_date')"
        ),
        [
            ("first_name", 3, 0, 3, "", "a"),
            ("weight", 3, 1, 2, "9", "10"),
            ("hours_sleep", 3, 3, 0, None, None),
            ("record_date", 3, 0, 2, "2025-03-01", "2025-03-10"),
        ],
    )


def test_feed_health(spark, dataset):
    start_ms = to_epoch_millis(timestamp_at(0))
    valid = (1, timestamp_at(4), start_ms, f"ada,red,1,{start_ms}")
    mismatched = (2, timestamp_at(5), start_ms, "ada,red,1,7")
    input_dir = dataset(
        GAME_MESSAGES,
        [
            valid,
            mismatched,
            mismatched,
            (3, timestamp_at(9), None, None),
            (4, timestamp_at(10), start_ms, "junk"),
        ],
    )
    expected = [
        (timestamp_at(0), 4, 3, 1, 1, 2, 2),
        (timestamp_at(10), 1, 1, 1, 0, 0, 1),
    ]
    assert_rows_equal(live_monitoring.stream_feed_health(spark, input_dir), expected)
