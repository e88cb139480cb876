"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from pacetally.plans import estimates, sql
from tests.support import run_sql, collect_sorted_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Use the largest dataset for the regular case, because sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def count_tolerance(exact_count):
    return max(2, 0.05 * exact_count)


def zip_with_sql_rows(result, data_dir, query):
    return zip(
        collect_sorted_rows(result),
        collect_sorted_rows(run_sql(data_dir, query)),
        strict=True,
    )


def assert_quantiles(result, data_dir, values_sql, probabilities, rank_error):
    grouped_sql = f"SELECT * EXCLUDE (value), list(value ORDER BY value) FROM ({values_sql}) GROUP BY ALL"
    for row, (*key, values) in zip_with_sql_rows(result, data_dir, grouped_sql):
        assert row[: len(key) + 1] == (*key, len(values))
        quantiles = list(row[len(key) + 1 :])
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + rank_error) * len(
                values
            )
            assert bisect_right(values, quantile) >= (probability - rank_error) * len(
                values
            )


def test_session_quantiles(spark, data_dir):
    durations_sql = f"SELECT session_start::DATE, {sql.SESSION_MICROS} // 1000000 AS value FROM {sql.sessionize(sql.PLAYS)}"
    assert_quantiles(
        estimates.approx_session_quantiles(spark, data_dir),
        data_dir,
        durations_sql,
        [0.5, 0.9, 0.99],
        0.005,
    )


def test_delay_quantiles(spark, data_dir):
    delays_sql = f"""
        SELECT {sql.to_utc("received_at")}::DATE, floor((epoch_us(received_at) - epoch_us(event_time)) / 1000) AS value
        FROM game_events WHERE event_time IS NOT NULL"""
    assert_quantiles(
        estimates.approx_delay_quantiles(spark, data_dir),
        data_dir,
        delays_sql,
        [0.5, 0.99, 0.999],
        0.0005,
    )


def test_intake_percentiles(spark, data_dir):
    intakes_sql = f"""
        SELECT gender, age // 10 * 10, calories_consumed AS value
        FROM {sql.MEMBER_DAYS} WHERE age >= 0 AND gender IS NOT NULL AND value IS NOT NULL"""
    assert_quantiles(
        estimates.approx_intake_percentiles(spark, data_dir),
        data_dir,
        intakes_sql,
        [0.1, 0.5, 0.9],
        0.01,
    )


def test_active_users(spark, data_dir):
    exact_sql = f"""
        WITH active AS (SELECT DISTINCT team, event_time::DATE AS day, user_name FROM {sql.PLAYS})
        SELECT team, today, count(*) FILTER (day = today), count(DISTINCT user_name)
        FROM active JOIN (SELECT DISTINCT team, day AS today FROM active) USING (team)
        WHERE today - day BETWEEN 0 AND 6 GROUP BY ALL"""
    for approx_row, exact_row in zip_with_sql_rows(
        estimates.approx_active_users(spark, data_dir), data_dir, exact_sql
    ):
        assert approx_row[:2] == exact_row[:2]
        for estimate, count in zip(approx_row[2:], exact_row[2:], strict=True):
            assert estimate >= 1 and abs(estimate - count) <= count_tolerance(count)


def test_frequent_words(spark, data_dir):
    exact_sql = f"SELECT word, count(*) FROM {sql.explode_words('documents', 'text')} GROUP BY word"
    exact_counts = dict(collect_sorted_rows(run_sql(data_dir, exact_sql)))
    total = sum(exact_counts.values())
    approx_counts = dict(
        collect_sorted_rows(estimates.approx_frequent_words(spark, data_dir))
    )
    assert approx_counts.keys() >= {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    }
    for word, estimate in approx_counts.items():
        assert (
            exact_counts[word] >= 0.0005 * total >= abs(estimate - exact_counts[word])
        )


def test_vocabulary_size(spark, data_dir):
    exact_sql = f"SELECT lang, count(*), count(DISTINCT word) FROM {sql.explode_words('documents', 'text')} GROUP BY lang"
    for approx_row, exact_row in zip_with_sql_rows(
        estimates.approx_vocabulary_size(spark, data_dir), data_dir, exact_sql
    ):
        assert approx_row[:2] == exact_row[:2]
        assert abs(approx_row[2] - exact_row[2]) <= count_tolerance(exact_row[2])
