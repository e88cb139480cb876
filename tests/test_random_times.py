import math
from collections import Counter
from datetime import timedelta

import pytest

from pacetally.functions.times import HOUR, MINUTE
from pacetally.operators.skew import EXPANSION_STEP
from pacetally.operators.words import count_words_at_random_times, random_time
from pacetally.plans import sql
from pacetally.plans.words import (
    RANDOM_TIMES_START,
    WORD_COUNT_SQL,
    assign_random_time,
    windowed_word_count,
)
from tests.support import timestamp_at, run_sql, collect_sorted_rows


def test_assigns_millisecond_timestamps_uniformly_over_one_hour(spark, data_dir):
    rows = collect_sorted_rows(assign_random_time(spark, data_dir))
    assert [row[:2] for row in rows] == collect_sorted_rows(
        run_sql(data_dir, "SELECT line_id, line FROM text_lines")
    )
    offsets = [timestamp - RANDOM_TIMES_START for *_, timestamp in rows]
    assert all(
        timedelta(0) <= offset < HOUR and offset.microseconds % 1000 == 0
        for offset in offsets
    )
    counts_by_minute = Counter(offset // MINUTE for offset in offsets)
    mean = len(rows) / 60
    assert all(
        abs(counts_by_minute[minute] - mean) <= 5 + 6 * math.sqrt(mean)
        for minute in range(60)
    )


def test_timestamps_depend_on_row_and_seed_but_not_partitioning(spark):
    def generate_timestamps(num_partitions, seed):
        return collect_sorted_rows(
            spark.range(100)
            .repartition(num_partitions)
            .select(
                "id", random_time(timestamp_at(), timestamp_at(60), "id", seed=seed)
            )
        )

    assert (
        generate_timestamps(1, seed=0)
        == generate_timestamps(5, seed=0)
        != generate_timestamps(5, seed=1)
    )


def test_heavily_duplicated_lines_get_independent_timestamps(spark):
    num_copies = 3 * EXPANSION_STEP
    counts_df = count_words_at_random_times(
        spark.range(num_copies).selectExpr("'echo' AS line"),
        timestamp_at(),
        timestamp_at(60),
    )
    window_counts = [occurrences for *_, occurrences in collect_sorted_rows(counts_df)]
    assert sum(window_counts) == num_copies
    assert window_counts == pytest.approx(
        [num_copies / 6] * 6, abs=2 * math.sqrt(num_copies)
    )


def test_empty_time_range_raises_value_error():
    with pytest.raises(ValueError, match="is empty"):
        random_time(timestamp_at(), timestamp_at(), "id")


def test_windowed_counts_match_totals_and_are_evenly_distributed(spark, data_dir):
    counts_by_word = Counter()
    counts_by_window = Counter()
    for window_start, word, occurrences, line in collect_sorted_rows(
        windowed_word_count(spark, data_dir)
    ):
        assert line == f"{word}: {occurrences}"
        counts_by_word[word] += occurrences
        counts_by_window[window_start] += occurrences
    assert counts_by_word == {
        word: count
        for word, count, _ in collect_sorted_rows(run_sql(data_dir, WORD_COUNT_SQL))
    }

    words_per_line = collect_sorted_rows(
        run_sql(
            data_dir,
            f"SELECT count(*) FROM {sql.explode_words('text_lines')} GROUP BY line_id",
        )
    )
    tolerance = 2 * math.sqrt(sum(count**2 for (count,) in words_per_line))
    windows = [RANDOM_TIMES_START + i * 10 * MINUTE for i in range(6)]
    assert set(counts_by_window) <= set(windows)
    assert all(
        abs(counts_by_window[window] - counts_by_word.total() / 6) <= tolerance
        for window in windows
    )
