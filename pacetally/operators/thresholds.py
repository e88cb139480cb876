"""Detect events at which a running total crosses a multiple of a threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pacetally.functions.numbers import truncating_divide, sum_if
from pacetally.operators.skew import with_range_slices, replicate_rows

THRESHOLD = 5000


def find_threshold_crossings(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    threshold: int = THRESHOLD,
    opening_totals: DataFrame | None = None,
) -> DataFrame:
    """Return ``(*keys, event_id, time_col, total_score)`` for each event that raises its key's total to a higher level.

    A level is the running total divided by ``threshold``, truncated toward zero. Events are ordered by ``time_col``
    and ``event_id``, and duplicates are applied sequentially. Totals start at 0, or at ``total_score`` in
    ``opening_totals``.

    The running total is a two-phase prefix sum over range-partitioned slices: per-slice sums give each slice's
    opening total, and then all slices are scanned in parallel. Slices whose gains and losses can't reach another
    level are pruned before sorting.
    """
    if threshold <= 0:
        raise ValueError(f"the threshold must be positive, not {threshold}")

    def get_level(total: Column) -> Column:
        return truncating_divide(total, threshold)

    score = col("score")
    prev_total = col("before")
    delta = col("score") * col("copies")
    events = with_range_slices(
        events.select(*keys, time_col, "event_id", score.cast("bigint")),
        time_col,
        "event_id",
    )

    slice_sums = events.groupBy(*keys, "slice").agg(
        F.sum(delta).alias("net"), sum_if(score > 0, delta).alias("gains")
    )
    if opening_totals is not None:
        initial_sums = opening_totals.select(
            *keys, lit(-1).alias("slice"), col("total_score").alias("net")
        )
        slice_sums = slice_sums.unionByName(initial_sums, allowMissingColumns=True)
    closing_total = F.sum("net").over(Window.partitionBy(*keys).orderBy("slice"))
    opening_total = col("opening")
    net = col("net")
    gains = col("gains")
    candidate_slices = (
        slice_sums.withColumn("opening", closing_total - net)
        .where(
            get_level(opening_total + net - gains) < get_level(opening_total + gains)
        )
        .select(*keys, "slice", "opening")
    )

    slice_window = Window.partitionBy(*keys, "slice").orderBy(time_col, "event_id")
    crossing_events = (
        events.join(candidate_slices, [*keys, "slice"])
        .withColumn(
            "before",
            opening_total
            + F.sum(delta).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
            - delta,
        )
        .where(get_level(prev_total) < get_level(prev_total + delta))
    )
    totals = _expand_duplicate_totals(crossing_events, threshold)
    total = col("total_score")
    return totals.where(get_level(total - score) < get_level(total)).select(
        *keys, "event_id", time_col, "total_score"
    )


def _expand_duplicate_totals(crossing_events: DataFrame, threshold: int) -> DataFrame:
    """Expand each group of duplicates that raises the level into the running total at each candidate crossing.

    If the score is at least ``threshold``, every duplicate is a candidate. Smaller scores cross one level at a time,
    so the index of the duplicate that reaches each level is computed directly and the rest are never materialized.
    """
    score = col("score")
    copies = col("copies")
    prev_total = col("before")
    step = col("step")
    start_level = truncating_divide(prev_total, threshold)
    levels_crossed = (
        truncating_divide(prev_total + score * copies, threshold) - start_level
    )
    target_level = start_level + step
    min_total = when(target_level > 0, target_level * threshold).otherwise(
        (target_level - 1) * threshold + 1
    )
    copy_index = when(score >= threshold, step).otherwise(
        truncating_divide(min_total - prev_total + score - 1, score)
    )
    candidates = replicate_rows(
        crossing_events,
        when(score >= threshold, copies).otherwise(levels_crossed),
        "step",
    )
    return candidates.withColumn("total_score", prev_total + score * copy_index)
