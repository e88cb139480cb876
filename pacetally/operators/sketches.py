"""Approximate aggregations using fixed-size sketches built per task. With few keys, sketches merge in two stages."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from pacetally.functions.numbers import sum_if
from pacetally.functions.times import utc_date
from pacetally.operators.activity import DAYS_PER_WEEK
from pacetally.operators.skew import quantile_summaries, with_task_group
from pacetally.operators.words import extract_words

# 2^14 HyperLogLog registers give a 0.8% standard error and use at most 16 KB, far less for small sets.
REGISTER_BITS = 14
# Spark's frequent-items sketch overcounts by at most this factor * total count / number of tracked items.
FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(column: str) -> Column:
    """Aggregate ``column`` into a HyperLogLog sketch. Values are hashed first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64(column), REGISTER_BITS)


def approx_quantiles(
    df: DataFrame,
    keys: list[Column | str],
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's ``count`` and one column per entry in ``quantiles``.

    Each estimate is an observed value whose rank is within ``rank_error`` of the requested quantile.
    """
    summaries = quantile_summaries(df, keys, value, math.ceil(2 / rank_error))
    key_cols = summaries.columns[: len(keys)]
    weight_sum = F.sum("weight")
    points = summaries.select(
        *key_cols, "count", posexplode("points").alias("position", "value")
    )
    points = points.groupBy(*key_cols, "value").agg(
        F.sum("count").alias("weight"),
        sum_if(col("position") == 0, "count").alias("count"),
    )
    group_window = Window.partitionBy(*key_cols)
    ranked = points.withColumn(
        "rank",
        weight_sum.over(group_window.orderBy("value")) / weight_sum.over(group_window),
    )
    estimates = (
        F.min(when(col("rank") >= q, col("value"))).alias(name)
        for name, q in quantiles.items()
    )
    return ranked.groupBy(*key_cols).agg(F.sum("count").alias("count"), *estimates)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return ``(team, event_date, users)``, where ``users`` is a sketch of that day's distinct users."""
    return events.groupBy("team", utc_date("event_time").alias("event_date")).agg(
        distinct_sketch("user_name").alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week active users per team and day, using only ``daily_user_sketches`` output."""
    daily_estimate = when(col("offset") == 0, hll_sketch_estimate("users"))
    return (
        sketches.withColumn("offset", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .groupBy("team", date_add("event_date", "offset").alias("event_date"))
        .agg(
            F.max(daily_estimate).alias("daily_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .where(col("daily_users").isNotNull())
    )


def frequent_words(texts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all words in ``text`` with a relative frequency of at least ``min_share``, and none below half of that.

    The error in ``estimated_occurrences`` is at most ``min_share / 4`` times the total word count.
    """
    max_tracked = math.ceil(4 * FREQUENT_ITEMS_ERROR / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("word"), lit(max_tracked)
    ).alias("sketch")
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    candidates = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    )
    partials = _words_by_task_group(texts).agg(count("*").alias("words"), sketch)
    # Group by a constant: without a key, empty tasks would emit empty sketches, which Spark 4.1 fails to combine.
    summary = partials.groupBy(lit(True)).agg(
        F.sum("words").alias("words"), candidates.alias("candidates")
    )
    return (
        summary.select("words", inline("candidates"))
        .where(col("count") >= 0.75 * min_share * col("words"))
        .select(col("item").alias("word"), col("count").alias("estimated_occurrences"))
    )


def vocabulary_sizes(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the exact total and approximate distinct word counts of the ``text`` column for each group."""
    partials = _words_by_task_group(texts, *keys).agg(
        count("*").alias("words"), distinct_sketch("word").alias("sketch")
    )
    distinct_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return partials.groupBy(*keys).agg(
        F.sum("words").alias("total_words"), distinct_count.alias("distinct_words")
    )


def _words_by_task_group(texts: DataFrame, *keys: str) -> GroupedData:
    return extract_words(with_task_group(texts), "text").groupBy(*keys, "task_group")
