"""Utilities for handling data skew by distributing hot keys, which hold a large share of all rows, across tasks."""

from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    expr,
    get,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    split,
    unix_micros,
    when,
)

from pacetally.functions.fields import with_pushdown_barrier
from pacetally.session import get_total_cores, get_parallelism

SALTS = 64
SLICES_PER_CORE = 8
MAX_SLICES = 8192
EXPANSION_STEP = 65536
TASK_GROUPS = 256


def with_salt(rows: DataFrame, *spread_by: str) -> DataFrame:
    """Add a ``salt`` column with one of 64 values, hashed from ``spread_by`` so it is deterministic across retries."""
    return rows.withColumn("salt", F.hash(*spread_by).bitwiseAND(SALTS - 1))


def salt_bitmask() -> Column:
    """Aggregate ``with_salt`` rows into ``salts``, a bitmask of the salt values present in the group."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def join_salted(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``with_salt`` rows to their per-group ``summary``, which must include ``salt_bitmask``.

    Adaptive query execution can't split a skewed join whose other side is an aggregate on the join key, so the join
    is salted manually. Summary rows are replicated only for the salts their group uses, so never outnumber ``rows``.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
    )
    return rows.join(
        summary.withColumn("salt", explode(used_salts)).drop("salts"), [*keys, "salt"]
    ).drop("salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task."""
    rows = with_salt(rows, spread_by)
    return join_salted(rows, rows.groupBy(*keys).agg(*aggregates, salt_bitmask()), keys)


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in ``copies``. Duplicates are combined before the shuffle."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def replicate_rows(rows: DataFrame, count: Column, name: str) -> DataFrame:
    """Replicate each row ``count`` times (must be at least 1), numbering the copies from 1 in the column ``name``.

    Rows are exploded in two stages with a shuffle in between, so array and task sizes don't grow with ``count``.
    """
    chunks = rows.withColumn(
        name, explode(sequence(lit(1).cast("bigint"), count, lit(EXPANSION_STEP)))
    )
    copy_numbers = sequence(col(name), least(col(name) + EXPANSION_STEP - 1, count))
    return chunks.repartition(get_parallelism(rows.sparkSession)).withColumn(
        name, explode(copy_numbers)
    )


def with_range_slices(rows: DataFrame, time_col: str, id_col: str) -> DataFrame:
    """Add a ``slice`` column that splits rows into ranges of roughly equal size by ``(time_col, id_col)``.

    Order-dependent operations can then run per key and slice, and be merged using one summary row per slice. The
    boundaries are eagerly computed quantiles of ``rows``, so they adapt to any time span.

    A timestamp that fills a slice by itself is split further by the integer ``id_col``, and its rows are deduplicated.
    The new ``copies`` column holds the number of input rows that each output row represents.
    """
    num_slices = _slice_count(rows)
    timestamp = unix_micros(time_col)
    boundaries = Counter(_quantile_boundaries(rows, timestamp, num_slices))
    hot_timestamps = [boundary for boundary, count in boundaries.items() if count > 1]
    if not hot_timestamps:
        return _bucketize(rows, "slice", timestamp, boundaries).withColumn(
            "copies", lit(1).cast("bigint")
        )

    hot_rows = rows.where(timestamp.isin(hot_timestamps))
    hot_rows = _bucketize(
        deduplicate_with_counts(hot_rows),
        "part",
        col(id_col),
        _quantile_boundaries(hot_rows, col(id_col), num_slices),
    )
    other_rows = rows.where(~timestamp.isin(hot_timestamps)).withColumns(
        {"copies": lit(1), "part": lit(num_slices)}
    )
    sliced = _bucketize(
        hot_rows.unionByName(other_rows), "slice", timestamp, boundaries
    )
    return sliced.withColumn(
        "slice", col("slice") * (num_slices + 1) + col("part")
    ).drop("part")


def with_slices_from_distribution(
    rows: DataFrame, value: str, distribution: DataFrame
) -> DataFrame:
    """Add ``slice`` like ``with_range_slices``, for data with few rows per key and integer ``value``.

    Boundaries are quantiles of the only column of ``distribution``, a cheaper proxy distributed like ``value``.
    """
    return _bucketize(
        rows,
        "slice",
        col(value),
        _quantile_boundaries(distribution, distribution[0], _slice_count(rows)),
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order_by: str, value: Column
) -> DataFrame:
    """Add ``previous``, the lag of the non-null ``value`` over ``order_by``, which must be unique within ``keys``.

    Requires a ``slice`` column. Only the first and last rows of each slice are shuffled to the per-key window.
    """
    slice_window, key_window = (
        Window.partitionBy(*keys, *extra_keys).orderBy(order_by)
        for extra_keys in (["slice"], [])
    )
    lagged = rows.withColumns(
        {
            "previous": lag(value).over(slice_window),
            "is_last": lead(order_by).over(slice_window).isNull(),
        }
    )
    is_first = col("previous").isNull()
    boundary_rows = lagged.where(is_first | col("is_last")).withColumn(
        "handed_over", lag(value).over(key_window)
    )
    first_rows = (
        boundary_rows.where(is_first)
        .withColumn("previous", col("handed_over"))
        .drop("handed_over")
    )
    return lagged.where(~is_first).union(first_rows).drop("is_last")


def with_quantile_buckets(
    rows: DataFrame, name: str, value: Column, num_buckets: int
) -> DataFrame:
    """Add the column ``name``, assigning the integer ``value`` to one of ``num_buckets`` roughly equal-size buckets."""
    return _bucketize(rows, name, value, _quantile_boundaries(rows, value, num_buckets))


def with_task_group(rows: DataFrame) -> DataFrame:
    """Add ``task_group``, the key for the first stage of sketch merging, so no single task receives every sketch."""
    return rows.withColumn("task_group", pmod(spark_partition_id(), lit(TASK_GROUPS)))


def quantile_summaries(
    rows: DataFrame, keys: Sequence[Column | str], value: Column, num_points: int
) -> DataFrame:
    """Return ``(*keys, count, points)`` per task group: observed values at evenly spaced ranks among ``count`` rows.

    Once merged, the weighted points estimate any value's rank to within ``1 / num_points`` of the key's row count.
    """
    quantiles = _array_literal((np.arange(num_points) + 0.5) / num_points, "double")
    aggregates = (
        F.count("*").alias("count"),
        percentile_approx(value, quantiles, 2 * num_points).alias("points"),
    )
    return (
        with_task_group(rows.where(value.isNotNull()))
        .groupBy(*keys, "task_group")
        .agg(*aggregates)
        .drop("task_group")
    )


def _slice_count(rows: DataFrame) -> int:
    return min(
        max(
            get_total_cores(rows.sparkSession) * SLICES_PER_CORE,
            get_parallelism(rows.sparkSession),
        ),
        MAX_SLICES,
    )


def _quantile_boundaries(rows: DataFrame, value: Column, num_buckets: int) -> list[int]:
    """Estimate the boundaries between ``num_buckets`` equal-size buckets from at most ``TASK_GROUPS`` summaries."""
    num_points = max(2 * num_buckets, 50)
    summaries = quantile_summaries(rows, [], value, num_points).toArrow()
    if not len(summaries):
        return []
    samples = summaries["points"].combine_chunks().flatten()
    weights = np.repeat(summaries["count"].to_numpy(), num_points)
    return np.quantile(
        samples,
        np.arange(1, num_buckets) / num_buckets,
        weights=weights,
        method="inverted_cdf",
    ).tolist()


def _array_literal(values: Iterable[float], sql_type: str) -> Column:
    """Build an array from one string that Catalyst constant-folds. Thousands of literals would slow plan analysis."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{sql_type}>")


def _bucketize(
    rows: DataFrame, name: str, value: Column, boundaries: Iterable[int]
) -> DataFrame:
    """Add the column ``name`` with the bucket index: the number of distinct ``boundaries`` at or below ``value``.

    Uses a binary search with one projection per step, which supports codegen, unlike a higher-order function.
    """
    boundaries = sorted(set(boundaries))
    boundary_array = _array_literal(boundaries, "bigint")
    bucket = col(name)
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = bucket + (1 << bit)
        rows = rows.withColumn(
            name,
            when(get(boundary_array, candidate - 1) <= value, candidate).otherwise(
                bucket
            ),
        )
    return rows.withColumn(name, with_pushdown_barrier(bucket))
