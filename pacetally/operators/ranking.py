"""Ranking within groups that may be too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from pacetally.operators.skew import join_salted, with_salt, salt_bitmask
from pacetally.sources.scratch import cut_lineage

BAND_BITS = 10


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    *,
    share_ties: bool = False
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with their rank in ``place``.

    For ``n`` up to 1000, Spark applies the limit within each task before the shuffle, so a large group costs no more
    than a small one. With ``share_ties``, tied rows share a rank and are all kept.
    """
    rank = (F.rank() if share_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    ranked = df.withColumn("place", rank).where(col("place") <= n)
    return ranked.withColumn("place", col("place").cast("bigint"))


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, without sorting a whole group in one task.

    A range-partitioned sort gives each task consecutive rows, so only per-partition counts need to be combined.
    Keys must not be null.
    """
    position_cols = {
        "task": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    ordered = cut_lineage(df.orderBy(*keys, *order_by).withColumns(position_cols))
    task_stats = ordered.groupBy(*keys, "task").agg(
        F.max("position").alias("last"), count("*").alias("length")
    )
    offset = F.sum("length").over(Window.partitionBy(*keys).orderBy("task")) - col(
        "last"
    )
    with_offsets = ordered.join(
        task_stats.select(*keys, "task", offset.alias("shift")), [*keys, "task"]
    )
    return with_offsets.select(
        *df.columns, (col("position") + col("shift")).alias("place")
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], score_col: str, id_col: str
) -> DataFrame:
    """Rank each group's rows, identified by ``id_col``, by the integer ``score_col`` in descending order.

    Adds ``place`` (1 plus the number of higher-scoring rows), ``below`` (the number of lower-scoring rows),
    ``entrants`` (the group size) and ``next_higher`` (the nearest higher score, if any).

    Rows are counted per distinct score, and scores are ranked within narrow buckets. Only the bucket counts, fewer
    than 60,000 for any 64-bit scores, are processed in a single task.
    """
    df = with_salt(df.where(col(score_col).isNotNull()), id_col)
    score_counts = df.groupBy(*keys, score_col).agg(
        count("*").alias("tied"), salt_bitmask()
    )
    score_counts = score_counts.withColumn("band", _score_bucket(col(score_col)))

    group_window = Window.partitionBy(*keys)
    cross_bucket_window = group_window.orderBy(desc("band"))
    bucket_stats = (
        score_counts.groupBy(*keys, "band")
        .agg(F.sum("tied").alias("size"), F.min(score_col).alias("lowest"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(cross_bucket_window) - col("size")).alias(
                "in_higher_bands"
            ),
            lag("lowest").over(cross_bucket_window).alias("lowest_above"),
            F.sum("size").over(group_window).alias("entrants"),
        )
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(desc(score_col))
    count_at_or_above = col("in_higher_bands") + F.sum("tied").over(bucket_window)
    ranks = score_counts.join(bucket_stats, [*keys, "band"]).select(
        *keys,
        score_col,
        (count_at_or_above - col("tied") + 1).alias("place"),
        (col("entrants") - count_at_or_above).alias("below"),
        "entrants",
        coalesce(lag(score_col).over(bucket_window), "lowest_above").alias(
            "next_higher"
        ),
        "salts",
    )
    return join_salted(df, ranks, [*keys, score_col])


def _score_bucket(score: Column) -> Column:
    """Round ``score`` down to ten significant bits. Order is preserved; a bucket spans at most 0.2% of its value."""
    bit_length = length(F.bin(greatest(score, bitwise_not(score))))
    shift = greatest(bit_length - BAND_BITS, lit(0))
    return coalesce(
        call_function("shiftleft", call_function("shiftright", score, shift), shift),
        lit(0),
    )
