"""Team membership history (stints) and transfers between teams.

Each user's events are ordered by ``event_time`` and ``event_id`` and range-partitioned into slices to mitigate skew.
A bot with a third of all events is spread across many tasks; only the slice boundaries are combined in a single task.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, max_by, min_by, when

from pacetally.operators.skew import with_range_slices
from pacetally.sources.scratch import cut_lineage

_ORDER = ("event_time", "event_id")


def find_stints(events: DataFrame) -> DataFrame:
    """Return one row per run of a user's consecutive events for the same team.

    ``stint_no`` starts at 1 for each user. Duplicate events are included in the counts and totals.
    """
    runs = cut_lineage(
        with_range_slices(events.select("user_name", "team", "score", *_ORDER), *_ORDER)
        .withColumn(
            "moved", ~col("team").eqNullSafe(lag("team").over(_user_slice_window()))
        )
        .withColumn(
            "run_no",
            count_if("moved").over(
                _user_slice_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("user_name", "slice", "run_no", "team")
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.sum("copies").alias("events"),
            F.sum(col("score") * col("copies")).alias("total_score"),
        )
    )
    return (
        runs.join(_stint_offsets(runs), ["user_name", "slice"])
        .groupBy("user_name", (col("offset") + col("run_no")).alias("stint_no"), "team")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("events").alias("events"),
            F.sum("total_score").alias("total_score"),
        )
    )


def find_transfers(events: DataFrame) -> DataFrame:
    """Return ``(user_name, source, target)`` for each team change between a user's consecutive events."""
    source, target = col("source"), col("target")
    is_slice_boundary = source.isNull() | col("following").isNull()
    candidates = cut_lineage(
        with_range_slices(
            events.select("user_name", col("team").alias("target"), *_ORDER), *_ORDER
        )
        .withColumns(
            {
                "source": lag(target).over(_user_slice_window()),
                "following": lead(target).over(_user_slice_window()),
            }
        )
        .where(is_slice_boundary | (source != target))
    )
    # A slice's first and last rows may be duplicates, so sort the row with a null source first.
    boundary_window = Window.partitionBy("user_name").orderBy(
        "slice", source.isNotNull()
    )
    cross_slice_pairs = candidates.where(is_slice_boundary).select(
        "user_name",
        when(source.isNull(), lag(target).over(boundary_window)).alias("source"),
        target,
    )
    return cross_slice_pairs.union(
        candidates.select("user_name", source, target)
    ).where(source != target)


def _user_slice_window() -> WindowSpec:
    return Window.partitionBy("user_name", "slice").orderBy(*_ORDER)


def _stint_offsets(runs: DataFrame) -> DataFrame:
    """Compute the offset from ``run_no`` to ``stint_no`` for each user and slice.

    A slice's first run may continue the last stint of the previous slice.
    """
    slice_stats = runs.groupBy("user_name", "slice").agg(
        F.max("run_no").alias("runs"),
        min_by("team", "run_no").alias("first_team"),
        max_by("team", "run_no").alias("last_team"),
    )
    user_window = Window.partitionBy("user_name").orderBy("slice")
    continues_stint = col("first_team").eqNullSafe(lag("last_team").over(user_window))
    return slice_stats.withColumn(
        "new_stints", col("runs") - continues_stint.cast("int")
    ).select(
        "user_name",
        "slice",
        (F.sum("new_stints").over(user_window) - col("runs")).alias("offset"),
    )
