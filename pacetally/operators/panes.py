"""Trigger panes, which determine when a leaderboard emits a running total.

A key's earliest unreported event opens a pane, which fires after a fixed delay and includes all events received
before then. Each pane's start depends on the previous pane's end, which window functions can't express, so that
step runs in Arrow. Replaying a pane as a single event received at its start time produces the same panes as its
original events, which is how streaming state is carried between micro-batches.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pacetally.functions.numbers import floor_to_multiple, truncating_divide
from pacetally.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    add_duration,
    window_start,
)
from pacetally.operators.lateness import ALLOWED_LATENESS, is_expired
from pacetally.operators.ranking import top_n_per_group
from pacetally.session import get_parallelism
from pacetally.sources.scratch import cut_lineage

USER_UPDATE_DELAY = 10 * MINUTE
# Hot key threshold: a key with more events than this in one batch is distributed across tasks.
BUSY_EVENTS = 100_000
# Maximum events per hot key and delay interval sent to one task. Spark applies limits up to 1000 before the shuffle.
LOOK_AHEAD = 1000

CheckpointFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TriggerConfig:
    """Window and trigger settings that control when a team's total is emitted."""

    window: timedelta = HOUR
    lateness: timedelta = ALLOWED_LATENESS
    early_delay: timedelta = 5 * MINUTE
    late_delay: timedelta = 10 * MINUTE

    def __post_init__(self) -> None:
        if min(self.window, self.early_delay, self.late_delay) <= timedelta(
            0
        ) or self.lateness < timedelta(0):
            raise ValueError(
                f"windows and delays must be positive and lateness must not be negative: {self}"
            )

    def end(self) -> Column:
        return add_duration("window_start", self.window)

    def expiry(self) -> Column:
        return add_duration("window_start", self.window + self.lateness)


def aggregate_panes(
    events: DataFrame,
    keys: Sequence[str],
    delay: Column,
    checkpoint: CheckpointFn = cut_lineage,
) -> DataFrame:
    """Aggregate ``(*keys, received_at, score)`` to one row per pane, with its start time and summed score.

    ``delay`` is in microseconds and must be positive and determined by the keys, which must not be null.
    ``checkpoint`` materializes the pane start times of any hot keys.
    """
    names = [*keys, "delay"]
    received_micros = unix_micros("received_at").alias("at")
    events = events.select(
        *keys,
        delay.cast("bigint").alias("delay"),
        received_micros,
        col("score").cast("bigint"),
    )
    key_stats = events.groupBy(*names).agg(
        count("*").alias("events"), F.min("at").alias("opened")
    )
    # Limiting to the parallelism still includes every key with more than one task's share of the events.
    hot_keys = key_stats.where(col("events") > BUSY_EVENTS).orderBy(desc("events"))
    hot_keys = (
        hot_keys.limit(get_parallelism(events.sparkSession)).drop("events").toArrow()
    )
    if len(hot_keys):
        hot_keys_df = events.sparkSession.createDataFrame(hot_keys)
        unskewed_events = events.join(broadcast(hot_keys_df), names, "left_anti")
        panes = _panes_by_scan(unskewed_events, names).union(
            _panes_by_join(events, hot_keys_df, names, checkpoint)
        )
    else:
        panes = _panes_by_scan(events, names)
    return panes.select(*keys, timestamp_micros("at").alias("received_at"), "score")


def _panes_by_scan(events: DataFrame, names: list[str]) -> DataFrame:
    """Pre-aggregate by timestamp, then build panes by scanning each key in order, one Arrow batch at a time."""
    timestamp_totals = events.groupBy(*names, "at").agg(F.sum("score").alias("score"))
    ordered = timestamp_totals.repartition(*names).sortWithinPartitions(*names, "at")

    def reduce_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        timestamps = batch["at"].to_numpy()
        delays = batch["delay"].to_numpy()
        # Map all keys onto one timeline, where a key change or a long gap advances by exactly one delay.
        is_boundary = np.diff(timestamps) >= delays[:-1]
        for name in names:
            is_boundary |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
        timeline = np.concatenate(
            [[0], np.where(is_boundary, delays[:-1], np.diff(timestamps)).cumsum()]
        )
        next_start = np.searchsorted(timeline, timeline + delays)
        is_pane_start = np.concatenate([[True], is_boundary, [True]])
        frontier = np.flatnonzero(is_pane_start[:-1])
        while frontier.size:
            frontier = next_start[frontier]
            frontier = frontier[~is_pane_start[frontier]]
            is_pane_start[frontier] = True
        start_indices = np.flatnonzero(is_pane_start[:-1])
        scores = pa.array(np.add.reduceat(batch["score"].to_numpy(), start_indices))
        return pa.record_batch(
            [*batch.take(start_indices).columns[:-1], scores], schema=batch.schema
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            panes = reduce_batch(pa.concat_batches([*pending, batch]))
            pending = [panes[-1:]]
            yield panes[:-1]
        yield from pending

    return ordered.mapInArrow(reduce_partition, ordered.schema)


def _panes_by_join(
    events: DataFrame, hot_keys: DataFrame, names: list[str], checkpoint: CheckpointFn
) -> DataFrame:
    """Build panes for ``hot_keys``: find the start times, join each event to its pane and sum the scores."""
    timestamp = col("at")
    start = col("opened")
    delay = col("delay")
    periods = explode(
        array(floor_to_multiple(start, delay), floor_to_multiple(start, delay) + delay)
    )
    pane_starts = _find_pane_starts(events, hot_keys, names, checkpoint).withColumn(
        "period", periods
    )
    events = events.join(broadcast(hot_keys), names, "left_semi").withColumn(
        "period", floor_to_multiple(timestamp, delay)
    )
    matched = events.join(pane_starts, [*names, "period"]).where(
        (start <= timestamp) & (timestamp < start + delay)
    )
    return matched.groupBy(*names, start).agg(F.sum("score"))


def leading_events(
    events: DataFrame, frontier: DataFrame, names: list[str]
) -> DataFrame:
    """Return the first ``LOOK_AHEAD`` events per ``frontier`` key and delay interval (``step``) from ``opened``."""
    remaining = (
        events.drop("score")
        .join(broadcast(frontier), names)
        .where(col("at") >= col("opened"))
    )
    bucketed = remaining.withColumn(
        "step", truncating_divide(col("at") - col("opened"), col("delay"))
    )
    return top_n_per_group(bucketed, [*names, "step"], ["at"], LOOK_AHEAD)


def _find_pane_starts(
    events: DataFrame, frontier: DataFrame, names: list[str], checkpoint: CheckpointFn
) -> DataFrame:
    """Return ``(*names, opened)`` for the panes in ``frontier`` (at most one per hot key) and all later panes.

    With dense events, panes start almost exactly one delay apart, so ``leading_events`` is enough to find them.
    If the starts drift past the lookahead, the key is marked as stalled and the next iteration recomputes its steps
    from the last start found. Each iteration finds at least one start per key, and typically hundreds.
    """

    def find_starts_for_key(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([("step", "ascending"), ("place", "ascending")])
        timestamps, steps, ranks, delays = (
            candidates[name].to_numpy() for name in ("at", "step", "place", "delay")
        )
        start_indices = [0]
        while True:
            pane_end = timestamps[start_indices[-1]] + delays[0]
            next_idx = int(np.searchsorted(timestamps, pane_end))
            stalled = (
                ranks[next_idx - 1] == LOOK_AHEAD
                and steps[next_idx - 1] == (pane_end - timestamps[0]) // delays[0]
            )
            if stalled or next_idx == len(timestamps):
                break
            start_indices.append(next_idx)
        starts = (
            candidates.select(names)
            .take(start_indices)
            .append_column("opened", pa.array(timestamps[start_indices]))
        )
        return starts.append_column(
            "stalled", pa.array([False] * (len(start_indices) - 1) + [bool(stalled)])
        )

    schema = frontier.select(
        *names, "opened", lit(None).cast("boolean").alias("stalled")
    ).schema
    results = []
    while not frontier.isEmpty():
        pane_starts = checkpoint(
            leading_events(events, frontier, names)
            .groupBy(*names)
            .applyInArrow(find_starts_for_key, schema)
        )
        results.append(pane_starts.where("NOT stalled").drop("stalled"))
        frontier = pane_starts.where("stalled").drop("stalled")
    return reduce(DataFrame.union, results)


def get_unexpired_team_events(events: DataFrame, config: TriggerConfig) -> DataFrame:
    """Return ``(window_start, team, received_at, score)`` for events that arrived before their window expired."""
    unexpired = events.where(~is_expired(config.window, config.lateness))
    return unexpired.select(
        window_start("event_time", config.window),
        "team",
        "received_at",
        col("score").cast("bigint"),
    )


def aggregate_team_panes(
    events: DataFrame, config: TriggerConfig, checkpoint: CheckpointFn = cut_lineage
) -> DataFrame:
    """Run ``aggregate_panes`` with the early delay before the window ends and the late delay from then on."""
    flagged = events.withColumn("in_time", col("received_at") < config.end())
    delay = when(col("in_time"), to_micros(config.early_delay)).otherwise(
        to_micros(config.late_delay)
    )
    return aggregate_panes(
        flagged, ["window_start", "team", "in_time"], delay, checkpoint
    ).drop("in_time")


def compact_team_panes(
    panes: DataFrame, config: TriggerConfig, now: Column
) -> DataFrame:
    """Compact pane state to at most two rows per team and window, dropping expired windows.

    On each side of the window end, all panes but the last have already fired, so only their scores need to be kept.
    """
    return (
        panes.where(config.expiry() > now)
        .groupBy(
            "window_start", "team", (col("received_at") < config.end()).alias("in_time")
        )
        .agg(F.max("received_at").alias("received_at"), F.sum("score").alias("score"))
        .drop("in_time")
    )


def compute_team_firings(panes: DataFrame, config: TriggerConfig) -> DataFrame:
    """Return ``(window_start, team, fired_at, timing, total_score)`` for ``panes``, assuming no more events arrive.

    An ``EARLY`` pane fires only before the window ends. ``ON_TIME`` fires at the window end with the total so far,
    even if it is unchanged. A ``LATE`` pane fires no later than the window's expiry.
    """

    def build_firing(timing: str, condition: Column, fired_at: Column) -> Column:
        return struct(
            when(condition, fired_at).alias("fired_at"), lit(timing).alias("timing")
        )

    team_window = Window.partitionBy("window_start", "team").orderBy("received_at")
    window_end = config.end()
    early_fire_time = add_duration("received_at", config.early_delay)
    is_on_time = col("received_at") < window_end
    totals = panes.withColumns(
        {
            "total_score": F.sum("score").over(team_window),
            "last_in_time": is_on_time
            & (
                coalesce(lead("received_at").over(team_window), window_end)
                >= window_end
            ),
        }
    )
    firings = array(
        build_firing("EARLY", early_fire_time < window_end, early_fire_time),
        build_firing("ON_TIME", col("last_in_time"), window_end),
        build_firing(
            "LATE",
            ~is_on_time,
            least(add_duration("received_at", config.late_delay), config.expiry()),
        ),
    )
    return totals.select("window_start", "team", inline(firings), "total_score").where(
        col("fired_at").isNotNull()
    )
