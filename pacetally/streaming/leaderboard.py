"""Live leaderboards: windowed team totals that accept late events, and all-time user totals."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from pacetally.functions.times import HOUR, MINUTE, to_micros, add_duration
from pacetally.operators.lateness import ALLOWED_LATENESS
from pacetally.operators.panes import (
    USER_UPDATE_DELAY,
    TriggerConfig,
    aggregate_panes,
    aggregate_team_panes,
    compact_team_panes,
    get_unexpired_team_events,
    compute_team_firings,
)
from pacetally.operators.scores import total_scores
from pacetally.operators.silences import (
    generate_heartbeats,
    with_released_update_counts,
)
from pacetally.session import cached
from pacetally.sources.scratch import Workspace
from pacetally.sources.snapshots import SnapshotTable
from pacetally.streaming.feeds import (
    Feed,
    raw_event_feed,
    raw_message_feed,
    union_with_running_totals,
)
from pacetally.streaming.heartbeats import MAX_EPOCH_MICROS, HeartbeatScheduler
from pacetally.streaming.reports import ReportTable
from pacetally.streaming.runner import Batch, Handler, StreamRunner, Topic

TEAM_LEADERBOARD_SCHEMA = (
    "team string, total_score bigint, window_start string, processing_time string, timing string, "
    "window_start_utc timestamp, fired_at timestamp"
)
USER_LEADERBOARD_SCHEMA = (
    "user_name string, total_score bigint, processing_time string, fired_at timestamp"
)
HEARTBEAT_LOG_SCHEMA = (
    "beat_at timestamp, quiet_since timestamp, released_updates bigint"
)
DRAIN_DURATION = 3 * HOUR

StateMetadata = dict[str, int]


def keep_leaderboards(
    runner: StreamRunner,
    topic: Topic,
    table_prefix: str = "leaderboard",
    window: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Read a topic of game messages and append team totals to <prefix>_team and user totals to <prefix>_user."""
    team_handler = _team_leaderboard_handler(
        runner, f"{table_prefix}_team", TriggerConfig(window, allowed_lateness)
    )
    user_handler = _user_leaderboard_handler(
        runner, f"{table_prefix}_user", USER_UPDATE_DELAY
    )
    feed = raw_message_feed(runner, topic, "user_name", "team", "event_time")
    runner.for_each_batch(
        "boards", _with_user_totals(feed), team_handler, user_handler, mode="update"
    )


def report_team_panes(
    runner: StreamRunner,
    topic: Topic,
    table: str,
    window: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    early_delay: timedelta = TriggerConfig.early_delay,
    late_delay: timedelta = TriggerConfig.late_delay,
) -> None:
    """Read a topic of game events and append each team's early, on-time and late running totals per window."""
    trigger_config = TriggerConfig(window, allowed_lateness, early_delay, late_delay)
    stream_df = (
        raw_event_feed(runner, topic).with_heartbeats().drop("event_id", "user_name")
    )
    runner.for_each_batch(
        "team", stream_df, _team_leaderboard_handler(runner, table, trigger_config)
    )


def report_user_totals(
    runner: StreamRunner, topic: Topic, table: str, delay: timedelta = USER_UPDATE_DELAY
) -> None:
    """Read a topic of game events and append a user's all-time total ``delay`` after their first unreported event."""
    stream_df = _with_user_totals(raw_event_feed(runner, topic)).drop(
        "event_id", "team", "event_time"
    )
    runner.for_each_batch(
        "user",
        stream_df,
        _user_leaderboard_handler(runner, table, delay),
        mode="update",
    )


def report_with_heartbeats(
    runner: StreamRunner,
    topic: Topic,
    table_prefix: str = "paced",
    every: timedelta = MINUTE,
    run_on: timedelta = DRAIN_DURATION,
) -> None:
    """Append user totals to <prefix>_user, sending heartbeats while the game message topic is idle.

    A heartbeat is due ``every`` after the latest message or heartbeat, unless a message arrives by then. While the
    job is live, heartbeats are published to the topic directory, where they also trigger output from other jobs. At
    the end of input they continue for ``run_on``. <prefix>_heartbeats logs each heartbeat and the number of updates
    it triggered, including those for idle periods within a backlog, which don't need to be published.
    """
    scheduler = HeartbeatScheduler(
        lambda epoch_micros: runner.beat(topic, epoch_micros), every
    )
    state_store = _user_pane_store(runner)
    heartbeat_table = ReportTable(
        runner.spark, f"{table_prefix}_heartbeats", HEARTBEAT_LOG_SCHEMA, "quiet_since"
    )

    def send_heartbeat_if_due() -> None:
        if "quiet_since" in (metadata := state_store.notes()):
            scheduler.check(metadata["quiet_since"], metadata["clock"])

    def log_heartbeats(context: _BatchContext, emitted_df: DataFrame) -> StateMetadata:
        messages_df = context.batch.rows.where(col("event_id").isNotNull())
        prev_message_micros = context.notes.get("quiet_since")
        arrival_times_df = messages_df.select(
            greatest(unix_micros("received_at"), lit(context.before)).alias("at")
        )
        last_message_micros = arrival_times_df.agg(
            coalesce(F.max("at"), lit(prev_message_micros))
        ).first()[0]
        if last_message_micros is None:
            return {}
        end_micros = (
            context.now
            if context.now < MAX_EPOCH_MICROS
            else last_message_micros + to_micros(run_on)
        )
        bounds_df = (
            arrival_times_df.sparkSession.range(1)
            .select(explode(array(lit(prev_message_micros), lit(end_micros + 1))))
            .dropna()
        )
        heartbeats_df = generate_heartbeats(
            arrival_times_df.union(bounds_df), every
        ).where(col("beat_at") > _timestamp_literal(context.before))
        heartbeat_table.append(
            with_released_update_counts(heartbeats_df, emitted_df, every), context.batch
        )
        if context.now >= MAX_EPOCH_MICROS:
            runner.beat(topic, end_micros)
        return {"quiet_since": last_message_micros}

    user_handler = _user_leaderboard_handler(
        runner, f"{table_prefix}_user", USER_UPDATE_DELAY, log_heartbeats
    )
    feed = raw_message_feed(runner, topic, "user_name", "event_id")
    runner.for_each_batch("user", _with_user_totals(feed), user_handler, mode="update")
    runner.while_live(send_heartbeat_if_due)


@dataclass(frozen=True)
class _BatchContext:
    """A micro-batch and the state saved by the previous one.

    ``before`` and ``now`` are the stream's clock before and after the batch, in epoch microseconds.
    """

    batch: Batch
    before: int
    now: int
    waiting: DataFrame
    notes: StateMetadata
    work: Workspace

    def events(self) -> DataFrame:
        """Return the batch's events, clamping out-of-order arrival times to ``before`` as earlier panes have fired."""
        events_df = self.batch.rows.where(col("score").isNotNull())
        return events_df.withColumn(
            "received_at", greatest("received_at", _timestamp_literal(self.before))
        )


class _PaneStateStore:
    """Persists open panes and the stream's clock between micro-batches.

    State is saved after a batch's output is written. A batch that fails before the save is retried against the
    unchanged state, and one that fails after it is skipped on retry.
    """

    def __init__(self, runner: StreamRunner, name: str, schema: str):
        self._table = SnapshotTable(
            runner.spark, f"{runner.checkpoint}/{name}_open_panes", schema, retained=2
        )
        self._checkpoint = runner.checkpoint

    def handler(self, emit_panes: Callable[[_BatchContext], None]) -> Handler:
        """Return a handler that calls ``emit_panes`` when a batch has events or advances the monotonic stream clock."""

        def handle_batch(batch: Batch) -> None:
            metadata = self._table.notes()
            received_micros = unix_micros("received_at")
            if metadata.get("batch", -1) >= batch.number:
                return
            min_micros, max_micros, event_count = batch.rows.agg(
                F.min(received_micros), F.max(received_micros), count("score")
            ).first()
            prev_clock = metadata.get("clock", min_micros)
            if max_micros is not None and (
                event_count or max_micros > prev_clock or not metadata
            ):
                with Workspace(
                    batch.rows.sparkSession, "panes", self._checkpoint
                ) as workspace:
                    emit_panes(
                        _BatchContext(
                            batch,
                            prev_clock,
                            max(prev_clock, max_micros),
                            self._table.read(),
                            metadata,
                            workspace,
                        )
                    )

        return handle_batch

    def notes(self) -> StateMetadata:
        return self._table.notes()

    def save(self, context: _BatchContext, panes_df: DataFrame, **notes: int) -> None:
        self._table.replace(
            panes_df, batch=context.batch.number, clock=context.now, **notes
        )


def _timestamp_literal(epoch_micros: int) -> Column:
    return timestamp_micros(lit(epoch_micros))


def _with_user_totals(feed: Feed) -> DataFrame:
    user_totals_df = total_scores(
        feed.rows.where(col("score").isNotNull()), "user_name"
    )
    return union_with_running_totals(feed.with_heartbeats(), user_totals_df)


def _team_leaderboard_handler(
    runner: StreamRunner, table: str, trigger_config: TriggerConfig
) -> Handler:
    leaderboard_table = ReportTable(
        runner.spark, table, TEAM_LEADERBOARD_SCHEMA, "fired_at"
    )
    state_store = _PaneStateStore(
        runner,
        "team",
        "window_start timestamp, team string, received_at timestamp, score bigint",
    )

    def emit_panes(context: _BatchContext) -> None:
        prev_clock = _timestamp_literal(context.before)
        current_clock = _timestamp_literal(context.now)
        events_df = get_unexpired_team_events(
            context.events(), trigger_config
        ).unionByName(context.waiting)
        with cached(
            aggregate_team_panes(events_df, trigger_config, context.work.save)
        ) as panes_df:
            is_due = (col("fired_at") > prev_clock) & (col("fired_at") <= current_clock)
            leaderboard_table.append(
                compute_team_firings(panes_df, trigger_config).where(is_due),
                context.batch,
            )
            state_store.save(
                context, compact_team_panes(panes_df, trigger_config, current_clock)
            )

    return state_store.handler(emit_panes)


def _user_pane_store(runner: StreamRunner) -> _PaneStateStore:
    return _PaneStateStore(
        runner,
        "user",
        "user_name string, received_at timestamp, score bigint, total_score bigint",
    )


def _user_leaderboard_handler(
    runner: StreamRunner,
    table: str,
    delay: timedelta,
    on_emit: Callable[[_BatchContext, DataFrame], StateMetadata] | None = None,
) -> Handler:
    """Return a batch handler that appends user totals when they are due.

    ``on_emit`` receives the updates written by each batch. The metadata it returns is saved with the pane state.
    """
    if delay <= timedelta(0):
        raise ValueError(f"the delay must be positive, not {delay}")
    leaderboard_table = ReportTable(
        runner.spark, table, USER_LEADERBOARD_SCHEMA, "fired_at"
    )
    state_store = _user_pane_store(runner)

    def emit_panes(context: _BatchContext) -> None:
        events_df = (
            context.events().select(*context.waiting.columns).union(context.waiting)
        )
        panes_df = aggregate_panes(
            events_df, ["user_name"], lit(to_micros(delay)), context.work.save
        )
        totals_df = context.batch.rows.where(col("total_score").isNotNull())
        updates_df = _totals_per_pane(panes_df, totals_df, context.waiting).withColumn(
            "fired_at", add_duration("received_at", delay)
        )
        is_due = col("fired_at") <= _timestamp_literal(context.now)
        with cached(updates_df):
            leaderboard_table.append(updates_df.where(is_due), context.batch)
            metadata = on_emit(context, updates_df.where(is_due)) if on_emit else {}
            state_store.save(context, updates_df.where(~is_due), **metadata)

    return state_store.handler(emit_panes)


def _totals_per_pane(
    panes_df: DataFrame, new_totals_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Return the all-time total as of each pane: the user's latest total minus the scores in their later panes."""
    combined_df = panes_df.unionByName(
        new_totals_df.select("user_name", col("total_score").alias("new_total")),
        allowMissingColumns=True,
    ).unionByName(
        pending_df.select("user_name", col("total_score").alias("old_total")),
        allowMissingColumns=True,
    )
    user_window = Window.partitionBy("user_name")
    latest_total = coalesce(
        F.max("new_total").over(user_window), F.max("old_total").over(user_window)
    )
    later_panes_score = F.sum("score").over(
        user_window.orderBy(desc("received_at"))
    ) - col("score")
    totals_df = combined_df.select(
        "user_name",
        "received_at",
        "score",
        (latest_total - later_panes_score).alias("total_score"),
    )
    return totals_df.where(col("score").isNotNull())
