"""Streaming alerts for teams whose total score crosses a multiple of a threshold, and for idle teams."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pacetally.functions.times import MINUTE, to_interval_string, window_start
from pacetally.operators.lateness import is_expired
from pacetally.operators.scores import total_scores
from pacetally.operators.thresholds import THRESHOLD, find_threshold_crossings
from pacetally.sources.messages import to_messages
from pacetally.streaming.feeds import (
    closed_sessions,
    valid_event_feed,
    valid_message_feed,
    union_with_running_totals,
)
from pacetally.streaming.reports import ReportTable
from pacetally.streaming.runner import Batch, Sink, StreamRunner, Topic

TEAM_ALERT_SCHEMA = (
    "team string, total_score bigint, processing_time string, event_id bigint"
)
WINDOW_ALERT_SCHEMA = (
    f"{TEAM_ALERT_SCHEMA}, window_start string, window_start_utc timestamp"
)
IDLE_NOTICE_SCHEMA = "team string, active_from timestamp, idle_at timestamp, events bigint, total_score bigint"


def alert_on_totals(
    runner: StreamRunner,
    topic: Topic,
    table_prefix: str = "leaderboard",
    threshold: int = THRESHOLD,
) -> None:
    """Read game messages and append to <prefix>_team_leader when a team's total reaches a new ``threshold`` multiple.

    Totals never expire and late messages are never dropped. An alert's ``event_id`` is the triggering message's ID.
    """
    events = valid_message_feed(runner, topic, "team", "event_id").rows
    alert_table = ReportTable(
        runner.spark, f"{table_prefix}_team_leader", TEAM_ALERT_SCHEMA, "received_at"
    )
    _alert_on_crossings(
        runner,
        union_with_running_totals(events, total_scores(events, "team")),
        ["team"],
        threshold,
        alert_table,
    )


def alert_on_window_totals(
    runner: StreamRunner,
    topic: Topic,
    table: str,
    threshold: int = 100,
    window: timedelta = 5 * MINUTE,
) -> None:
    """Read game events and append an alert when a team's windowed total reaches a new ``threshold`` multiple.

    Once a window ends, its late events are dropped and its totals are evicted from state.
    """
    feed = valid_event_feed(runner, topic).where(~is_expired(window, timedelta(0)))
    events = feed.rows.select(
        window_start("event_time", window), "team", "received_at", "event_id", "score"
    )
    totals = total_scores(
        feed.watermarked("event_time"),
        F.window("event_time", to_interval_string(window)),
        "team",
    )
    stream = union_with_running_totals(
        events, totals.withColumn("window_start", col("window.start")).drop("window")
    )
    alert_table = ReportTable(runner.spark, table, WINDOW_ALERT_SCHEMA, "received_at")
    _alert_on_crossings(
        runner, stream, ["window_start", "team"], threshold, alert_table
    )


def announce_idle_teams(
    runner: StreamRunner,
    topic: Topic,
    output_topic: Sink,
    silence: timedelta = 20 * MINUTE,
) -> None:
    """Read game events and publish a JSON notice with a team's session score once it has been idle for ``silence``."""
    sessions = closed_sessions(
        valid_event_feed(runner, topic),
        ["team"],
        "received_at",
        silence,
        delay=timedelta(0),
    )
    notices = sessions.withColumnsRenamed(
        {"session_start": "active_from", "session_end": "idle_at"}
    )
    runner.publish("notices", to_messages(notices, IDLE_NOTICE_SCHEMA), output_topic)


def _alert_on_crossings(
    runner: StreamRunner,
    stream: DataFrame,
    keys: Sequence[str],
    threshold: int,
    alert_table: ReportTable,
) -> None:
    if threshold <= 0:
        raise ValueError(f"the threshold must be positive, not {threshold}")

    def write_alerts(batch: Batch) -> None:
        previous_totals = batch.rows.groupBy(*keys).agg(
            (F.sum("total_score") - F.sum("score")).alias("total_score")
        )
        events = batch.rows.where(col("score").isNotNull())
        alert_table.append(
            find_threshold_crossings(
                events, keys, "received_at", threshold, previous_totals
            ),
            batch,
        )

    runner.for_each_batch("alerts", stream, write_alerts, mode="update")
