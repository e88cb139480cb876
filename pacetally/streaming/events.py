"""Streaming jobs that route game events by lateness and sessionize them."""

from datetime import timedelta

from pyspark.sql.functions import col

from pacetally.functions.times import HOUR, MINUTE, add_duration
from pacetally.operators.lateness import ALLOWED_LATENESS, with_arrival_status
from pacetally.operators.sessions import SESSION_GAP
from pacetally.streaming.feeds import closed_sessions, valid_event_feed
from pacetally.streaming.runner import StreamRunner, Topic


def separate_late_events(
    runner: StreamRunner,
    topic: Topic,
    table_prefix: str,
    window: timedelta = HOUR,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Route game events whose window has expired to <prefix>_dropped, and all others to <prefix>_kept."""
    events = with_arrival_status(
        valid_event_feed(runner, topic).rows, window, allowed_lateness
    )
    is_dropped = col("arrival") == "dropped"
    runner.append("kept", events.where(~is_dropped), f"{table_prefix}_kept")
    runner.append("dropped", events.where(is_dropped), f"{table_prefix}_dropped")


def record_sessions(
    runner: StreamRunner,
    topic: Topic,
    table: str,
    gap: timedelta = SESSION_GAP,
    max_delay: timedelta = 10 * MINUTE,
) -> None:
    """Append each user session once it is final. A late event may extend a session or merge two sessions."""
    feed = valid_event_feed(runner, topic).where(
        col("received_at") <= add_duration("event_time", max_delay)
    )
    sessions = closed_sessions(feed, ["user_name"], "event_time", gap, max_delay)
    output_df = sessions.select(
        "user_name", "session_start", "session_end", "events", "total_score"
    )
    runner.append("sessions", output_df, table)
