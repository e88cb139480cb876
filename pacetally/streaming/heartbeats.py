"""Heartbeats: timestamp-only rows that advance a topic's clock so results are emitted while it is idle."""

import json
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from pacetally.functions.times import to_micros
from pacetally.sources.filesystem import StoragePath

# A heartbeat sets all of these columns, so it is compatible with every topic schema.
ARRIVAL_TIME_COLUMNS = ("received_at", "published_at", "loaded_at")
# Far enough in the future to close every window.
MAX_EPOCH_MICROS = 2**62


def send_heartbeat(
    topic: StoragePath, timestamp: datetime | int, topic_format: str = "parquet"
) -> None:
    """Atomically write a single-heartbeat file to a directory. An integer ``timestamp`` is in epoch microseconds."""
    timestamp_array = pa.array([timestamp], pa.timestamp("us", "UTC"))
    if topic_format == "parquet":
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table(dict.fromkeys(ARRIVAL_TIME_COLUMNS, timestamp_array)), buffer
        )
        content = buffer.getvalue().to_pybytes()
    elif topic_format == "json":
        content = json.dumps(
            dict.fromkeys(ARRIVAL_TIME_COLUMNS, timestamp_array[0].as_py().isoformat())
        )
    else:
        raise ValueError(
            f"heartbeats are written as parquet or json, not as {topic_format}"
        )
    (topic / f"heartbeat-{uuid4().hex}.{topic_format}").create(content)


def keep_clock_running(
    spark: SparkSession,
    topic: str,
    every: timedelta | None = None,
    topic_format: str = "parquet",
) -> None:
    """Send a heartbeat with the current time, once or periodically, so jobs on an idle topic still emit results.

    Intended for live topics. Rows that arrive afterwards with an earlier timestamp are out of order.
    """
    topic_dir = StoragePath(spark, topic)
    send_heartbeat(topic_dir, datetime.now(UTC), topic_format)
    while every:
        time.sleep(every.total_seconds())
        send_heartbeat(topic_dir, datetime.now(UTC), topic_format)


class HeartbeatScheduler:
    """Calls ``send`` to publish a heartbeat after each interval for which a topic stays idle.

    Timestamps are the topic's own clock plus the seconds elapsed on ``timer``, so local clock skew can't put them
    ahead of the producers. If several heartbeats are overdue, only the latest is sent.
    """

    def __init__(
        self,
        send: Callable[[int], None],
        every: timedelta,
        timer: Callable[[], float] = time.monotonic,
    ):
        if every <= timedelta(0):
            raise ValueError(f"the heartbeat interval must be positive, not {every}")
        self._send = send
        self._every = every
        self._timer = timer
        self._quiet_since: int | None = None
        self._began, self._beats = 0.0, 0

    def check(self, last_message_micros: int, last_row_micros: int) -> None:
        """Send a heartbeat if one is due, given the latest message and row timestamps in epoch microseconds."""
        interval_micros = to_micros(self._every)
        interval_seconds = self._every.total_seconds()
        if last_message_micros != self._quiet_since:
            self._quiet_since, self._beats = (
                last_message_micros,
                (last_row_micros - last_message_micros) // interval_micros,
            )
            self._began = self._timer() - self._beats * interval_seconds
        elapsed_intervals = int((self._timer() - self._began) / interval_seconds)
        if elapsed_intervals > self._beats and last_row_micros < MAX_EPOCH_MICROS:
            self._send(last_message_micros + elapsed_intervals * interval_micros)
            self._beats = elapsed_intervals
