import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from pacetally.functions.times import MINUTE, SECOND, to_micros
from pacetally.plans.live_scores import leaderboard, topic_heartbeats
from pacetally.sources.dataset import GAME_MESSAGES
from pacetally.sources.warehouse import read_table
from pacetally.streaming.heartbeats import HeartbeatScheduler
from pacetally.streaming.leaderboard import report_with_heartbeats
from pacetally.streaming.runner import StreamRunner
from tests.support import create_arrow_table, assert_rows_equal, timestamp_at


def publish(topic_dir, first_id, *messages):
    topic_dir.mkdir(exist_ok=True)
    rows = [
        (message_id, published_at, 0, payload)
        for message_id, (published_at, payload) in enumerate(messages, first_id)
    ]
    pq.write_table(
        create_arrow_table(rows, GAME_MESSAGES.schema),
        topic_dir / f"{first_id}.parquet",
    )


def test_heartbeats_are_scheduled_relative_to_latest_message():
    sent, elapsed_seconds, minute_micros = [], 0, to_micros(MINUTE)
    scheduler = HeartbeatScheduler(sent.append, MINUTE, lambda: elapsed_seconds)
    for elapsed_seconds, idle_since in [
        (0, 5),
        (59, 5),
        (60, 5),
        (61, 5),
        (185, 5),
        (190, 4 * minute_micros),
        (250, 4 * minute_micros),
    ]:
        scheduler.check(idle_since, max([idle_since, *sent]))
    assert sent == [5 + minute_micros, 5 + 3 * minute_micros, 5 * minute_micros]


def test_heartbeats_fill_idle_periods_across_restart_and_trigger_updates(
    spark, tmp_path, table
):
    topic_dir = tmp_path / "topic"

    def start_stream(**options):
        runner = StreamRunner(
            spark, f"{tmp_path}/checkpoint", poll=timedelta(0), **options
        )
        report_with_heartbeats(
            runner, str(topic_dir), table, every=4 * MINUTE, run_on=12 * MINUTE
        )
        return runner

    publish(topic_dir, 1, (timestamp_at(0), "not a play"))
    start_stream(drain=True).wait()
    publish(
        topic_dir,
        2,
        (timestamp_at(8), "ada,red,1,0"),
        (timestamp_at(9), "bob,red,2,0"),
        (timestamp_at(22), "ada,red,4,0"),
    )
    assert start_stream().finish()["parse_errors"] == 0
    expected_heartbeats = [
        (4, 0, 0),
        (13, 9, 0),
        (17, 9, 0),
        (21, 9, 2),
        (26, 22, 0),
        (30, 22, 0),
        (34, 22, 1),
    ]
    assert_rows_equal(
        read_table(spark, f"{table}_heartbeats"),
        [
            (timestamp_at(minute), timestamp_at(idle_since), n)
            for minute, idle_since, n in expected_heartbeats
        ],
    )
    updates_df = read_table(spark, f"{table}_user").select(
        "user_name", "fired_at", "total_score"
    )
    assert_rows_equal(
        updates_df,
        [
            ("ada", timestamp_at(18), 1),
            ("bob", timestamp_at(19), 2),
            ("ada", timestamp_at(32), 5),
        ],
    )
    assert [
        pq.read_table(file)["published_at"][0].as_py()
        for file in topic_dir.glob("heartbeat-*")
    ] == [timestamp_at(34)]


def test_live_job_publishes_heartbeats_while_topic_is_idle(spark, tmp_path, table):
    topic_dir = tmp_path / "topic"
    runner = StreamRunner(spark, f"{tmp_path}/checkpoint", poll=30 * MINUTE)
    publish(topic_dir, 1, (timestamp_at(), "ada,red,1,0"))
    report_with_heartbeats(runner, str(topic_dir), table, every=SECOND)
    with ThreadPoolExecutor() as pool:
        pool.submit(runner.wait)
        deadline = time.monotonic() + 60
        while (
            not (heartbeat_files := list(topic_dir.glob("heartbeat-*")))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        runner.stop()
    assert (
        timestamp_at()
        < pq.read_table(heartbeat_files[0])["published_at"][0].as_py()
        < timestamp_at(1)
    )


@pytest.mark.parametrize("query", [topic_heartbeats, leaderboard])
def test_empty_topic_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
