"""Step-by-step tests of streaming output timing and state eviction. Final results are compared with SQL elsewhere."""

import json
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pacetally.functions.times import HOUR, MILLISECOND, MINUTE, to_epoch_millis
from pacetally.plans import live_scores
from pacetally.session import configured
from pacetally.sources.dataset import GAME_EVENTS, GAME_MESSAGES, TEXT_LINES
from pacetally.sources.messages import read_published
from pacetally.sources.snapshots import SnapshotTable
from pacetally.sources.warehouse import read_table
from pacetally.streaming import replay
from pacetally.streaming.alerts import (
    IDLE_NOTICE_SCHEMA,
    alert_on_totals,
    alert_on_window_totals,
    announce_idle_teams,
)
from pacetally.streaming.events import record_sessions
from pacetally.streaming.fitness import append_uploads, publish_uploads
from pacetally.streaming.game_stats import report_game_stats
from pacetally.streaming.leaderboard import (
    keep_leaderboards,
    report_team_panes,
    report_user_totals,
)
from pacetally.streaming.messages import archive_messages
from pacetally.streaming.runner import StreamRunner
from pacetally.streaming.text import count_words_per_window
from pacetally.streaming.totals import (
    keep_sliding_team_totals,
    keep_top_users,
    top_users_table,
)
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_game_events,
    read_output_lines,
)


class StreamingJobHarness:
    """Run a job on a dedicated topic. Each ``send`` adds files and resumes the job until all input is processed."""

    def __init__(self, spark, base_dir, source, job, *args):
        self.spark = spark
        self.folder = base_dir
        self.source = source
        self.job = job
        self.arguments = args
        self.files = count()
        (base_dir / "topic").mkdir()

    def send(self, *files, **options):
        for rows in files:
            pq.write_table(
                create_arrow_table(rows, self.source.schema),
                self.folder / f"topic/{next(self.files)}.parquet",
            )
        runner = StreamRunner(
            self.spark, f"{self.folder}/checkpoint", drain=True, **options
        )
        self.job(runner, f"{self.folder}/topic", *self.arguments)
        runner.wait()
        return runner

    def tick(self, timestamp):
        columns = create_arrow_table([], self.source.schema).column_names
        return self.send(
            [
                tuple(
                    timestamp if name == self.source.clock else None for name in columns
                )
            ]
        )


@pytest.fixture
def live(spark, tmp_path):
    return lambda source, job, *args: StreamingJobHarness(
        spark, tmp_path, source, job, *args
    )


def count_state_rows(runner):
    return sum(
        state.numRowsTotal
        for query in runner.queries.values()
        for state in query.lastProgress.stateOperators
    )


def make_message(message_id, payload, event_time, publish_time=None):
    return message_id, publish_time or event_time, to_epoch_millis(event_time), payload


def test_team_panes_fire_early_on_time_and_late_then_state_is_evicted(
    spark, live, table, tmp_path
):
    def read_panes():
        return read_table(spark, table).select(
            "team", "fired_at", "timing", "total_score"
        )

    job = live(GAME_EVENTS, report_team_panes, table, 20 * MINUTE, HOUR)
    job.send(
        make_game_events(
            [
                ("navy", "blue", 3, timestamp_at(0)),
                ("navy", "blue", 2, timestamp_at(1)),
                ("sky", "blue", 3, timestamp_at(1), timestamp_at(5)),
            ]
        )
    )
    expected = [("blue", timestamp_at(5), "EARLY", 5)]
    assert_rows_equal(read_panes(), expected)

    plays = [
        ("sky", "blue", 2, timestamp_at(2), timestamp_at(9)),
        ("rose", "red", 7, timestamp_at(3), timestamp_at(15)),
        ("rose", "red", 9, timestamp_at(4), timestamp_at(20)),
    ]
    job.send(make_game_events(plays, 4))
    expected += [
        ("blue", timestamp_at(10), "EARLY", 10),
        ("blue", timestamp_at(20), "ON_TIME", 10),
        ("red", timestamp_at(20), "ON_TIME", 7),
    ]
    assert_rows_equal(read_panes(), expected)

    job.send(
        make_game_events(
            [
                ("rose", "red", 11, timestamp_at(5), timestamp_at(75)),
                ("sky", "blue", 50, timestamp_at(6), timestamp_at(80)),
            ],
            7,
        )
    )
    assert_rows_equal(
        read_panes(),
        [
            *expected,
            ("red", timestamp_at(30), "LATE", 16),
            ("red", timestamp_at(80), "LATE", 27),
        ],
    )
    assert (
        SnapshotTable(spark, f"{tmp_path}/checkpoint/team_open_panes", "team string")
        .read()
        .isEmpty()
    )


def test_user_updates_fire_as_clock_advances_and_include_out_of_order_events(
    spark, live, table
):
    job = live(GAME_EVENTS, report_user_totals, table)
    job.send(
        make_game_events(
            [
                ("rose", "red", 3, timestamp_at(0)),
                ("rose", "red", 4, timestamp_at(-9000), timestamp_at(7)),
                ("rose", "red", 5, timestamp_at(10)),
            ]
        )
    )
    job.tick(timestamp_at(25))
    job.send(
        make_game_events(
            [
                ("rose", "red", 100, timestamp_at(1)),
                ("sky", "blue", 1, timestamp_at(35)),
            ],
            4,
        )
    )
    updates_df = read_table(spark, table).select("user_name", "fired_at", "total_score")
    assert_rows_equal(
        updates_df,
        [
            ("rose", timestamp_at(10), 7),
            ("rose", timestamp_at(20), 12),
            ("rose", timestamp_at(35), 112),
        ],
    )


@pytest.mark.parametrize("board", [report_team_panes, report_user_totals])
def test_failure_between_pane_write_and_state_commit_creates_no_duplicates(
    spark, live, table, monkeypatch, board
):
    def fail_commit(*args, **kwargs):
        raise OSError("storage is away")

    job = live(GAME_EVENTS, board, table)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(SnapshotTable, "replace", fail_commit)
        job.send(
            make_game_events(
                [
                    ("ada", "red", 1, timestamp_at(0)),
                    ("ada", "red", 2, timestamp_at(15)),
                ]
            )
        )
    assert_rows_equal(read_table(spark, table).select("total_score"), [(1,)])
    job.tick(timestamp_at(30))
    assert_rows_equal(read_table(spark, table).select("total_score"), [(1,), (3,)])


@pytest.mark.parametrize("name", ["team_leaderboard_panes", "user_leaderboard_updates"])
def test_panes_are_independent_of_batch_boundaries(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(replay, "MIN_DELIVERIES", 5)
    monkeypatch.setattr(replay, "MAX_FILES_PER_TASK", 2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result_df = getattr(live_scores, name)(spark, awkward_dir)
    assert_matches_sql(
        result_df, awkward_dir, getattr(live_scores, f"{name.upper()}_SQL")
    )


def test_leaderboards_count_parse_errors_and_format_timestamps_in_local_time(
    spark, live, table
):
    job = live(GAME_MESSAGES, keep_leaderboards, table)
    runner = job.send(
        [
            make_message(1, "ada,red,4,0", timestamp_at(1)),
            make_message(2, "junk", timestamp_at(2)),
            make_message(3, None, timestamp_at(12)),
        ]
    )
    assert runner.counters == {"parse_errors": 2}
    team_row, user_row = (
        read_table(spark, f"{table}_{board}").first() for board in ("team", "user")
    )
    assert (team_row.team, team_row.total_score, team_row.timing) == ("red", 4, "EARLY")
    assert team_row.window_start == "2025-10-31 17:00:00.000"
    assert (user_row.user_name, user_row.total_score) == ("ada", 4)
    assert all(
        time.strptime(row.processing_time, "%Y-%m-%d %H:%M:%S.%f")
        for row in (team_row, user_row)
    )


def test_game_stats_emit_after_hourly_window_closes_and_count_spammers(
    spark, live, table
):
    job = live(GAME_MESSAGES, report_game_stats, table)
    payloads = [
        "a,red,1,0",
        "b,red,1,0",
        "c,red,1,0",
        "robot,red,50,0",
        "robot,blue,50,0",
        "junk",
    ]
    runner = job.send(
        [
            make_message(message_id, payload, timestamp_at(1))
            for message_id, payload in enumerate(payloads)
        ]
    )
    assert runner.counters["parse_errors"] == 1
    assert read_table(spark, f"{table}_team").isEmpty()
    runner = job.tick(timestamp_at(62))
    assert (runner.counters["spammer_users"], count_state_rows(runner)) == (1, 0)
    assert_rows_equal(
        read_table(spark, f"{table}_team").select("team", "total_score"), [("red", 3)]
    )
    assert_rows_equal(
        read_table(spark, f"{table}_sessions"),
        [("2025-10-31 17:00:00.000", 5.0, timestamp_at(0))],
    )


@pytest.mark.parametrize("job", [keep_leaderboards, report_game_stats, alert_on_totals])
def test_job_reads_and_decodes_each_message_once(live, table, job):
    runner = live(GAME_MESSAGES, job, table).send(
        [
            make_message(message_id, "ada,red,4,0", timestamp_at(1))
            for message_id in range(5)
        ]
    )
    assert (
        sum(
            progress.numInputRows
            for query in runner.queries.values()
            for progress in query.recentProgress
        )
        == 5
    )


@pytest.fixture
def broker(spark, tmp_path):
    """Return a factory for file-backed streams of ``(timestamp, value, headers)`` with the Kafka source schema."""
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key string, value binary>>"
    )

    def create_stream(records):
        rows = [
            (None, value, "game", 3, offset, timestamp, 1, headers)
            for offset, (timestamp, value, headers) in enumerate(records)
        ]
        (tmp_path / "broker").mkdir()
        pq.write_table(create_arrow_table(rows, schema), tmp_path / "broker/0.parquet")
        return spark.readStream.schema(schema).parquet(f"{tmp_path}/broker")

    return create_stream


def test_leaderboards_accept_stream_with_kafka_schema(spark, broker, table, tmp_path):
    headers = [
        {"key": "origin", "value": b"phone"},
        {"key": "timestamp_ms", "value": b"%d" % to_epoch_millis(timestamp_at(1))},
    ]
    records = [
        (timestamp_at(2), b"ada,red,4,0", headers),
        (timestamp_at(3), b"junk", headers),
        (timestamp_at(4), b"bo,red,9,0", None),
    ]
    runner = StreamRunner(spark, f"{tmp_path}/checkpoint", drain=True)
    keep_leaderboards(runner, broker([*records, (timestamp_at(30), None, None)]), table)
    assert runner.wait() == {"parse_errors": 1}
    assert_rows_equal(
        read_table(spark, f"{table}_team").select("team", "timing", "total_score"),
        [("red", "EARLY", 4)],
    )
    assert_rows_equal(
        read_table(spark, f"{table}_user").select("user_name", "total_score"),
        [("ada", 4)],
    )


def test_job_consumes_json_events_from_broker_and_publishes_to_custom_sink(
    spark, broker, tmp_path
):
    event = {
        "event_id": 1,
        "user_name": "ada",
        "team": "red",
        "score": 2,
        "event_time": timestamp_at(0).isoformat(),
    }
    runner = StreamRunner(spark, f"{tmp_path}/checkpoint", poll=100 * MILLISECOND)
    stream_df = broker([(timestamp_at(1), json.dumps(event).encode(), None)])
    announce_idle_teams(
        runner,
        stream_df,
        lambda writer: writer.format("parquet").option("path", f"{tmp_path}/sink"),
    )
    runner.finish()
    (notice,) = spark.read.parquet(f"{tmp_path}/sink").collect()
    assert json.loads(notice.value)["idle_at"] == "2025-11-01T00:21:00.000000Z"


def test_team_totals_persist_across_restart(spark, live, table):
    job = live(GAME_MESSAGES, alert_on_totals, table, 100)
    assert job.send(
        [
            make_message(1, "a,red,99,0", timestamp_at(0)),
            make_message(2, "", timestamp_at(0)),
        ]
    ).counters == {"parse_errors": 1}
    job.send(
        [
            make_message(4, "a,red,1,0", timestamp_at(-5000), timestamp_at(1)),
            make_message(3, "a,red,0,0", timestamp_at(1)),
        ]
    )
    assert_rows_equal(
        read_table(spark, f"{table}_team_leader").drop("processing_time"),
        [("red", 100, 4)],
    )


def test_totals_reset_per_window_and_expired_state_is_evicted(spark, live, table):
    job = live(GAME_EVENTS, alert_on_window_totals, table)
    job.send(
        make_game_events(
            ("ada", "red", 50, timestamp_at(minute)) for minute in (1, 2, 3)
        )
    )
    runner = job.send(
        make_game_events(
            (("ada", "red", 60, timestamp_at(minute)) for minute in (6, 7)), 4
        )
    )
    assert_rows_equal(
        read_table(spark, table).select("window_start_utc", "total_score"),
        [(timestamp_at(0), 100), (timestamp_at(5), 120)],
    )
    assert count_state_rows(runner) == 1


def test_late_event_merges_sessions_despite_device_clock_skew(spark, live, table):
    job = live(GAME_EVENTS, record_sessions, table)
    job.send(
        make_game_events(
            [
                ("ada", "red", 1, timestamp_at(0)),
                ("ada", "red", 2, timestamp_at(8)),
                ("fast", "red", 1, timestamp_at(days=900), timestamp_at(9)),
            ]
        )
    )
    job.send(
        make_game_events([("ada", "red", 4, timestamp_at(4), timestamp_at(14))], 4)
    )
    assert read_table(spark, table).isEmpty()
    assert count_state_rows(job.tick(timestamp_at(25))) == 1
    assert_rows_equal(
        read_table(spark, table), [("ada", timestamp_at(0), timestamp_at(13), 3, 7)]
    )


def test_idle_notice_is_published_on_timeout_without_new_team_events(
    spark, live, tmp_path
):
    job = live(GAME_EVENTS, announce_idle_teams, f"{tmp_path}/notices")
    runner = job.send(
        make_game_events(
            [
                ("ada", "red", 2, timestamp_at(0)),
                ("bo", "red", 3, timestamp_at(5)),
                ("cy", "blue", 1, timestamp_at(30)),
            ]
        )
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/notices", IDLE_NOTICE_SCHEMA),
        [("red", timestamp_at(0), timestamp_at(25), 2, 5)],
    )
    assert count_state_rows(runner) == 1


def test_finalized_sliding_windows_are_evicted_from_state(live, tmp_path):
    job = live(GAME_EVENTS, keep_sliding_team_totals, f"{tmp_path}/totals")
    assert (
        count_state_rows(
            job.send(make_game_events([("ada", "red", 2, timestamp_at(0))]))
        )
        == 4
    )
    assert count_state_rows(job.tick(timestamp_at(155))) == 2


def test_negative_score_promotes_idle_user_into_top_n(spark, live, tmp_path):
    job = live(GAME_EVENTS, keep_top_users, f"{tmp_path}/top", 2)
    job.send(
        make_game_events(
            [
                ("ada", "red", 9, timestamp_at(0)),
                ("bo", "red", 5, timestamp_at(0)),
                ("cy", "red", 5, timestamp_at(0)),
            ]
        )
    )
    assert_rows_equal(
        top_users_table(spark, f"{tmp_path}/top").read(), [(1, "ada", 9), (2, "bo", 5)]
    )
    job.send(make_game_events([("ada", "red", -6, timestamp_at(1))], 4))
    assert_rows_equal(
        top_users_table(spark, f"{tmp_path}/top").read(), [(1, "bo", 5), (2, "cy", 5)]
    )


def test_archive_stores_each_message_exactly_once_regardless_of_lateness(
    spark, live, table
):
    job = live(GAME_MESSAGES, archive_messages, table)
    job.send(
        [
            make_message(1, "x", timestamp_at(0)),
            make_message(1, "x", timestamp_at(0)),
            make_message(2, "x", timestamp_at(days=30)),
        ]
    )
    job.send(
        [make_message(1, "x", timestamp_at(0)), make_message(3, None, timestamp_at(0))]
    )
    assert_rows_equal(
        read_table(spark, table).select("message_id", "payload"),
        [(1, "x"), (2, "x"), (3, None)],
    )


def test_word_counts_are_written_when_window_closes(live, tmp_path):
    job = live(TEXT_LINES, count_words_per_window, f"{tmp_path}/counts", 10 * MINUTE, 1)
    job.send(
        [(1, "f", timestamp_at(0), "oak elm oak"), (2, "f", timestamp_at(15), "ash")]
    )
    (file,) = (tmp_path / "counts").rglob("part-*")
    assert file.parent.name == "window=2025-11-01T000000Z_2025-11-01T001000Z"
    assert read_output_lines(tmp_path / "counts") == ["elm: 1", "oak: 2"]


def test_word_counts_are_complete_when_parallel_writers_overlap_in_time(live, tmp_path):
    job = live(TEXT_LINES, count_words_per_window, f"{tmp_path}/counts")
    job.send(
        *[[(minute, "f", timestamp_at(minute), "oak") for minute in range(30)]] * 4
    )
    assert not job.tick(timestamp_at(40)).counters
    assert read_output_lines(tmp_path / "counts") == ["oak: 40"] * 3


@pytest.mark.parametrize(
    ("slack", "dropped", "counts"), [(1, 1, "oak: 1"), (30, 0, "oak: 2")]
)
def test_rows_behind_watermark_are_dropped_and_reported(
    live, tmp_path, caplog, slack, dropped, counts
):
    job = live(TEXT_LINES, count_words_per_window, f"{tmp_path}/counts")
    job.send(
        [(1, "f", timestamp_at(0), "oak"), (2, "f", timestamp_at(25), "")],
        clock_slack=slack * MINUTE,
    )
    runner = job.send(
        [(3, "f", timestamp_at(1), "oak"), (4, "f", timestamp_at(99), "")],
        clock_slack=slack * MINUTE,
    )
    assert (
        runner.counters["behind_watermark"]
        == dropped
        == caplog.text.count("after their window had closed")
    )
    assert read_output_lines(tmp_path / "counts") == [counts]


def test_replay_starts_once_with_rocksdb_state_store_and_session_shuffle_partitions(
    spark, small_dir, table
):
    started_queries = []

    def start_job(runner, topic):
        record_sessions(runner, topic, table)
        started_queries.extend(runner.queries.values())

    with configured(spark, {"spark.sql.shuffle.partitions": 5}):
        replay.replay(spark, small_dir, GAME_EVENTS, start_job)
    (query,) = started_queries
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 5
    assert "rocksdbGetCount" in state.customMetrics


def test_uploads_are_published_on_arrival_until_job_is_stopped(spark, tmp_path):
    runner = StreamRunner(spark, f"{tmp_path}/checkpoint", poll=100 * MILLISECOND)
    publish_uploads(runner, f"{tmp_path}/*.csv", f"{tmp_path}/topic")
    try:
        # The member record and the malformed line are synthetic test data.
        for name, line in (
            ("good", '+07,A"\x1b,B,,x,60,,8,1,2,y,ignored'),
            ("bad", "1,too,short"),
        ):
            (tmp_path / name).write_text(line)
            (tmp_path / name).rename(tmp_path / f"{name}.csv")
            for query in runner.queries.values():
                query.processAllAvailable()
        assert all(query.isActive for query in runner.queries.values())
    finally:
        runner.stop()
    assert read_output_lines(tmp_path / "topic") == [
        r'{"Member_ID":7,"First_Name":"A\"\u001B","Last_Name":"B","Gender":"","Birth_Date":"x","Height":60,'
        '"Weight":null,"Hours_Sleep":8,"Calories_Consumed":1,"Exercise_Calories_Burned":2,"Date":"y"}'
    ]
    rejects_df = read_published(
        spark, f"{tmp_path}/topic_rejects", "reason string, line string"
    )
    assert_rows_equal(rejects_df, [("too_few_fields", "1,too,short")])


def test_each_upload_is_appended_and_quarantined_once(spark, tmp_path, table):
    for member_id in (1, 2):
        (tmp_path / f"{member_id}.csv").write_text(f"{member_id},Ann\nbad{member_id}")
        runner = StreamRunner(spark, f"{tmp_path}/checkpoint", drain=True)
        append_uploads(runner, f"{tmp_path}/*.csv", table)
        runner.wait()
    assert_rows_equal(read_table(spark, table).select("member_id"), [(1,), (2,)])
    assert_rows_equal(
        read_table(spark, f"{table}_rejects").select("line"), [("bad1",), ("bad2",)]
    )


def test_query_failure_stops_all_queries(spark, tmp_path):
    def fail_batch(batch):
        raise OSError("the sink is gone")

    (tmp_path / "a.txt").write_text("line")
    runner = StreamRunner(spark, f"{tmp_path}/checkpoint")
    runner.for_each_batch(
        "healthy", runner.watch(f"{tmp_path}/*.txt"), lambda batch: None
    )
    runner.for_each_batch("failing", runner.watch(f"{tmp_path}/*.txt"), fail_batch)
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        runner.wait()
    assert not any(query.isActive for query in runner.queries.values())
