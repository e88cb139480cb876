import json
from datetime import UTC, datetime

import pytest

from pacetally.cli import main
from pacetally.functions.times import HOUR, to_epoch_millis
from pacetally.jobs.merges import UserTotalsTable
from pacetally.sources.warehouse import read_table
from tests.support import assert_rows_equal, timestamp_at, read_output_lines


def test_batch_job_accepts_window_minutes_and_local_time_bounds(spark, tmp_path):
    (tmp_path / "a.log").write_text(
        "".join(
            f"ada,red,{minute},{to_epoch_millis(timestamp_at(minute))}\n"
            for minute in (5, 35, 40)
        )
    )
    main(
        [
            "hourly-team-score",
            f"{tmp_path}/*.log",
            f"{tmp_path}/out",
            "--window",
            "30",
            "--start",
            "2025-10-31-17-05",
        ]
    )
    assert read_output_lines(tmp_path / "out") == [
        "team: red, total_score: 75, window_start: 2025-10-31 17:30:00.000"
    ]


def test_merge_job_skips_already_processed_files(spark, tmp_path):
    for name in ("monday", "tuesday"):
        (tmp_path / f"{name}.log").write_text("ada,red,5,0")
        main(["merge-game-logs", f"{tmp_path}/*.log", f"{tmp_path}/totals"])
    assert_rows_equal(
        UserTotalsTable(spark, f"{tmp_path}/totals").read(),
        [("ada", 2, 10, "inserted")],
    )


def test_merge_job_identifies_log_files_by_basename(spark, tmp_path):
    for subdir in ("inbox", "backup"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "day1.log").write_text("ada,red,5,0")
        main(["merge-game-logs", f"{tmp_path}/{subdir}/*.log", f"{tmp_path}/totals"])
    with pytest.raises(ValueError, match="named day1.log"):
        main(["merge-game-logs", f"{tmp_path}/*/*.log", f"{tmp_path}/totals"])
    assert_rows_equal(
        UserTotalsTable(spark, f"{tmp_path}/totals").read(), [("ada", 1, 5, "inserted")]
    )


@pytest.fixture
def on_topic(tmp_path, table):
    """Provide a function that publishes two messages at a given time and returns a job runner for the topic."""

    def publish(published_at):
        (tmp_path / "topic").mkdir()
        for message_id in (1, 2):
            timestamps = {
                "published_at": published_at.isoformat(),
                "timestamp_ms": to_epoch_millis(published_at),
            }
            message = {
                "message_id": message_id,
                "payload": f"ada,red,{message_id},0",
                **timestamps,
            }
            (tmp_path / f"topic/{message_id}.json").write_text(json.dumps(message))
        common_args = [
            "--table-prefix",
            table,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
            "--topic-format",
            "json",
        ]
        return lambda job, stop_flag: main(
            [job, f"{tmp_path}/topic", stop_flag, *common_args]
        )

    return publish


def test_end_of_input_flushes_final_panes_exactly_once(spark, on_topic, table):
    run_job = on_topic(timestamp_at(1))
    run_job("leaderboard", "--drain")
    assert read_table(spark, f"{table}_team").isEmpty()
    for _ in range(2):
        run_job("leaderboard", "--end-of-input")
    panes = read_table(spark, f"{table}_team").select(
        "fired_at", "timing", "total_score"
    )
    assert_rows_equal(
        panes, [(timestamp_at(6), "EARLY", 3), (timestamp_at(60), "ON_TIME", 3)]
    )
    assert_rows_equal(
        read_table(spark, f"{table}_user").select("fired_at", "total_score"),
        [(timestamp_at(11), 3)],
    )


def test_end_of_input_flushes_final_windows(spark, on_topic, table):
    on_topic(timestamp_at(1))("game-stats", "--end-of-input")
    assert_rows_equal(
        read_table(spark, f"{table}_team").select("team", "total_score"), [("red", 3)]
    )
    assert_rows_equal(
        read_table(spark, f"{table}_sessions").select(
            "window_start_utc", "mean_duration"
        ),
        [(timestamp_at(0), 5.0)],
    )


def test_heartbeat_triggers_output_on_idle_topic(spark, on_topic, table, tmp_path):
    run_job = on_topic(datetime.now(UTC) - 2 * HOUR)
    main(["heartbeat", f"{tmp_path}/topic", "--topic-format", "json"])
    run_job("leaderboard", "--drain")
    assert_rows_equal(
        read_table(spark, f"{table}_team")
        .where("timing = 'ON_TIME'")
        .select("total_score"),
        [(3,)],
    )
    assert_rows_equal(read_table(spark, f"{table}_user").select("total_score"), [(3,)])


def test_streaming_job_drains_json_file_topic(spark, tmp_path, table):
    (tmp_path / "topic").mkdir()
    message = {
        "message_id": 1,
        "published_at": timestamp_at().isoformat(),
        "timestamp_ms": 0,
        "payload": "ada,red,12,0",
    }
    (tmp_path / "topic/1.json").write_text(json.dumps(message))
    options = [
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--drain",
        "--topic-format",
        "json",
    ]
    main(
        [
            "threshold-alerts",
            f"{tmp_path}/topic",
            "--table-prefix",
            table,
            "--threshold",
            "10",
            *options,
        ]
    )
    assert_rows_equal(
        read_table(spark, f"{table}_team_leader").select("team", "total_score"),
        [("red", 12)],
    )


def test_named_query_writes_parquet(spark, small_dir, tmp_path):
    main(["query", "job_counters", small_dir, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


@pytest.mark.parametrize(
    "argv",
    [
        ["word-count", "in"],
        ["load-csv", "in", "table", "x"],
        ["leaderboard", "topic"],
        ["query", "x", "y"],
    ],
)
def test_rejects_invalid_arguments(spark, argv):
    with pytest.raises(SystemExit):
        main(argv)
