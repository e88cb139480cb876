"""Tests for compaction, erasure and the study extract. The names and secrets are synthetic."""

import hmac
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pacetally.cli import main
from pacetally.jobs import compaction, erasure
from pacetally.jobs.study import write_study_extract
from pacetally.plans import maintenance
from pacetally.session import configured
from pacetally.sources.dataset import FITNESS_DAYS
from pacetally.sources.revisions import DatePartitionedTable, LogFolder
from pacetally.sources.warehouse import overwrite_table, read_table
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    create_df,
    run_sql,
    collect_sorted_rows,
)

READING_SCHEMA = "id bigint, score int, taken_at timestamp"


def write_input_file(directory: Path, name: str, rows: list[tuple]) -> list[tuple]:
    directory.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, READING_SCHEMA), directory / f"{name}.parquet"
    )
    return rows


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def test_compaction_partitions_by_date_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    table_dir = tmp_path / "my events"
    rows = write_input_file(
        table_dir,
        "a [1]",
        [(1, 1, timestamp_at())] * 25
        + [(2, None, timestamp_at(days=1)), (None, 3, None)],
    )
    main(["compact-table", str(table_dir), "taken_at", "--rows-per-file", "10"])
    table = DatePartitionedTable(spark, str(table_dir), "taken_at")
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.rglob("*=2025-11-01/*.parquet")
    ]
    assert sum(row_counts) == 25 and max(row_counts) <= 10 and len(row_counts) <= 6
    assert_rows_equal(table.read_date(None), [(None, 3, None)])
    assert table.read_date(date(1999, 1, 1)).isEmpty()
    (second_day_file,) = table.read_date(date(2025, 11, 2)).inputFiles()

    rows += write_input_file(table_dir, "late", [(4, 4, timestamp_at(5))])
    assert_rows_equal(table.read(), rows)
    assert compaction.compact_table(spark, str(table_dir), "taken_at") == {
        "absorbed_files": 1,
        "rewritten_dates": 1,
    }
    assert compaction.compact_table(spark, str(table_dir), "taken_at") == {
        "absorbed_files": 0,
        "rewritten_dates": 0,
    }
    table = DatePartitionedTable(spark, str(table_dir), "taken_at")
    assert_rows_equal(table.read(), rows)
    assert table.read_date(date(2025, 11, 2)).inputFiles() == [second_day_file]
    assert table.superseded_files() == ["a [1].parquet", "late.parquet"]


def test_compaction_is_not_committed_if_rows_differ(spark, tmp_path, monkeypatch):
    table_dir = tmp_path / "events"
    rows = write_input_file(
        table_dir, "a", [(1, 1, timestamp_at()), (2, 2, timestamp_at())]
    )
    assign_to_files = compaction._dealt_to_files
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(
            compaction,
            "_dealt_to_files",
            lambda *args: assign_to_files(*args).replace(2, 3, "score"),
        )
        compaction.compact_table(spark, str(table_dir), "taken_at")
    assert DatePartitionedTable(spark, str(table_dir), "taken_at").new_files() == [
        "a.parquet"
    ]
    compaction.compact_table(spark, str(table_dir), "taken_at")
    assert_rows_equal(
        DatePartitionedTable(spark, str(table_dir), "taken_at").read(), rows
    )


def test_compacted_events_match_source(spark, data_dir):
    result = maintenance.compact_event_table(spark, data_dir)
    assert_matches_sql(
        result.where("files = 1").drop("files"),
        data_dir,
        maintenance.EVENTS_PER_DATE_SQL,
    )


def test_erasure_recovers_from_failure_preserves_order_and_is_idempotent(
    spark, tmp_path, table, monkeypatch
):
    log_dir = tmp_path / "logs"
    totals_table = f"{table}_totals"
    log_dir.mkdir()
    retained_lines = [
        "\ufeffbot,red,1,0",
        "Bot,red,1,0",
        "",
        *(f"ada,red,{7 * i % 101},0" for i in range(100)),
    ]
    (log_dir / "day 1+2%.log").write_text(
        "".join(f" bot\t,broken\n{line}\neve,red,1,0\n" for line in retained_lines)
    )
    (log_dir / "clean.log").write_text("ada,red,1,0\n")
    (log_dir / "robots.log").write_text("bot\n")
    plays = [
        ("bot", "red", 5),
        ("ada", "red", 2),
        (None, "red", 1),
        ("eve", None, 7),
        ("bot", "blue", None),
    ]
    overwrite_table(
        create_df(spark, plays, "user_name string, team string, score int"), table
    )
    overwrite_table(
        create_df(
            spark,
            [("red", 8), (None, 7), ("blue", 0)],
            "team string, total_score bigint",
        ),
        totals_table,
    )
    original_logs = snapshot_files(log_dir)

    def erase(*user_names):
        banned_df = create_df(
            spark, [(name,) for name in user_names], "user_name string"
        )
        with configured(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": 1500,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            return erasure.erase_users(
                spark, banned_df, table, str(log_dir), totals_table
            )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LogFolder, "replace", lambda *args: 1 / 0)
        erase("bot", "bot", None)
    erase("bot")
    erase("eve")

    lines = (
        LogFolder(spark, str(log_dir))
        .read()
        .orderBy("log", "piece", "position")
        .select("log", "line")
        .collect()
    )
    assert lines == [
        ("clean.log", "ada,red,1,0"),
        *(("day 1+2%.log", line) for line in retained_lines),
    ]
    assert LogFolder(spark, str(log_dir)).superseded_files() == [
        "day 1+2%.log",
        "robots.log",
    ]
    assert_rows_equal(read_table(spark, table), [("ada", "red", 2), (None, "red", 1)])
    assert_rows_equal(
        read_table(spark, totals_table), [("red", 3), (None, 0), ("blue", 0)]
    )
    removed_counts = (
        read_table(spark, f"{table}_erasures").groupBy("store").sum("removed_rows")
    )
    assert_rows_equal(
        removed_counts, [("events", 3), ("logs", 2 * len(retained_lines) + 1)]
    )

    def snapshot_state():
        return snapshot_files(tmp_path), [
            read_table(spark, name).inputFiles() for name in (table, totals_table)
        ]

    state_before = snapshot_state()
    assert erase("bot", "eve").where("removed_rows > 0").isEmpty()
    assert snapshot_state() == state_before and snapshot_files(log_dir) == original_logs


def test_erasure_rejects_partitioned_table_without_writing_audit_log(
    spark, tmp_path, table
):
    events = create_df(
        spark, [("bot", 5, "red")], "user_name string, score int, team string"
    )
    events.write.partitionBy("team").saveAsTable(table)
    overwrite_table(
        create_df(spark, [("red", 5)], "team string, total_score bigint"),
        f"{table}_totals",
    )
    with pytest.raises(ValueError, match="without partitions"):
        erasure.erase_users(spark, events, table, str(tmp_path), f"{table}_totals")
    assert not spark.catalog.tableExists(f"{table}_erasures")


def test_erasure_handles_empty_dataset(spark, empty_dir):
    assert maintenance.erase_banned_users(spark, empty_dir).isEmpty()


def test_study_extract_pseudonymizes_every_member_day(spark, data_dir):
    expected = collect_sorted_rows(
        run_sql(data_dir, maintenance.IDENTIFIED_STUDY_ROWS_SQL)
    )
    with configured(spark, {maintenance.STUDY_SECRET_SETTING: "made up"}):
        result = maintenance.fitness_study_extract(spark, data_dir)
    assert_rows_equal(
        result,
        [
            (hmac.digest(b"made up", b"%d" % row[0], "sha256").hex(), *row[1:])
            for row in expected
        ],
    )


def test_small_groups_are_suppressed_and_counted(spark, tmp_path):
    member_days = [
        (1, "F", 1980, 1),
        (2, "M", 1950, 1),
        (2, "F", 1989, 4),
        (3, "F", 1990, 9),
    ]
    rows = [
        (
            record_id,
            member_id,
            "A",
            "B",
            gender,
            date(birth_year, 1, 1),
            60,
            100 + record_id,
            7,
            None,
            0,
            date(2025, 1, day),
            timestamp_at(),
        )
        for record_id, (member_id, gender, birth_year, day) in enumerate(member_days)
    ]
    records = create_df(spark, rows, FITNESS_DAYS.schema)
    assert write_study_extract(spark, records, f"{tmp_path}/out", "made up", 2) == {
        "members": 3,
        "hidden_members": 1,
    }
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select(
            "gender", "birth_decade", "day_no", "weight"
        ),
        [
            ("F", 1980, 0, 100),
            ("F", 1980, 0, 101),
            ("F", 1980, 3, 102),
            (None, None, 0, 103),
        ],
    )
    assert not any(
        b"made up" in content for content in snapshot_files(tmp_path).values()
    )
    with pytest.raises(ValueError, match="secret"):
        write_study_extract(spark, records, f"{tmp_path}/other", "")
