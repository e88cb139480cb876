"""Tests that table merges are atomic, idempotent and order-independent."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pacetally.jobs.merges import (
    DailyTeamScoresTable,
    LatestCodedValuesTable,
    MemberDaysTable,
    UserTotalsTable,
)
from pacetally.sources import snapshots
from pacetally.sources.dataset import CODED_VALUE_LINES, FITNESS_FILES
from pacetally.sources.filesystem import StoragePath
from pacetally.sources.scratch import get_checkpoint_root
from pacetally.sources.snapshots import KeyedTable, SnapshotTable
from pacetally.sources.warehouse import (
    append_batch,
    ensure_table,
    overwrite_table,
    read_table,
)
from tests.support import assert_rows_equal, timestamp_at, create_df, make_game_events

KEY_VALUE_SCHEMA = "key int, value string"


def test_table_keeps_original_partitioning(spark, tmp_path):
    for num_partitions, value in ((2, "first"), (5, "second")):
        table = SnapshotTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, f"key % {num_partitions}"
        )
        changes_df = create_df(
            spark,
            [(key, value) for key in range(num_partitions - 2, 5)],
            KEY_VALUE_SCHEMA,
        )
        table.merge(
            changes_df, lambda df: df.groupBy("key").agg(F.max("value").alias("value"))
        )
    assert_rows_equal(
        table.read(),
        [(0, "first"), (1, "first"), (2, "first"), (3, "second"), (4, "second")],
    )


def count_written_rows(table_dir):
    return sum(
        pq.read_metadata(file).num_rows
        for file in table_dir.glob("data/*/rows/*.parquet")
    )


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(spark.range(200_000).selectExpr("id AS key", "'old' AS value"))
    table.upsert(
        spark.range(0, 200_000, 5000).selectExpr("id AS key", "'new' AS value")
    )
    assert count_written_rows(tmp_path) == 200_040
    assert_rows_equal(
        table.read().groupBy("value").count(), [("old", 199_960), ("new", 40)]
    )


def test_merge_writes_only_changed_totals(spark, tmp_path):
    totals_table = UserTotalsTable(spark, str(tmp_path))
    for file_name, num_users in (("all", 5000), ("few", 40)):
        totals_table.merge_files(
            spark.range(num_users).selectExpr(
                f"'{file_name}' AS file_name", "id || ',red,5,0' AS line"
            )
        )
    assert count_written_rows(tmp_path) == 5040
    assert_rows_equal(
        totals_table.read().groupBy("total_score").count(), [(5, 4960), (10, 40)]
    )


def test_compaction_keeps_latest_rows_and_skips_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_LAYERS", 4)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(spark.range(50_000).selectExpr("id AS key", "'old' AS value"))
    for step in range(7):
        table.upsert(create_df(spark, [(step % 3, f"step {step}")], KEY_VALUE_SCHEMA))
    assert_rows_equal(
        table.read().where("key < 4"),
        [(0, "step 6"), (1, "step 4"), (2, "step 5"), (3, "old")],
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) < 4
    assert count_written_rows(tmp_path) < 50_020


def test_failed_overwrite_preserves_rows_even_if_catalog_entry_is_lost(spark, table):
    for value in ("replaced", "old"):
        overwrite_table(create_df(spark, [(1, value)], KEY_VALUE_SCHEMA), table)
    failing_df = spark.range(9).selectExpr(
        "int(id) AS key", "if(id = 8, raise_error('bad row'), 'new') AS value"
    )
    with pytest.raises(Exception, match="bad row"):
        overwrite_table(failing_df, table)
    assert_rows_equal(read_table(spark, table), [(1, "old")])
    spark.sql(f"DROP TABLE {table}")
    ensure_table(spark, table, failing_df.schema)
    assert_rows_equal(read_table(spark, table), [(1, "old")])


def test_overwrite_rejects_partitioned_table(spark, table):
    df = create_df(spark, [(1, "one")], KEY_VALUE_SCHEMA)
    ensure_table(spark, table, df.schema, ["value"])
    with pytest.raises(ValueError, match="plain Parquet"):
        overwrite_table(df, table)


def test_concurrent_write_conflict_fails_slower_writer_without_data_loss(
    spark, tmp_path
):
    slow_writer, fast_writer = (
        SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA) for _ in range(2)
    )

    def inject_concurrent_write(df):
        fast_writer.replace(create_df(spark, [(2, "fast")], KEY_VALUE_SCHEMA))
        return df

    with pytest.raises(FileExistsError):
        slow_writer.merge(
            create_df(spark, [(1, "slow")], KEY_VALUE_SCHEMA), inject_concurrent_write
        )
    assert_rows_equal(slow_writer.read(), [(2, "fast")])


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        create_df(spark, [(1, "earlier run")], KEY_VALUE_SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, retained=2)
    for key in (2, 3, 4):
        table.replace(create_df(spark, [(key, "this run")], KEY_VALUE_SCHEMA))
    assert sorted(
        version_dir.name[:2] for version_dir in (tmp_path / "data").iterdir()
    ) == ["v1", "v3", "v4"]
    assert_rows_equal(
        SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read(), [(4, "this run")]
    )


def test_retried_batch_overwrites_previous_attempt_even_if_catalog_entry_is_lost(
    spark, table
):
    def append(batch_key, *rows):
        append_batch(
            create_df(spark, rows, f"{KEY_VALUE_SCHEMA}, report_date date"),
            table,
            batch_key,
        )

    append("stream-0", (1, "first", date(2025, 1, 1)))
    append("stream-1", (2, "failed attempt", date(2025, 1, 1)))
    spark.sql(f"DROP TABLE {table}")
    append("stream-1", (2, "retry", date(2025, 1, 2)))
    append("stream-2")
    assert_rows_equal(read_table(spark, table), [(1, "first"), (2, "retry")])
    expected_partitions = [
        (f"batch_key=stream-{batch_id}/report_date=2025-01-0{batch_id + 1}",)
        for batch_id in (0, 1)
    ]
    assert_rows_equal(spark.sql(f"SHOW PARTITIONS {table}"), expected_partitions)


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_interrupted_merge_is_atomic_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*args):
        raise OSError("stopped just before the commit")

    logs_df = create_df(
        spark,
        [("one", "ada,red,5,0"), ("two", "bo,red,7,0")],
        "file_name string, line string",
    )
    totals_table = UserTotalsTable(spark, str(tmp_path))
    totals_table.seed(
        create_df(
            spark,
            make_game_events(
                [("ada", "red", 1, timestamp_at()), ("cy", "red", 2, timestamp_at())]
            ),
        )
    )
    totals_table.merge_files(logs_df.where("file_name = 'one'"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoragePath, "move_to", fail_commit)
        totals_table.merge_files(logs_df)
    committed_rows = [("ada", 2, 6, "updated"), ("cy", 1, 2, "kept")]
    assert_rows_equal(totals_table.read(), committed_rows)
    for _ in range(2):
        UserTotalsTable(spark, str(tmp_path)).merge_files(logs_df)
    assert_rows_equal(totals_table.read(), [*committed_rows, ("bo", 1, 7, "inserted")])


def test_stale_or_duplicate_upload_does_not_change_records(spark, tmp_path):
    older_upload = (2, "a.csv", timestamp_at(0), "1,Old,,,,,150,,,,2025-01-01\nbad")
    newer_upload = (
        1,
        "b.csv",
        timestamp_at(1),
        "1,First,,,,,140,,,,2025-01-01\n1,Last,,,,,,,,,2025-01-01",
    )
    member_days_table = MemberDaysTable(spark, str(tmp_path))
    for uploads in ([newer_upload], [older_upload], [older_upload, newer_upload]):
        member_days_table.merge_uploads(create_df(spark, uploads, FITNESS_FILES.schema))
        assert_rows_equal(
            member_days_table.read().select("first_name", "weight", "outcome"),
            [("Last", None, "inserted")],
        )
    assert_rows_equal(
        member_days_table.rejects.read().select("file_id", "line_no", "line"),
        [(2, 2, "bad")],
    )


def test_coded_file_merge_is_order_independent_and_idempotent(spark, tmp_path):
    older_line = (1, "one", "01,a,old,2025-01-02")
    newer_line = (2, "two", "01,a,,2025-01-02")
    values_table = LatestCodedValuesTable(spark, str(tmp_path))
    for lines in ([newer_line], [older_line, newer_line], [older_line]):
        values_table.merge_files(create_df(spark, lines, CODED_VALUE_LINES.schema))
    assert_rows_equal(values_table.read(), [("01", "a", "", date(2025, 1, 2), 2)])


def test_delivery_rewrites_only_affected_date_partitions_and_is_idempotent(
    spark, tmp_path
):
    scores_table = DailyTeamScoresTable(spark, str(tmp_path))
    scores_table.apply_deliveries(
        create_df(
            spark,
            make_game_events(
                [
                    ("ada", "red", 1, timestamp_at(days=0)),
                    ("ada", "red", 2, timestamp_at(days=1)),
                ]
            ),
        )
    )
    initial_files = set(scores_table.read().inputFiles())
    for _ in range(2):
        scores_table.apply_deliveries(
            create_df(
                spark,
                make_game_events(
                    [("ada", "red", 10, timestamp_at(days=1), timestamp_at(days=2))], 3
                ),
            )
        )
    assert_rows_equal(
        scores_table.read(),
        [(date(2025, 11, 1), "red", 1, 1, 0), (date(2025, 11, 2), "red", 2, 12, 1)],
    )
    (unchanged_file,) = initial_files & set(scores_table.read().inputFiles())
    assert f"partition={(date(2025, 11, 1) - date(1970, 1, 1)).days}/" in unchanged_file
