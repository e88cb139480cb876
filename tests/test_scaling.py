"""Scalability tests: skewed keys are split across tasks, and scans read only the data they need."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from pacetally.functions.times import MINUTE
from pacetally.models import robots
from pacetally.operators import activity, panes, skew
from pacetally.operators.skew import (
    EXPANSION_STEP,
    SALTS,
    with_range_slices,
    replicate_rows,
    with_salt,
)
from pacetally.plans import engagement, estimates, members, scores, words
from pacetally.session import configured
from pacetally.sources.scratch import cut_lineage
from tests.support import assert_rows_equal, collect_sorted_rows


def get_physical_plan(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df, *keys):
    max_count, total_count = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_count / total_count


@pytest.mark.parametrize("seconds", ["id", "id * id", "if(id % 3 = 0, 500, id)", "7"])
def test_range_slices_are_balanced_and_ordered_despite_timestamp_skew(spark, seconds):
    df = spark.range(20_000).withColumn("time", timestamp_seconds(expr(seconds)))
    sliced_df = with_range_slices(df, "time", "id")
    slice_ids = sliced_df.orderBy("time", "id").toArrow()["slice"].to_pylist()
    assert slice_ids == sorted(slice_ids)
    assert largest_partition_share(sliced_df, "slice") < 0.1


@pytest.fixture
def burst(spark):
    """Return skewed events: a third belong to one user on one team and are microseconds apart."""
    return spark.range(90_000).selectExpr(
        "id AS event_id",
        "if(id % 3 = 0, 'robot', 'user' || id % 50) AS user_name",
        "if(id % 3 = 0, 'hot', 'team' || id % 70) AS team",
        "1 AS score",
        "timestamp_micros(if(id % 3 = 0, id * 7, id * 30011)) AS event_time",
        "timestamp_micros(id * 10007) AS received_at",
    )


def test_hot_team_handling_limits_events_per_task_without_changing_panes(
    spark, burst, monkeypatch
):
    config = panes.TriggerConfig()
    captured_dfs = []
    leading_events = panes.leading_events

    def spy_leading_events(*args):
        captured_dfs.append(leading_events(*args))
        return captured_dfs[-1]

    expected = collect_sorted_rows(
        panes.aggregate_team_panes(
            panes.get_unexpired_team_events(burst, config), config
        )
    )
    monkeypatch.setattr(panes, "BUSY_EVENTS", 10_000)
    monkeypatch.setattr(panes, "leading_events", spy_leading_events)
    assert_rows_equal(
        panes.aggregate_team_panes(
            panes.get_unexpired_team_events(burst, config), config
        ),
        expected,
    )
    (leading_df,) = captured_dfs
    assert leading_df.count() < 3100
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(leading_df))


def test_event_burst_is_distributed_across_slices_without_changing_results(
    burst, monkeypatch
):
    for df in (
        activity.compute_rate_changes(burst, MINUTE),
        robots.get_play_timestamps(burst),
    ):
        assert largest_partition_share(df.where("user_name = 'robot'"), "slice") < 0.2
    rates = collect_sorted_rows(activity.compute_peak_rates(burst))
    features = collect_sorted_rows(robots.build_play_features(burst))
    monkeypatch.setattr(skew, "MAX_SLICES", 1)
    assert_rows_equal(activity.compute_peak_rates(burst), rates)
    assert_rows_equal(robots.build_play_features(burst), features)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_delay_quantiles,
        estimates.approx_frequent_words,
        estimates.approx_vocabulary_size,
    ],
)
def test_sketches_preserve_scan_parallelism(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Coalesce" not in plan
    assert re.search(r"hashpartitioning\(.*task_group", plan)


def test_range_slicing_collapses_large_duplicate_group_into_one_row(spark):
    df = (
        spark.range(9000)
        .selectExpr("if(id % 3 = 0, 0, id) AS id")
        .withColumn("time", timestamp_seconds("id"))
    )
    assert [
        row.copies
        for row in with_range_slices(df, "time", "id").where("id = 0").collect()
    ] == [3000]


def test_salting_distributes_single_group_across_buckets(spark):
    assert (
        largest_partition_share(with_salt(spark.range(20_000), "id"), "salt")
        < 2 / SALTS
    )


def test_replicated_rows_are_numbered_across_expansion_steps(spark):
    num_copies = 2 * EXPANSION_STEP + 1
    replicated_df = replicate_rows(spark.range(1), lit(num_copies), "copy")
    assert tuple(
        replicated_df.agg(count_distinct("copy"), count("*"), F.max("copy")).first()
    ) == (num_copies, num_copies, num_copies)


@pytest.mark.parametrize(
    "query",
    [
        scores.top_players_per_team,
        scores.top_teams_per_hour,
        words.top_words_per_file,
        words.trending_words,
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.spammy_users,
        scores.team_scores_without_spam,
        scores.repeat_spammers,
        scores.top_players_per_team,
        scores.global_user_ranks,
        engagement.peak_concurrent_sessions,
        words.top_words_per_file,
    ],
)
def test_reused_result_scans_source_once(spark, small_dir, query):
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        plan = get_physical_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_cut_lineage_splits_skewed_join_even_when_grouping_by_join_key(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    joined_df = cut_lineage(df).join(
        cut_lineage(df.select("key").distinct()).hint("shuffle_hash"), "key"
    )
    tasks_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(collect_set("task"), F.max("load"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 30,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with configured(spark, skew_join_conf):
        assert (
            len(cut_lineage(tasks_df).where("key = 0").first()[1])
            == spark.sparkContext.defaultParallelism
        )


def test_size_estimates_do_not_compound_over_iterations(spark):
    df = spark.range(1000)
    for _ in range(4):
        df = cut_lineage(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_member_reports_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(members.reporting_gaps(spark, small_dir))
    assert "ReadSchema: struct<member_id:bigint,record_date:date>" in plan
    assert "PushedFilters: [IsNotNull(member_id), IsNotNull(record_date)]" in plan
