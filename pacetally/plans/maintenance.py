"""Data maintenance: compaction, erasure and export. Each query works on copies of the dataset's tables."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    input_file_name,
    lit,
    md5,
    unix_micros,
)

from pacetally.functions.numbers import floor_divide
from pacetally.functions.times import HOUR, to_micros, utc_date
from pacetally.jobs.compaction import compact_table
from pacetally.jobs.erasure import erase_users
from pacetally.jobs.study import write_study_extract
from pacetally.operators.scores import total_scores
from pacetally.operators.skew import MAX_SLICES, with_quantile_buckets
from pacetally.plans import sql
from pacetally.sources.dataset import (
    FITNESS_DAYS,
    GAME_EVENTS,
    GAME_LOG_LINES,
    PLAYER_LABELS,
    SPLIT_BYTES,
)
from pacetally.sources.revisions import DatePartitionedTable, LogFolder
from pacetally.sources.scratch import scratch_path, scratch_table
from pacetally.sources.warehouse import overwrite_table, read_table

log = logging.getLogger(__name__)

STUDY_SECRET_SETTING = "spark.pacetally.study.secret"
PREVIEW_SECRET = "preview only"


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by arrival hour, compact them by event date and return per-date statistics."""
    path = scratch_path(spark, "events")
    arrival_hour = floor_divide(unix_micros("received_at"), to_micros(HOUR)).cast("int")
    deliveries = GAME_EVENTS.read(spark, data_dir).withColumn("delivery", arrival_hour)
    deliveries.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(path)
    compact_table(spark, path, "event_time")

    events = DatePartitionedTable(
        spark, path, "event_time", f"{GAME_EVENTS.schema}, delivery int"
    ).read()
    events_by_date = events.withColumn("file", input_file_name()).groupBy(
        utc_date("event_time").alias("event_date")
    )
    return events_by_date.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
        count_distinct("delivery").alias("deliveries"),
        coalesce(F.sum("score"), lit(0)).alias("total_score"),
        count_distinct("file").alias("files"),
    )


EVENTS_PER_DATE_SQL = f"""
SELECT {sql.to_utc("event_time")}::DATE AS event_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT date_trunc('hour', {sql.to_utc("received_at")})) AS deliveries,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM game_events GROUP BY event_date
"""


def erase_banned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete confirmed bots from the events, logs and team totals, and return deleted and retained row counts."""
    events_table = scratch_table(spark, "events")
    logs_path = scratch_path(spark, "logs")
    totals_table = f"{events_table}_totals"
    overwrite_table(GAME_EVENTS.read(spark, data_dir), events_table)
    overwrite_table(total_scores(read_table(spark, events_table), "team"), totals_table)
    file_names = _restore_logs(spark, data_dir, LogFolder(spark, logs_path))

    counts = erase_users(
        spark,
        PLAYER_LABELS.read(spark, data_dir).where("is_robot"),
        events_table,
        logs_path,
        totals_table,
    )
    team_counts = counts.where("store = 'events'").join(
        read_table(spark, totals_table), col("name").eqNullSafe(col("team"))
    )
    file_counts = counts.where("store = 'logs'").join(
        file_names, col("name") == col("log")
    )
    file_counts = file_counts.withColumn("name", col("file_name")).select(
        *counts.columns
    )
    return team_counts.drop("team").unionByName(file_counts, allowMissingColumns=True)


def _restore_logs(spark: SparkSession, data_dir: str, folder: LogFolder) -> DataFrame:
    """Write the archived logs to ``folder`` and return the ``(log, file_name)`` mapping.

    Archived names are hashed because they may not be valid file names.
    """
    lines = GAME_LOG_LINES.read(spark, data_dir).withColumn("log", md5("file_name"))
    file_names = lines.select("log", "file_name").distinct()
    num_buckets = min(
        math.ceil(GAME_LOG_LINES.size(spark, data_dir) / SPLIT_BYTES), MAX_SLICES
    )
    lines = with_quantile_buckets(
        lines, "piece", col("line_id"), num_buckets
    ).withColumnRenamed("line_id", "position")
    folder.replace(lines, file_names.agg(collect_list("log")).first()[0])
    return file_names


ERASE_BANNED_USERS_SQL = r"""
WITH banned AS (SELECT DISTINCT user_name AS banned_name FROM player_labels WHERE is_robot),
stored AS (
    SELECT 'events' AS store, team AS name, user_name, score FROM game_events
    UNION ALL
    SELECT 'logs', file_name, regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), NULL
    FROM game_log_lines)
SELECT store, name, count(banned_name) AS removed_rows, count(*) - count(banned_name) AS kept_rows,
       CASE WHEN store = 'events' THEN coalesce(sum(score) FILTER (banned_name IS NULL), 0) END::BIGINT AS total_score
FROM stored LEFT JOIN banned ON user_name = banned_name GROUP BY store, name
"""


def fitness_study_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pseudonymized daily readings, dropping names and dates and suppressing small groups' quasi-identifiers.

    The secret is read from ``spark.pacetally.study.secret``. If unset, the result is a preview and must not be shared.
    """
    secret = spark.conf.get(STUDY_SECRET_SETTING, None)
    output_path = scratch_path(spark, "study")
    if secret is None:
        log.warning(
            "%s is not set, so these pseudonyms can be traced; don't share them",
            STUDY_SECRET_SETTING,
        )
    write_study_extract(
        spark,
        FITNESS_DAYS.read(spark, data_dir),
        output_path,
        PREVIEW_SECRET if secret is None else secret,
    )
    return spark.read.parquet(output_path)


IDENTIFIED_STUDY_ROWS_SQL = f"""
WITH days AS {sql.MEMBER_DAYS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY gender, birth_decade) >= 5 AS is_shown
    FROM (
        SELECT member_id, gender, (floor(year(birth_date) / 10) * 10)::INTEGER AS birth_decade,
               min(record_date) OVER (PARTITION BY member_id) AS first_day
        FROM days QUALIFY record_date = max(record_date) OVER (PARTITION BY member_id)))
SELECT member_id, if(is_shown, members.gender, NULL) AS gender, if(is_shown, birth_decade, NULL) AS birth_decade,
       record_date - first_day AS day_no, weight, hours_sleep, calories_consumed, exercise_calories_burned
FROM days JOIN members USING (member_id)
"""
