"""Tables maintained by incrementally merging new input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pacetally.functions.times import utc_date
from pacetally.jobs.merges import (
    CODED_READINGS,
    DailyTeamScoresTable,
    LatestCodedValuesTable,
    MemberDaysTable,
    UserTotalsTable,
)
from pacetally.operators.csv_rows import FITNESS
from pacetally.plans import sql
from pacetally.sources.dataset import (
    CODED_VALUE_LINES,
    FITNESS_DAYS,
    FITNESS_FILES,
    GAME_LOG_LINES,
    read_complete_events,
)
from pacetally.sources.scratch import scratch_path


def _merge_backlog_then_latest(
    rows: DataFrame, source: Column, merge_fn: Callable[[DataFrame], None]
) -> None:
    """Merge in two batches to simulate a backfill followed by an incremental load of the latest file or delivery."""
    latest_source = lit(rows.agg(F.max(source)).first()[0])
    merge_fn(rows.where(source < latest_source))
    merge_fn(rows.where(source == latest_source))


def upsert_fitness_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into the stored daily records, keeping the latest row per member and day."""
    table = MemberDaysTable(spark, scratch_path(spark, "member_days"))
    table.seed(FITNESS_DAYS.read(spark, data_dir))
    table.merge_uploads(FITNESS_FILES.read_spread(spark, data_dir))
    return table.read()


UPSERT_FITNESS_DAYS_SQL = f"""
SELECT {", ".join(FITNESS.columns)},
       CASE WHEN file_id IS NULL THEN 'kept' WHEN count(record_id) OVER one_day = 0 THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM (
    FROM {sql.MEMBER_DAYS}
    UNION ALL BY NAME FROM {sql.checked(sql.UPLOAD_LINES, FITNESS)} WHERE field_no IS NULL)
WHERE member_id IS NOT NULL AND record_date IS NOT NULL
WINDOW one_day AS (PARTITION BY member_id, record_date)
QUALIFY row_number() OVER (one_day ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
"""


def latest_coded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files of coded readings into a table with the latest value per ID and code."""
    table = LatestCodedValuesTable(spark, scratch_path(spark, "coded_values"))
    _merge_backlog_then_latest(
        CODED_VALUE_LINES.read(spark, data_dir), col("file_name"), table.merge_files
    )
    return table.read()


LATEST_CODED_VALUES_SQL = f"""
SELECT id, code, code_value, value_date, count(*) OVER (PARTITION BY id, code) AS readings
FROM {sql.checked(sql.strip_file_boms("coded_value_lines", "line_id", "file_name"), CODED_READINGS)}
WHERE len(f) = 4 AND id <> '' AND code <> '' AND value_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, code ORDER BY value_date DESC, line_id DESC) = 1
"""


def merge_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed all-time user totals from the stored events, then merge each log file exactly once."""
    table = UserTotalsTable(spark, scratch_path(spark, "user_totals"))
    table.seed(read_complete_events(spark, data_dir))
    _merge_backlog_then_latest(
        GAME_LOG_LINES.read(spark, data_dir), col("file_name"), table.merge_files
    )
    return table.read()


MERGE_USER_TOTALS_SQL = f"""
SELECT user_name, count(*) AS events, sum(score)::BIGINT AS total_score,
       CASE WHEN bool_and(logged) THEN 'inserted' WHEN bool_or(logged) THEN 'updated' ELSE 'kept' END AS outcome
FROM (
    SELECT user_name, score, false AS logged FROM {sql.PLAYS}
    UNION ALL SELECT user_name, score, true FROM {sql.LOGGED_EVENTS})
GROUP BY user_name
"""


def restate_daily_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily event batches to daily team totals, restating only the dates affected by late events."""
    table = DailyTeamScoresTable(spark, scratch_path(spark, "daily_team_scores"))
    _merge_backlog_then_latest(
        read_complete_events(spark, data_dir),
        utc_date("received_at"),
        table.apply_deliveries,
    )
    return table.read()


RESTATE_DAILY_TEAM_SCORES_SQL = f"""
SELECT event_date, team, coalesce(sum(score) FILTER (delivered <= event_date), 0)::BIGINT AS cutoff_score,
       sum(score)::BIGINT AS total_score, count(DISTINCT delivered) FILTER (delivered > event_date) AS restatements
FROM (SELECT *, event_time::DATE AS event_date, received_at::DATE AS delivered FROM {sql.PLAYS})
GROUP BY event_date, team
"""
