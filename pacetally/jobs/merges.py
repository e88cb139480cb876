"""Tables maintained by incrementally merging in new input.

Every merge is atomic and idempotent: replayed input is ignored, and the result doesn't depend on how the input is
ordered or batched.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, substring_index, when

from pacetally.functions.times import utc_date
from pacetally.operators.csv_rows import (
    CODED_VALUES,
    FITNESS,
    CsvLayout,
    get_accepted_rows,
    validate_lines,
    get_complete_rows,
    get_rejected_rows,
)
from pacetally.operators.game_log import parse_events
from pacetally.operators.members import (
    MEMBER_DAY_KEY,
    PROFILE_COLUMNS,
    READING_COLUMNS,
    filter_dated_records,
    get_latest_daily_records,
)
from pacetally.operators.scores import event_score_aggregates, total_scores
from pacetally.sources.archive import explode_body_lines, without_file_marks
from pacetally.sources.blocks import list_files
from pacetally.sources.dataset import GAME_EVENTS, all_columns_not_null
from pacetally.sources.snapshots import KeyedTable, SnapshotTable
from pacetally.sources.text_files import read_lines

# A coded reading is a coded-values line whose last field is a valid date.
CODED_READINGS = CsvLayout(
    CODED_VALUES.header, "id string, code string, code_value string, value_date date"
)


def _merge_outcome(is_seeded: Column, is_merged: Column) -> Column:
    return (
        when(~is_merged, "kept")
        .when(~is_seeded, "inserted")
        .otherwise("updated")
        .alias("outcome")
    )


class MemberDaysTable:
    """Table of the latest record per member and day, stored under ``path`` along with rejected upload lines.

    Each row tracks its source upload and line number, so an older upload can't overwrite a newer one. The table is
    partitioned by month, and a merge rewrites only the affected partitions.
    """

    _PRECEDENCE = ("uploaded_at", "file_id", "line_no")

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{FITNESS.schema}, uploaded_at timestamp, file_id bigint, line_no bigint, seeded boolean"
        self._days = SnapshotTable(
            spark,
            f"{path}/days",
            schema,
            "year(record_date) * 100 + month(record_date)",
        )
        self.rejects = KeyedTable(
            spark,
            f"{path}/rejects",
            "uploaded_at timestamp, file_id bigint, line_no bigint, reason string, field_no int, line string",
            ["file_id", "line_no"],
        )

    def seed(self, records_df: DataFrame) -> None:
        """Seed the table with daily records from earlier loads. Uploads always take precedence over them."""
        daily_df = get_latest_daily_records(records_df).select(
            *FITNESS.columns, lit(True).alias("seeded")
        )
        self._days.merge(
            daily_df.withColumns(dict.fromkeys(self._PRECEDENCE, lit(None))),
            self._latest,
        )

    def merge_uploads(self, uploads_df: DataFrame) -> None:
        """Upsert from ``(file_id, uploaded_at, body)``. A line replaces its entire member-day row, including nulls."""
        validated_df = validate_lines(
            explode_body_lines(uploads_df.select("file_id", "uploaded_at", "body")),
            FITNESS,
        )
        self.rejects.upsert(
            get_rejected_rows(validated_df, *self._PRECEDENCE).distinct()
        )
        self._days.merge(
            filter_dated_records(get_accepted_rows(validated_df)).withColumn(
                "seeded", lit(False)
            ),
            self._latest,
        )

    def read(self) -> DataFrame:
        """Return the current records, each with its merge ``outcome``: ``kept``, ``inserted`` or ``updated``."""
        return self._days.read().select(
            *FITNESS.columns, _merge_outcome(col("seeded"), col("file_id").isNotNull())
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_record = F.max(
            struct(*self._PRECEDENCE, *PROFILE_COLUMNS, *READING_COLUMNS)
        )
        latest_df = df.groupBy(*MEMBER_DAY_KEY).agg(
            latest_record.alias("winner"), F.max("seeded").alias("seeded")
        )
        return latest_df.select(*MEMBER_DAY_KEY, "winner.*", "seeded")


class LatestCodedValuesTable:
    """Table of the latest value per ID and code, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{CODED_READINGS.schema}, line_id bigint, readings bigint"
        self._table = KeyedTable(spark, path, schema, ["id", "code"])

    def merge_files(self, lines: DataFrame) -> None:
        """Merge complete files given as ``(line_id, file_name, line)``.

        Keeps the value with the latest date, breaking ties by the highest ``line_id``.
        """
        parsed_df = get_complete_rows(without_file_marks(lines), CODED_READINGS)
        readings_df = parsed_df.where(
            (col("id") != "") & (col("code") != "")
        ).withColumn("readings", lit(1))
        self._table.merge_once(
            self._latest(
                readings_df.withColumnRenamed("file_name", "source"), "source"
            ),
            self._latest,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("line_id")

    @staticmethod
    def _latest(df: DataFrame, *extra_keys: str) -> DataFrame:
        latest_record = F.max(struct("value_date", "line_id", "code_value"))
        latest_df = df.groupBy(*extra_keys, "id", "code").agg(
            latest_record.alias("winner"), F.sum("readings").alias("readings")
        )
        return latest_df.select(*extra_keys, "id", "code", "winner.*", "readings")


class UserTotalsTable:
    """Table of all-time event counts and scores per user, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_name string, events bigint, total_score bigint, logged_events bigint"
        )
        self._table = KeyedTable(spark, path, schema, ["user_name"])

    def seed(self, events_df: DataFrame) -> None:
        """Seed the initial totals from stored events. Subsequent calls are no-ops."""
        totals_df = events_df.groupBy("user_name").agg(*event_score_aggregates())
        self._table.merge_once(
            totals_df.withColumns({"logged_events": lit(0), "source": lit("seed")}),
            self._add,
        )

    def merge_files(self, lines: DataFrame) -> None:
        """Merge complete game log files given as ``(file_name, line)``. The file name is the idempotency key."""
        source = concat(lit("file:"), "file_name").alias("source")
        totals_df = (
            parse_events(lines, "file_name")
            .groupBy(source, "user_name")
            .agg(*event_score_aggregates())
        )
        self._table.merge_once(
            totals_df.withColumn("logged_events", col("events")), self._add
        )

    def read(self) -> DataFrame:
        """Return the user totals, each with its merge ``outcome``: ``kept``, ``inserted`` or ``updated``."""
        logged_events = col("logged_events")
        outcome = _merge_outcome(col("events") > logged_events, logged_events > 0)
        return self._table.read().select("user_name", "events", "total_score", outcome)

    @staticmethod
    def _add(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("events", "total_score", "logged_events")
        )
        return df.groupBy("user_name").agg(*sum_exprs)


class DailyTeamScoresTable:
    """Table of daily team totals at ``path``, partitioned by UTC date. A delivery rewrites only affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "event_date date, team string, cutoff_score bigint, total_score bigint, restatements bigint"
        self._table = SnapshotTable(spark, path, schema, "unix_date(event_date)")

    def apply_deliveries(self, events_df: DataFrame) -> None:
        """Merge complete deliveries. A delivery is the batch of all events received on one UTC date."""
        totals_df = total_scores(
            events_df,
            utc_date("received_at").alias("delivered"),
            utc_date("event_time").alias("event_date"),
            "team",
        )
        is_late = col("delivered") > col("event_date")
        changes_df = totals_df.select(
            col("delivered").cast("string").alias("source"),
            "event_date",
            "team",
            when(is_late, 0).otherwise(col("total_score")).alias("cutoff_score"),
            "total_score",
            is_late.cast("bigint").alias("restatements"),
        )
        self._table.merge_once(changes_df, self._add)

    def read(self) -> DataFrame:
        """Return the score as of end of day, the total score and the number of late deliveries, per day and team."""
        return self._table.read()

    @staticmethod
    def _add(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("cutoff_score", "total_score", "restatements")
        )
        return df.groupBy("event_date", "team").agg(*sum_exprs)


def merge_fitness_uploads(spark: SparkSession, uploads: str, path: str) -> None:
    """Merge a Parquet table of uploaded fitness files into the member-days table."""
    MemberDaysTable(spark, path).merge_uploads(spark.read.parquet(uploads))


def merge_coded_values(spark: SparkSession, lines: str, path: str) -> None:
    """Merge a Parquet table of lines from coded-value files into the latest coded values table."""
    LatestCodedValuesTable(spark, path).merge_files(spark.read.parquet(lines))


def merge_game_logs(spark: SparkSession, pattern: str, path: str) -> None:
    """Merge unprocessed game log files into the user totals table.

    Files are identified by base name, so a moved or copied file isn't counted again. If two matching files share a
    name, the job fails without merging anything, since one of them would be lost or double-counted.
    """
    file_name = substring_index("source_file", "/", -1).alias("file_name")
    if (
        duplicate := list_files(spark, pattern)
        .groupBy(file_name)
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(f"several of the files are named {duplicate.file_name}")
    lines_df = read_lines(spark, pattern).select(file_name, "line")
    UserTotalsTable(spark, path).merge_files(lines_df)


def restate_team_scores(spark: SparkSession, deliveries: str, path: str) -> None:
    """Merge a Parquet table of complete daily game event deliveries into the daily team totals table."""
    events_df = spark.read.schema(GAME_EVENTS.schema).parquet(deliveries)
    DailyTeamScoresTable(spark, path).apply_deliveries(
        events_df.where(all_columns_not_null(events_df))
    )
