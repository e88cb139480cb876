"""Streaming jobs for fitness uploads and daily member records."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json

from pacetally.operators.csv_rows import (
    FITNESS,
    get_accepted_rows,
    validate_lines,
    validate_messages,
    get_rejected_rows,
)
from pacetally.operators.guidelines import find_short_sleep_nights, sleep_needs_by_age
from pacetally.operators.json_rows import (
    LOADED,
    ALLOW_DUPLICATE_KEYS_CONFIG,
    validate_json,
)
from pacetally.operators.members import READING_COLUMNS, filter_dated_records
from pacetally.session import configured
from pacetally.sources import kafka
from pacetally.sources.dataset import FITNESS_DAYS, read_lookup_lines
from pacetally.sources.messages import to_messages
from pacetally.sources.snapshots import KeyedTable
from pacetally.streaming.feeds import topic_feed
from pacetally.streaming.runner import Sink, StreamRunner, Topic

SLEEP_ALERT_SCHEMA = "record_id bigint, member_id bigint, record_date date, age_group string, hours_short bigint"
MEMBER_STATUS_SCHEMA = (
    "member_id bigint, record_id bigint, record_date date, weight bigint, hours_sleep bigint, "
    "calories_consumed bigint, exercise_calories_burned bigint, records_seen bigint"
)


def publish_uploads(
    runner: StreamRunner,
    pattern: str,
    output_topic: Sink,
    rejects_topic: Sink | None = None,
) -> None:
    """Watch for fitness CSV files and publish each record as JSON.

    Malformed lines go to ``rejects_topic``, which defaults to <output_topic>_rejects if the output is a directory.
    """
    if rejects_topic is None and not isinstance(output_topic, str):
        raise ValueError("with a sink of your own, name one for the rejected lines too")
    validated_df = validate_messages(runner.watch(pattern), FITNESS)
    runner.publish(
        "messages", get_accepted_rows(validated_df).select("message"), output_topic
    )
    rejected_df = get_rejected_rows(validated_df, "source_file").select(
        to_json(struct("*")).alias("message")
    )
    runner.publish(
        "rejects", rejected_df, rejects_topic or f"{output_topic.rstrip('/')}_rejects"
    )


def append_uploads(runner: StreamRunner, pattern: str, table: str) -> None:
    """Append records from new fitness CSV files to a table exactly once. Malformed lines go to <table>_rejects."""
    validated_df = validate_lines(runner.watch(pattern), FITNESS)
    runner.append("records", get_accepted_rows(validated_df), table)
    runner.append(
        "rejects", get_rejected_rows(validated_df, "source_file"), f"{table}_rejects"
    )


def load_messages(
    runner: StreamRunner, topic: Topic, table: str, dead_letters: Sink
) -> None:
    """Append valid JSON fitness messages from a topic of broker records to a typed table, created if missing.

    Invalid messages go to ``dead_letters`` with their key and value unchanged. Their outcome (bad_json or bad_value)
    is added as a column and as the last header. Both outputs include source metadata. Records with a null value are
    heartbeats and are skipped. A sink without atomic batch commits may receive duplicates after a failure.
    """
    records_df = runner.read_topic(topic, kafka.BROKER_RECORDS).where(
        col("value").isNotNull()
    )
    is_loaded = col("outcome") == LOADED
    headers = kafka.append_header("outcome", col("outcome"))
    with configured(runner.spark, ALLOW_DUPLICATE_KEYS_CONFIG):
        validated_df = validate_json(records_df, FITNESS)
        runner.append(
            "records",
            validated_df.where(is_loaded).select(
                *FITNESS.columns, "key", *kafka.source_metadata_columns()
            ),
            table,
        )
        rejected_df = validated_df.where(~is_loaded).select(
            "key", "value", headers, "outcome", *kafka.source_metadata_columns()
        )
        runner.forward("dead_letters", rejected_df, dead_letters)


def member_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest readings, keyed by member."""
    return KeyedTable(spark, path, MEMBER_STATUS_SCHEMA, ["member_id"])


def keep_member_status(runner: StreamRunner, topic: Topic, path: str) -> None:
    """Upsert the readings for each member's latest record date from a topic of daily records.

    A correction for that date overwrites them. Records for earlier dates never do, regardless of arrival order.
    """
    table = member_status_table(runner.spark, path)
    latest_record = F.max(struct("record_date", "record_id", *READING_COLUMNS))
    status_df = (
        filter_dated_records(topic_feed(runner, topic, FITNESS_DAYS).rows)
        .groupBy("member_id")
        .agg(latest_record.alias("latest"), count("*").alias("records_seen"))
        .select("member_id", "latest.*", "records_seen")
    )
    runner.for_each_batch(
        "status", status_df, lambda batch: table.upsert(batch.rows), mode="update"
    )


def alert_on_short_sleep(
    runner: StreamRunner, topic: Topic, lookup: str, output_topic: Sink
) -> None:
    """Publish a JSON alert for each daily record with less sleep than recommended for the member's age.

    ``lookup`` is the path to the Parquet sleep lookup table, with columns ``(line_no, line)``.
    """
    sleep_needs_df = sleep_needs_by_age(read_lookup_lines(runner.spark, lookup))
    short_sleep_df = find_short_sleep_nights(
        topic_feed(runner, topic, FITNESS_DAYS).rows, sleep_needs_df
    )
    runner.publish(
        "alerts", to_messages(short_sleep_df, SLEEP_ALERT_SCHEMA), output_topic
    )
