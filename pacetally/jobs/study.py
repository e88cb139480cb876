"""Export members' daily readings for external analysts, pseudonymized and with names and dates removed."""

import hmac
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    datediff,
    max_by,
    struct,
    when,
    year,
)

from pacetally.functions.numbers import floor_to_multiple
from pacetally.operators.members import (
    MEMBER_DAY_KEY,
    READING_COLUMNS,
    get_latest_daily_records,
)
from pacetally.operators.skew import with_group_aggregates
from pacetally.sources.filesystem import StoragePath
from pacetally.sources.scratch import Workspace
from pacetally.sources.warehouse import read_table

log = logging.getLogger(__name__)

MIN_GROUP_SIZE = 5


def write_study_extract(
    spark: SparkSession,
    table: str | DataFrame,
    output: str,
    secret: str,
    smallest_group: int = MIN_GROUP_SIZE,
) -> dict[str, int]:
    """Write the latest readings per member and day to a new Parquet directory.

    Dates become day offsets from the member's first record. The ``subject`` pseudonym depends only on the member id
    and the secret. Members are grouped by the gender and birth decade on their latest day, nulls included; both
    values are suppressed in groups with fewer than ``smallest_group`` members.
    Returns the ``members`` and ``hidden_members`` counts.
    """
    if not secret:
        raise ValueError("without a secret, anyone could trace the pseudonyms")
    records = read_table(spark, table) if isinstance(table, str) else table
    meets_min_size = col("group_size") >= smallest_group
    with Workspace(spark, "study") as workspace:
        readings = workspace.save(
            get_latest_daily_records(records).select(
                *MEMBER_DAY_KEY, "gender", "birth_date", *READING_COLUMNS
            )
        )
        members = workspace.save(
            _get_member_group_sizes(readings).withColumn(
                "subject", _pseudonymize(col("member_id"), secret)
            )
        )
        demographics = (
            when(meets_min_size, col("traits")[name]).alias(name)
            for name in ("gender", "birth_decade")
        )
        day_no = datediff("record_date", "first_day").alias("day_no")
        extract = readings.join(members, "member_id").select(
            "subject", *demographics, day_no, *READING_COLUMNS
        )
        # Repartition and sort by pseudonym: the join's partitioning and row order could leak member ids.
        extract.repartition("subject").sortWithinPartitions(
            "subject", "day_no"
        ).write.parquet(output)
        counts = members.agg(
            count("*").alias("members"),
            count_if(~meets_min_size).alias("hidden_members"),
        ).first()
    log.info("counted %s", counts.asDict())
    return counts.asDict()


def export_study(
    spark: SparkSession,
    table: str,
    output: str,
    secret_file: str,
    smallest_group: int = MIN_GROUP_SIZE,
) -> dict[str, int]:
    """Export members' pseudonymized daily readings, suppressing the demographics of very small groups.

    The secret is read from a file, which keeps it off the command line.
    """
    secret = StoragePath(spark, secret_file).read_text().rstrip("\r\n")
    return write_study_extract(spark, table, output, secret, smallest_group)


def _get_member_group_sizes(readings: DataFrame) -> DataFrame:
    demographics = struct(
        "gender", floor_to_multiple(year("birth_date"), 10).alias("birth_decade")
    )
    aggregates = (
        max_by(demographics, "record_date").alias("traits"),
        F.min("record_date").alias("first_day"),
    )
    members = readings.groupBy("member_id").agg(*aggregates)
    return with_group_aggregates(
        members, ["traits"], count("*").alias("group_size"), spread_by="member_id"
    )


def _pseudonymize(member_id: Column, secret: str) -> Column:
    """Hash the id with HMAC-SHA-256 in a UDF. A SQL expression would leak the secret into query plans and logs."""

    @arrow_udf("string")
    def hmac_sha256(ids: pa.Array) -> pa.Array:
        key = secret.encode()
        return pa.array(
            [
                hmac.digest(key, b"%d" % value, "sha256").hex()
                for value in ids.to_pylist()
            ],
            pa.string(),
        )

    return hmac_sha256(member_id)
