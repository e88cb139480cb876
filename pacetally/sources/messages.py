"""Serialize and deserialize rows as newline-delimited JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def to_messages(df: DataFrame, schema: str) -> DataFrame:
    """Serialize the columns in ``schema`` as a JSON object in a single ``message`` column."""
    return df.select(
        to_json(struct(*StructType.fromDDL(schema).names), _JSON_OPTIONS).alias(
            "message"
        )
    )


def read_published(spark: SparkSession, topic: str, schema: str) -> DataFrame:
    """Read all messages published to a topic so far as typed rows. Expects the format produced by ``to_messages``."""
    return (
        spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST").json(topic)
    )
