"""Helpers to overwrite and append to catalog tables, creating them if they don't exist."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pacetally.session import configured
from pacetally.sources.filesystem import OwnFolder, StoragePath

BATCH_COLUMN = "batch_key"
DATE_COLUMN = "report_date"
_TARGET_COLUMN = "table_no"


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a Parquet table in its database's directory, or validate the existing table against ``schema``.

    The location is explicit so that a catalog without a metastore, which loses its table definitions when the
    application exits, picks up the files of earlier runs.
    """
    if spark.catalog.tableExists(table):
        existing_schema = spark.table(table).schema.simpleString()
        if existing_schema != schema.simpleString():
            raise ValueError(
                f"table {table} is {existing_schema}, but the job writes {schema.simpleString()}"
            )
        return
    load_log = _load_log_path(spark, table)
    entries = load_log.children()
    location = (
        StoragePath(spark, (load_log / entries[-1]).read_text())
        if entries
        else _table_path(spark, table)
    )
    location.make_folder()
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partitioning = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns}) USING parquet {partitioning} LOCATION :location",
        args={"table": table, "location": str(location)},
    )
    if partition_by and location.children():
        spark.catalog.recoverPartitions(table)


def _table_path(spark: SparkSession, table: str) -> StoragePath:
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return StoragePath(spark, database_uri) / name.lower()


def _load_log_path(spark: SparkSession, table: str) -> StoragePath:
    """Return the load log directory, whose numbered files each record the location of a completed load."""
    return StoragePath(spark, f"{_table_path(spark, table)}.loads/published")


def project_fields(
    df: DataFrame, fields: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Project ``df`` onto a table's declared columns, given as ``{name: (sql_type, value)}``."""
    return df.select(
        *(
            value.cast(sql_type).alias(name)
            for name, (sql_type, value) in fields.items()
        )
    )


def overwrite_table(df: DataFrame, table: str) -> None:
    """Overwrite an unpartitioned Parquet ``table`` with ``df``, preserving the existing rows on failure.

    Data is written to a new directory under ``<table>.loads``, which then becomes the table location. Earlier loads
    are kept for in-flight readers, and their cleanup is left to the storage retention policy.
    """
    overwrite_tables(df, lit(0), {table: df.columns})


def overwrite_tables(
    df: DataFrame, table_index: Column, columns: Mapping[str, Sequence[str]]
) -> None:
    """Overwrite several tables, each with its own ``columns``, in one pass. ``table_index`` routes rows to tables.

    Works like ``overwrite_table``. All files are stored under the first table, with nulls in other tables' columns.
    """
    spark = df.sparkSession
    for table, names in columns.items():
        ensure_overwrite_table(spark, table, df.select(*names).schema)
    tables_by_column = {
        name: [i for i, names in enumerate(columns.values()) if name in names]
        for name in df.columns
    }
    exprs = (
        when(table_index.isin(ids), df[name]).alias(name)
        for name, ids in tables_by_column.items()
        if ids
    )
    writer = (
        df.select(*exprs, table_index.alias(_TARGET_COLUMN))
        .write.mode("append")
        .partitionBy(_TARGET_COLUMN)
    )

    load_dir = OwnFolder(
        spark, f"{_table_path(spark, next(iter(columns)))}.loads", "load"
    )
    # With one open writer per table, tasks don't need to sort their rows.
    with load_dir.removed_on_failure(), configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": len(columns) + 1}
    ):
        writer.parquet(str(load_dir))
    for i, table in enumerate(columns):
        _publish(spark, table, load_dir / f"{_TARGET_COLUMN}={i}")


def redefine_table(df: DataFrame, table: str) -> None:
    """Overwrite ``table`` like ``overwrite_table``, allowing the schema to change.

    On a schema change, the table is dropped and recreated after the write, so it is briefly missing from the catalog.
    """
    spark = df.sparkSession
    existing_schema = (
        spark.table(table).schema if spark.catalog.tableExists(table) else df.schema
    )
    ensure_overwrite_table(spark, table, existing_schema)
    schema_changed = existing_schema.simpleString() != df.schema.simpleString()
    if schema_changed and _describe_table(spark, table)["type"] != "EXTERNAL":
        raise ValueError(
            f"table {table} is managed, so declaring it with other columns would delete its files"
        )
    load_dir = OwnFolder(spark, f"{_table_path(spark, table)}.loads", "load")
    with load_dir.removed_on_failure():
        df.write.mode("append").parquet(str(load_dir))
    if schema_changed:
        _record_load(spark, table, load_dir)
        spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})
        ensure_table(spark, table, df.schema)
    else:
        _publish(spark, table, load_dir)


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args={"table": table}
        ).first()[0]
    )


def ensure_overwrite_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create or validate a target table for ``overwrite_table``."""
    ensure_table(spark, table, schema)
    details = _describe_table(spark, table)
    if details.get("provider", "").lower() != "parquet" or details.keys() & {
        "partition_columns",
        "bucket_columns",
    }:
        raise ValueError(
            f"table {table} must be plain Parquet, without partitions or buckets, to be replaced"
        )


def _record_load(spark: SparkSession, table: str, load_dir: StoragePath) -> None:
    load_dir.make_folder()
    load_log = _load_log_path(spark, table)
    (load_log / f"{int(max(load_log.children(), default=0)) + 1:012d}").create(
        str(load_dir)
    )


def _publish(spark: SparkSession, table: str, load_dir: StoragePath) -> None:
    _record_load(spark, table, load_dir)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
        args={"table": table, "location": str(load_dir)},
    )


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``. This is not idempotent; see ``append_batch``."""
    ensure_table(df.sparkSession, table, df.schema)
    df.write.insertInto(table)


def ensure_batch_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create or validate a target table for ``append_batch``."""
    partition_schema = StructType(
        [StructField(BATCH_COLUMN, StringType()), StructField(DATE_COLUMN, DateType())]
    )
    ensure_table(
        spark, table, StructType([*schema, *partition_schema]), partition_schema.names
    )


def append_batch(df: DataFrame, table: str, batch_key: str) -> None:
    """Append ``df`` to ``table``, partitioned by ``batch_key`` and ``report_date``, which must be the last column.

    A retried batch overwrites its previous attempt, and an empty batch creates no partition.
    """
    ensure_batch_table(df.sparkSession, table, df.drop(DATE_COLUMN).schema)
    df.sparkSession.sql(
        f"INSERT OVERWRITE TABLE IDENTIFIER(:table) PARTITION ({BATCH_COLUMN} = :key, {DATE_COLUMN}) TABLE {{rows}}",
        args={"table": table, "key": batch_key},
        rows=df,
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read ``table``, including any rows that a stream has appended since the last read."""
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(BATCH_COLUMN, DATE_COLUMN)
