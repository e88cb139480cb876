"""Ingestion queries: load CSV uploads, convert them to JSON, and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacetally.jobs.loaders import load_csv, load_mixed_csv, write_ndjson
from pacetally.operators.csv_rows import (
    CALORIE_NEEDS,
    CODED_VALUES,
    FITNESS,
    SLEEP_NEEDS,
    CsvLayout,
    get_accepted_rows,
    validate_lines,
    validate_messages,
    get_rejected_rows,
)
from pacetally.operators.uploads import audit_uploads, profile_columns
from pacetally.plans import sql
from pacetally.sources.archive import (
    explode_body_lines,
    restore_bodies,
    restore_lines,
    restored_id,
    without_file_marks,
)
from pacetally.sources.dataset import (
    CALORIE_NEED_LINES,
    CODED_VALUE_LINES,
    CSV_EXPORTS,
    FITNESS_DAYS,
    FITNESS_FILES,
    SLEEP_NEED_LINES,
    read_lookup_lines,
)
from pacetally.sources.scratch import scratch_folder, scratch_path, scratch_table
from pacetally.sources.warehouse import overwrite_table, read_table
from pacetally.streaming.fitness import append_uploads, publish_uploads
from pacetally.streaming.replay import replay_uploads


def _loaded_sql(lines_sql: str, layout: CsvLayout, *lineage_cols: str) -> str:
    return f"SELECT {', '.join([*lineage_cols, *layout.columns])} FROM {sql.checked(lines_sql, layout)} WHERE field_no IS NULL"


def _read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return FITNESS_FILES.read_spread(
        spark,
        data_dir,
        lambda files: explode_body_lines(files.select("file_id", "body")),
    )


def _load_archived_lines(lines: DataFrame, name: str, layout: CsvLayout) -> DataFrame:
    spark = lines.sparkSession
    table = scratch_table(spark, name)
    with scratch_folder(spark, "uploads") as staging_dir:
        load_csv(spark, restore_lines(lines, staging_dir), table, layout)
    return read_table(spark, table)


def load_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV files of daily member records into a typed table, one row per valid line."""
    table = scratch_table(spark, "fitness")
    with scratch_folder(spark, "uploads") as staging_dir:
        load_csv(
            spark,
            restore_bodies(FITNESS_FILES.read(spark, data_dir), "file_id", staging_dir),
            table,
            FITNESS,
        )
    return read_table(spark, table)


LOAD_FITNESS_SQL = _loaded_sql(sql.UPLOAD_LINES, FITNESS)


def load_calorie_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily calorie needs by gender and age into a typed lookup table, keeping overlapping age ranges."""
    return _load_archived_lines(
        read_lookup_lines(spark, CALORIE_NEED_LINES.path(data_dir)),
        "calorie_needs",
        CALORIE_NEEDS,
    )


LOAD_CALORIE_NEEDS_SQL = _loaded_sql(
    sql.strip_file_boms("calorie_need_lines", "line_no"), CALORIE_NEEDS
)


def load_sleep_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recommended sleep by age group into a typed lookup table, keeping overlapping age ranges."""
    return _load_archived_lines(
        read_lookup_lines(spark, SLEEP_NEED_LINES.path(data_dir)),
        "sleep_needs",
        SLEEP_NEEDS,
    )


LOAD_SLEEP_NEEDS_SQL = _loaded_sql(
    sql.strip_file_boms("sleep_need_lines", "line_no"), SLEEP_NEEDS
)


def load_coded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files of coded readings into a table of string columns, preserving the raw field values."""
    lines = without_file_marks(CODED_VALUE_LINES.read(spark, data_dir))
    return _load_archived_lines(lines, "coded_values", CODED_VALUES)


LOAD_CODED_VALUES_SQL = _loaded_sql(
    sql.strip_file_boms("coded_value_lines", "line_id", "file_name"), CODED_VALUES
)


def csv_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid uploaded lines into typed records, keeping the file ID and line number for lineage."""
    return get_accepted_rows(
        validate_lines(_read_upload_lines(spark, data_dir), FITNESS)
    )


CSV_TO_ROWS_SQL = _loaded_sql(sql.UPLOAD_LINES, FITNESS, "file_id", "line_no")


def stream_fitness_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fitness files as they arrive, appending each file's valid records to a table exactly once."""
    table = scratch_table(spark, "fitness")
    replay_uploads(
        spark,
        data_dir,
        lambda runner, input_glob: append_uploads(runner, input_glob, table),
    )
    return read_table(spark, table).select(
        restored_id().alias("file_id"), *FITNESS.columns
    )


STREAM_FITNESS_APPEND_SQL = _loaded_sql(sql.UPLOAD_LINES, FITNESS, "file_id")


def fitness_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each uploaded record as a JSON message, keeping its file ID and line number for tracing and replay."""
    return get_accepted_rows(
        validate_messages(_read_upload_lines(spark, data_dir), FITNESS)
    )


FITNESS_TO_JSON_SQL = f"""
SELECT file_id, line_no, json_object(
    'Member_ID', n[1], 'First_Name', f[2], 'Last_Name', f[3], 'Gender', f[4], 'Birth_Date', f[5], 'Height', n[6],
    'Weight', n[7], 'Hours_Sleep', n[8], 'Calories_Consumed', n[9], 'Exercise_Calories_Burned', n[10], 'Date', f[11]
)::VARCHAR AS message
FROM (
    SELECT *, [{sql.integer("field")} FOR field IN f] AS n
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM {sql.UPLOAD_LINES}))
WHERE len(f) >= 11 AND list_bool_and([f[i] = '' OR n[i] IS NOT NULL FOR i IN [1, 6, 7, 8, 9, 10]])
"""


def stream_fitness_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fitness files as they arrive, publish each record as JSON, and return all published messages."""
    topic_path = scratch_path(spark, "fitness_topic")
    replay_uploads(
        spark,
        data_dir,
        lambda runner, input_glob: publish_uploads(runner, input_glob, topic_path),
    )
    return spark.read.text(topic_path).toDF("message")


STREAM_FITNESS_TO_JSON_SQL = f"SELECT message FROM ({FITNESS_TO_JSON_SQL})"


def csv_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert quoted CSV exports, each with its own header, to NDJSON with all values as strings."""
    with scratch_folder(spark, "exports") as staging_dir:
        input_glob = restore_bodies(
            CSV_EXPORTS.read(spark, data_dir), "export_id", staging_dir
        )
        json_lines = write_ndjson(spark, input_glob, scratch_path(spark, "ndjson"))
    return json_lines.select(
        restored_id().alias("export_id"), col("line").alias("json_line")
    )


def load_mixed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports with different headers into one typed table. Return each column's inferred type and counts."""
    table = scratch_table(spark, "exports")
    with scratch_folder(spark, "exports") as staging_dir:
        load_mixed_csv(
            spark,
            restore_bodies(CSV_EXPORTS.read(spark, data_dir), "export_id", staging_dir),
            table,
        )
    return read_table(spark, f"{table}_columns").drop("table_column")


def fitness_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid uploaded lines with their source location and rejection reason so the sender can fix them."""
    table = scratch_table(spark, "fitness_rejects")
    overwrite_table(
        get_rejected_rows(
            validate_lines(_read_upload_lines(spark, data_dir), FITNESS),
            "file_id",
            "line_no",
        ),
        table,
    )
    return read_table(spark, table)


FITNESS_REJECTS_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN field_no = 12 THEN 'too_many_fields' WHEN field_no IN (5, 11) THEN 'bad_date' ELSE 'bad_number' END
           AS reason,
       field_no, line
FROM {sql.checked(sql.UPLOAD_LINES, FITNESS)}
WHERE field_no IS NOT NULL
"""


def fitness_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's total, header and empty line counts, BOM presence, and any earlier upload it duplicates."""
    return audit_uploads(FITNESS_FILES.read(spark, data_dir), FITNESS.header)


FITNESS_UPLOAD_AUDIT_SQL = f"""
SELECT file_id, has_bom, count(line) AS line_count, count(*) FILTER (line = '') AS empty_lines,
       count(*) FILTER (contains(line, '{FITNESS.header}')) AS header_lines, nullif(original, file_id) AS copy_of
FROM (
    SELECT file_id, starts_with(body, chr(65279)) AS has_bom,
           first_value(file_id) OVER (PARTITION BY body ORDER BY uploaded_at, file_id) AS original
    FROM fitness_files)
LEFT JOIN {sql.UPLOAD_LINES} USING (file_id)
GROUP BY file_id, has_bom, original
"""


def fitness_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stored daily records: null count, distinct count, min and max."""
    return profile_columns(FITNESS_DAYS.read(spark, data_dir), FITNESS.types)


FITNESS_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
    FROM fitness_days
    """ for name in FITNESS.columns)
