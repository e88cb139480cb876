"""Parse quoted CSV files with per-file headers into maps or JSON objects of strings.

Spark's CSV reader applies one header to all files, can't split files with multiline quoted fields, and silently
repairs malformed quoting, so records and fields are parsed with regular expressions instead. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    lag,
    last,
    length,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from pacetally.functions.fields import with_pushdown_barrier
from pacetally.functions.numbers import truncating_divide
from pacetally.functions.text import drop_byte_order_mark, is_full_match
from pacetally.operators.skew import with_group_aggregates

# A record with an unclosed quote can be as large as its file, so it is quarantined in parts of this length.
PART_CHARS = 16 * 1024**2

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_QUOTED = rf'{_OPEN_QUOTE}"'
_ANY_FIELD = rf'(?:{_OPEN_QUOTE}"?+)?+[^,\r\n]*+'
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\r\n]*+'
_GOOD_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_RECORD = rf"(?![\r\n]|\z){_ANY_FIELD}(?:,{_ANY_FIELD})*+"


def split_file_records(files: DataFrame) -> DataFrame:
    """Split whole files into records without a shuffle.

    Takes ``(source_file, text)`` and returns ``(source_file, keys, record, never_closes, is_header)``.
    """
    split = files.select(
        "source_file",
        with_pushdown_barrier(
            _extract_records(drop_byte_order_mark(col("text")))
        ).alias("records"),
    )
    with_header = split.withColumn(
        "keys", with_pushdown_barrier(_fields(get("records", 0)))
    )
    records = with_header.select(
        "source_file", "keys", posexplode("records").alias("position", "record")
    )
    return records.withColumns(
        {"never_closes": lit(False), "is_header": col("position") == 0}
    ).drop("position")


def split_block_records(blocks: DataFrame) -> DataFrame:
    """Like ``split_file_records``, for large files read as line-aligned ``(source_file, block_no, text)`` blocks.

    A block boundary may fall inside a quoted field. Each block is split once its initial quote state is known, and
    records that span blocks are reassembled. Only a record flagged ``never_closes`` can be returned in multiple
    parts, whose boundaries are independent of the block boundaries.
    """
    text = col("text")
    blocks = blocks.withColumn(
        "text", when(col("block_no") == 0, drop_byte_order_mark(text)).otherwise(text)
    )
    prefixed_text = when(col("starts_open"), concat(lit('"'), text)).otherwise(text)
    exploded = (
        blocks.join(_quote_states(blocks), ["source_file", "block_no"])
        .withColumn("records", with_pushdown_barrier(_extract_records(prefixed_text)))
        .withColumn("last_position", size("records") - 1)
        .select("*", posexplode("records").alias("position", "record"))
    )

    is_continuation = col("starts_open") & (col("position") == 0)
    is_incomplete = col("ends_open") & (col("position") == col("last_position"))
    first_block = when(is_continuation, col("continued_from")).otherwise(
        col("block_no")
    )
    fragments = exploded.where(is_continuation | is_incomplete).select(
        "source_file",
        "block_no",
        first_block.alias("first_block"),
        substr("record", is_continuation.cast("int") + 1).alias("text"),
        first_block.eqNullSafe(col("unclosed_from")).alias("never_closes"),
    )
    complete = exploded.where(~(is_continuation | is_incomplete)).select(
        "source_file", "block_no", "position", "record"
    )
    records = complete.withColumns({"part": lit(0), "never_closes": lit(False)})
    records = records.unionByName(_merge_fragments(fragments))

    record_position = struct("block_no", "position")
    first_record = min_by("record", struct("block_no", "position", "part"))
    header_aggs = (
        F.min(record_position).alias("header_place"),
        _fields(first_record).alias("keys"),
    )
    with_header = with_group_aggregates(
        records, ["source_file"], *header_aggs, spread_by="block_no"
    )
    is_header = (record_position == col("header_place")).alias("is_header")
    return with_header.select(
        "source_file", "keys", "record", "never_closes", is_header
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span blocks into one row per ``part``, positioned last in the record's first block."""
    record_keys = ["source_file", "first_block"]
    start = col("start")
    part = col("part")
    lengths = fragments.select(*record_keys, "block_no", length("text").alias("length"))
    start_offset = F.sum("length").over(
        Window.partitionBy(*record_keys).orderBy("block_no")
    ) - col("length")
    with_offsets = fragments.join(
        lengths.withColumn("start", start_offset), [*record_keys, "block_no"]
    )

    part_size = when(col("never_closes"), PART_CHARS).otherwise(2**31 - 1)
    parts = sequence(
        truncating_divide(start, part_size),
        truncating_divide(start + col("length") - 1, part_size),
    )
    skip_chars = greatest(part * part_size - start, lit(0))
    text = substr(
        "text",
        (skip_chars + 1).cast("int"),
        ((part + 1) * part_size - start - skip_chars).cast("int"),
    )
    sorted_fragments = sort_array(collect_list(struct(start, text.alias("text"))))
    merged = with_offsets.withColumn("part", explode(parts)).groupBy(
        *record_keys, "part", "never_closes"
    )
    merged = merged.agg(
        lit(2**31 - 1).alias("position"),
        array_join(sorted_fragments["text"], "").alias("record"),
    )
    return merged.withColumnRenamed("first_block", "block_no")


def to_json_lines(records: DataFrame) -> DataFrame:
    """Return each data record's ``source_file`` and either ``json_line`` or the rejected ``record`` and ``reason``."""
    validated = validate_records(records.where(~col("is_header")))
    return validated.select(
        "source_file", to_json("entries").alias("json_line"), "record", "reason"
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse valid records into an ``entries`` map, and return the raw ``record`` and a ``reason`` for invalid ones.

    ``source_file`` and ``is_header`` are passed through. Records with fewer fields than the header omit the missing
    keys. A duplicate key keeps its first position and its last value.
    """
    record = col("record")
    keys = col("keys")
    values = col("values")
    reason = (
        when(col("never_closes"), "unclosed_quote")
        .when(
            values.isNull(),
            when(_ends_inside_quote(record), "unclosed_quote").otherwise(
                "text_after_quote"
            ),
        )
        .when(keys.isNull(), "bad_header")
        .when(size(values) > size(keys), "too_many_fields")
    )
    validated = records.withColumn(
        "values", with_pushdown_barrier(_fields(record))
    ).withColumn("reason", with_pushdown_barrier(reason))

    present_keys = F.slice(keys, 1, size(values))
    distinct_keys = array_distinct(present_keys)
    last_values = transform(
        distinct_keys,
        lambda key: element_at(
            values, -array_position(reverse(present_keys), key).cast("int")
        ),
    )
    entries = map_from_arrays(
        distinct_keys,
        when(size(distinct_keys) == size(values), values).otherwise(last_values),
    )
    is_valid = col("reason").isNull()
    result_cols = (
        when(is_valid, entries).alias("entries"),
        when(~is_valid, record).alias("record"),
        "reason",
    )
    return validated.select("source_file", "is_header", *result_cols)


def _extract_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 0)


def _ends_inside_quote(text: Column) -> Column:
    """Check whether ``text``, which must start at the beginning of a field, ends inside a quoted field."""
    return ~is_full_match(text, rf"{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+")


def _fields(record: Column) -> Column:
    """Return a record's unquoted field values, or null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_GOOD_FIELD}),"), 1)
    is_well_formed = is_full_match(record, f"{_GOOD_FIELD}(?:,{_GOOD_FIELD})*+")
    return when(~record.contains('"'), F.split(record, ",")).when(
        is_well_formed, transform(fields, unquote)
    )


def _quote_states(blocks: DataFrame) -> DataFrame:
    """Determine whether each block starts or ends inside a quoted field, and in which block that record began.

    Blocks are first evaluated in parallel for both initial quote states. A block either resets the state to a fixed
    value, preserves it or toggles it, so the actual state follows from the last reset and the number of toggles since.
    """
    prefixed_text = concat(lit('"'), "text")
    transitions = blocks.select(
        "source_file",
        "block_no",
        _ends_inside_quote(col("text")).cast("int").alias("from_outside"),
        _ends_inside_quote(prefixed_text).cast("int").alias("from_inside"),
        is_full_match(prefixed_text, _RECORD).alias("one_record"),
    )
    file_window = Window.partitionBy("source_file")
    running_window = file_window.orderBy("block_no")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    last_reset = last(
        when(from_outside == from_inside, from_outside + col("flips")), ignorenulls=True
    )
    starts_new_record = ~(col("starts_open") & col("one_record"))
    return (
        transitions.withColumn(
            "flips", count_if(from_outside > from_inside).over(running_window)
        )
        .withColumn(
            "ends_open",
            (
                coalesce(last_reset.over(running_window), lit(0)) + col("flips")
            ).bitwiseAND(1)
            == 1,
        )
        .withColumn("starts_open", lag("ends_open", default=False).over(running_window))
        .withColumn(
            "began_in",
            F.max(when(starts_new_record, col("block_no"))).over(running_window),
        )
        .select(
            "source_file",
            "block_no",
            "starts_open",
            "ends_open",
            lag("began_in").over(running_window).alias("continued_from"),
            max_by(when(col("ends_open"), col("began_in")), "block_no")
            .over(file_window)
            .alias("unclosed_from"),
        )
    )
