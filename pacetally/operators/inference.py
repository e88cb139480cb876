"""Infer a single typed schema for CSV files with different headers."""

import itertools
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    try_element_at,
    when,
)

from pacetally.functions.fields import PARSERS


def infer_columns(records: DataFrame) -> DataFrame:
    """Infer ``(column_name, column_type, files, filled)`` per column from the rows accepted by ``validate_records``.

    A column is ``bigint`` or ``date`` if it has non-empty values and all of them parse as that type.
    """
    cells = records.select("is_header", explode("entries").alias("column_name", "text"))
    value = when(~col("is_header") & (col("text") != ""), col("text"))
    non_empty_count = col("filled")
    parsed_counts = (
        count(parse(value)).alias(sql_type) for sql_type, parse in PARSERS.items()
    )
    count_aggs = (
        count_if("is_header").alias("files"),
        count(value).alias("filled"),
        *parsed_counts,
    )
    matching_types = (
        when((non_empty_count > 0) & (col(sql_type) == non_empty_count), sql_type)
        for sql_type in PARSERS
    )
    column_type = coalesce(*matching_types, lit("string")).alias("column_type")
    return (
        cells.groupBy("column_name")
        .agg(*count_aggs)
        .select("column_name", column_type, "files", "filled")
    )


def sanitize_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a valid, unique column name, since catalogs are case-insensitive and reject punctuation."""
    used_names = {name.casefold() for name in reserved}
    name_mapping = {}
    for name in sorted(names, key=lambda name: (not re.fullmatch(r"\w+", name), name)):
        base_name = re.sub(r"\W", "_", name) or "unnamed"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
        )
        name_mapping[name] = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(name_mapping[name].casefold())
    return name_mapping


def entries_to_typed_columns(
    column_types: Mapping[str, str], name_mapping: Mapping[str, str]
) -> list[Column]:
    """Extract each key of the ``entries`` map as a typed, renamed column. Empty values become null."""
    raw_values = {
        key: nullif(try_element_at("entries", lit(key)), lit(""))
        for key in column_types
    }
    return [
        raw_values[key].cast(sql_type).alias(name_mapping[key])
        for key, sql_type in column_types.items()
    ]
