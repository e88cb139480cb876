"""Strict parsing of delimited fields. Invalid input yields null and never fails a task."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, rtrim, split, when

from pacetally.functions.text import is_full_match


def split_fields(line: Column) -> Column:
    """Split on every comma, without quote handling or trimming, and drop trailing empty fields."""
    return split(rtrim(line, lit(",")), ",")


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit in ``sql_type``. A plain cast would also accept padding."""
    return when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast(sql_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date, in year 1 or later, formatted exactly as ``yyyy-MM-dd``."""
    return when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


PARSERS = {"bigint": parse_integer, "date": parse_date}


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that a downstream filter doesn't re-evaluate ``value``.

    Catalyst pushes a filter below a projection by inlining the projected expression, which for a parsed line repeats
    the split for every field. A filter can't be pushed below the generator that produces its column.
    """
    return explode(array(value))
