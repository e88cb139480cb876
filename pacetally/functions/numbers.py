"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when


def truncating_divide(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return truncating_divide(floor_to_multiple(value, divisor), divisor)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
