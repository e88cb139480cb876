"""Compare members' readings with the calorie and sleep guideline lookup tables."""

from collections.abc import Sequence
from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from pacetally.functions.numbers import sum_if
from pacetally.functions.times import age_on
from pacetally.operators.csv_rows import (
    CALORIE_NEEDS,
    SLEEP_NEEDS,
    CsvLayout,
    get_complete_rows,
)
from pacetally.operators.members import (
    MEMBER_DAY_KEY,
    filter_dated_records,
    member_history_window,
)


def calorie_needs_by_age(lines: DataFrame) -> DataFrame:
    """Parse the calorie lookup's ``(line_no, line)`` rows into one row per ``gender`` and ``age``."""
    return _explode_age_bands(lines, CALORIE_NEEDS, ["gender"])


def sleep_needs_by_age(lines: DataFrame) -> DataFrame:
    """Parse the sleep lookup's ``(line_no, line)`` rows into one row per ``age``.

    The result has fewer than 20,000 rows, so it is broadcast.
    """
    return broadcast(_explode_age_bands(lines, SLEEP_NEEDS, []))


def _explode_age_bands(
    lines: DataFrame, layout: CsvLayout, join_keys: Sequence[str]
) -> DataFrame:
    """Explode age bands into one row per age to allow an equi-join. If bands overlap, the first line takes precedence.

    No two calendar dates are 10,000 years apart, so open-ended bands are clamped to plus or minus ``MAXYEAR``.
    """
    min_age = greatest("min_age", lit(-MAXYEAR))
    max_age = least("max_age", lit(MAXYEAR))
    ages = when(min_age <= max_age, sequence(min_age, max_age).cast("array<int>"))
    value_columns = [
        name
        for name in layout.columns
        if name not in {*join_keys, "min_age", "max_age"}
    ]
    return (
        get_complete_rows(lines, layout)
        .withColumn("age", explode(ages))
        .groupBy(*join_keys, "age")
        .agg(*(min_by(name, "line_no").alias(name) for name in value_columns))
    )


def compute_calorie_balances(
    daily_records: DataFrame, calorie_needs: DataFrame
) -> DataFrame:
    """Return each member-day's calorie needs and ``balance``: intake minus exercise minus the sedentary need."""
    balance = (
        col("calories_consumed") - col("exercise_calories_burned") - col("sedentary")
    )
    return daily_records.join(calorie_needs, ["gender", "age"], "left").select(
        *MEMBER_DAY_KEY,
        "age",
        "sedentary",
        "moderately_active",
        "active",
        balance.alias("balance"),
    )


def summarize_monthly_sleep(
    daily_records: DataFrame, sleep_needs: DataFrame
) -> DataFrame:
    """Count each member's nights below, within and above the range for their age, and sum sleep debt, by month."""
    hours = col("hours_sleep")
    rating = (
        when(_sleep_deficit_hours().isNull(), "unrated")
        .when(_is_short_sleep(), "short")
        .when(hours > col("max_sleep_hours_per_day"), "long")
        .otherwise("adequate")
    )
    return (
        daily_records.join(sleep_needs, "age", "left")
        .groupBy("member_id", trunc("record_date", "month").alias("month_start"))
        .agg(
            *(
                count_if(rating == label).alias(f"{label}_days")
                for label in ("short", "adequate", "long", "unrated")
            ),
            sum_if(_is_short_sleep(), _sleep_deficit_hours()).alias("sleep_debt"),
        )
    )


def find_short_sleep_streaks(
    daily_records: DataFrame, sleep_needs: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive dates on which a member slept less than recommended."""
    # Gaps and islands: date minus row number is constant across consecutive dates, so it identifies the streak.
    streak_id = unix_date("record_date") - row_number().over(member_history_window())
    streaks = (
        daily_records.join(sleep_needs, "age")
        .where(_is_short_sleep())
        .withColumn("run", streak_id)
        .groupBy("member_id", "run")
        .agg(
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
            count("*").alias("streak_days"),
            F.sum(_sleep_deficit_hours()).alias("sleep_debt"),
        )
    )
    return streaks.where(col("streak_days") >= min_days).drop("run")


def find_short_sleep_nights(records: DataFrame, sleep_needs: DataFrame) -> DataFrame:
    """Return one row per record with less sleep than the minimum for the member's age.

    Each record is evaluated independently, so ``records`` may be a streaming DataFrame.
    """
    enriched = (
        filter_dated_records(records)
        .withColumn("age", age_on("record_date", "birth_date"))
        .join(sleep_needs, "age")
    )
    return enriched.where(_is_short_sleep()).select(
        "record_id",
        *MEMBER_DAY_KEY,
        "age_group",
        _sleep_deficit_hours().alias("hours_short"),
    )


def _is_short_sleep() -> Column:
    return col("hours_sleep") < col("min_sleep_hours_per_day")


def _sleep_deficit_hours() -> Column:
    return col("min_sleep_hours_per_day") - col("hours_sleep")
