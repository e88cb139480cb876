"""Forecast each member's exercise from their own weekly pattern."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    median,
    sequence,
    unix_date,
    when,
)

from pacetally.operators.activity import DAYS_PER_WEEK

SATURDAY = 5
# Shrinkage strengths: the number of observed days at which a group's median has the same weight as its prior.
PART_OF_WEEK_EVIDENCE = 2
WEEKDAY_EVIDENCE = 8


def forecast_exercise(
    member_days: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    min_history: int = 14,
) -> DataFrame:
    """Forecast ``expected_burned`` per member and ``forecast_date`` from the daily records before ``start_date``.

    The baseline is the member's median, which is robust to faulty readings. It is blended with their weekend or
    working-day median, and then with their day-of-week median, each weighted by its number of observations.
    """
    burned = col("exercise_calories_burned")
    weekday = F.weekday("record_date")

    def shrink_median(prior: Column, condition: Column, prior_strength: int) -> Column:
        reading = when(condition, burned)
        weight = count(reading) / (count(reading) + prior_strength)
        return prior + coalesce(weight * (median(reading) - prior), lit(0.0))

    priors = {
        is_weekend: shrink_median(
            median(burned), (weekday >= SATURDAY) == is_weekend, PART_OF_WEEK_EVIDENCE
        )
        for is_weekend in (False, True)
    }
    profile = [
        shrink_median(priors[day >= SATURDAY], weekday == day, WEEKDAY_EVIDENCE)
        for day in range(DAYS_PER_WEEK)
    ]
    history = member_days.where((col("record_date") < start_date) & burned.isNotNull())
    # Repartition first: partial aggregation can't reduce the shuffle size for exact medians.
    members = (
        history.repartition("member_id")
        .groupBy("member_id")
        .agg(count("*").alias("days"), array(*profile).alias("week"))
    )
    epoch_days = sequence(
        unix_date(lit(start_date)), unix_date(lit(start_date)) + horizon_days - 1
    )
    expected_burned = greatest(get("week", F.weekday("forecast_date")), lit(0.0))
    return (
        members.where(col("days") >= min_history)
        .withColumn("day_no", explode(epoch_days))
        .withColumn("forecast_date", date_from_unix_date("day_no"))
        .select("member_id", "forecast_date", expected_burned.alias("expected_burned"))
    )
