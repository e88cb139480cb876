"""Members' daily records and what follows from each member's own history.

``member_days`` leaves one row per member and date and combines rows before its shuffle. After it, even an account
that holds a third of all records has no more rows than the calendar has days, so windows per member are safe.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping_id,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    median,
    min_by,
    regr_slope,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from pacetally.functions.numbers import floor_to_multiple
from pacetally.functions.times import age_on

MEMBER_DAY_KEY = ["member_id", "record_date"]
PROFILE_COLUMNS = ["first_name", "last_name", "gender", "birth_date", "height"]
READING_COLUMNS = [
    "weight",
    "hours_sleep",
    "calories_consumed",
    "exercise_calories_burned",
]

# Converts pounds per square inch to the metric body mass index.
BMI_FACTOR = 703.0
TREND_TOLERANCE = 1e-9


def filter_dated_records(records: DataFrame) -> DataFrame:
    """The records that name both a member and a date."""
    return records.where(col("member_id").isNotNull() & col("record_date").isNotNull())


def get_latest_daily_records(records: DataFrame) -> DataFrame:
    """The current record, the one with the highest ``record_id``, of each member and date, with the ``age`` then.

    Each column is an aggregate of its own, so those that a query doesn't use are never read.
    """
    columns = (
        max_by(name, "record_id").alias(name)
        for name in PROFILE_COLUMNS + READING_COLUMNS
    )
    current = filter_dated_records(records).groupBy(*MEMBER_DAY_KEY).agg(*columns)
    return current.withColumn("age", age_on("record_date", "birth_date"))


def age_decade() -> Column:
    """``age`` rounded down to a multiple of ten; null if it is unknown or negative."""
    return when(col("age") >= 0, floor_to_multiple(col("age"), 10)).alias("age_decade")


def member_history_window() -> WindowSpec:
    """A member's days in order."""
    return Window.partitionBy("member_id").orderBy("record_date")


def build_profile_versions(days: DataFrame) -> DataFrame:
    """One row per change of a member's profile, valid from its first day until the next version's, exclusive."""
    profile = struct(*PROFILE_COLUMNS)
    changes = days.withColumn(
        "changed", ~profile.eqNullSafe(lag(profile).over(member_history_window()))
    ).where("changed")
    return changes.select(
        "member_id",
        row_number().over(member_history_window()).cast("bigint").alias("version_no"),
        *PROFILE_COLUMNS,
        col("record_date").alias("valid_from"),
        lead("record_date").over(member_history_window()).alias("valid_to"),
    )


def cohort_rollup(days: DataFrame) -> DataFrame:
    """Means by month, gender and age decade, with subtotals; ``depth`` is the number of those that a row is split by.

    Days are summed per member and cohort first, so the rollup copies about one row per member and month.
    """
    height = col("height").cast("double")
    weight = col("weight")
    measures = {
        "mean_sleep": col("hours_sleep"),
        "mean_consumed": col("calories_consumed"),
        "mean_burned": col("exercise_calories_burned"),
        "mean_bmi": when(
            (height > 0) & (weight > 0), BMI_FACTOR * weight / (height * height)
        ),
    }
    month = trunc("record_date", "month").alias("month_start")
    members = days.groupBy(month, "gender", age_decade(), "member_id").agg(
        count("*").alias("days"),
        *(
            F.sum(value.cast("double")).alias(f"{name}_sum")
            for name, value in measures.items()
        ),
        *(count(value).alias(f"{name}_count") for name, value in measures.items()),
    )
    cohort = ["month_start", "gender", "age_decade"]
    rollup = members.rollup(*cohort).agg(
        (len(cohort) - bit_count(grouping_id())).alias("depth"),
        count_distinct("member_id").alias("members"),
        F.sum("days").alias("member_days"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in measures
        ),
    )
    return rollup.select("depth", *cohort, "members", "member_days", *measures)


def weekly_summaries(days: DataFrame) -> DataFrame:
    """One row per member and Monday-to-Sunday week, with the change in weight since the calendar week before."""
    weighed_on = when(col("weight").isNotNull(), col("record_date"))
    weeks = (
        days.repartition("member_id")
        .groupBy("member_id", trunc("record_date", "week").alias("week_start"))
        .agg(
            count("*").alias("days_reported"),
            avg("hours_sleep").alias("mean_sleep"),
            F.sum("calories_consumed").alias("total_consumed"),
            F.sum("exercise_calories_burned").alias("total_burned"),
            max_by("weight", weighed_on).alias("last_weight"),
        )
    )
    history = Window.partitionBy("member_id").orderBy("week_start")
    follows = datediff("week_start", lag("week_start").over(history)) == 7
    return weeks.withColumn(
        "weight_change",
        when(follows, col("last_weight") - lag("last_weight").over(history)),
    )


def rolling_averages(days: DataFrame) -> DataFrame:
    """Trailing means over calendar days. Missing days and null readings are left out, not taken as zero."""

    def trailing(reading: str, span: int) -> Column:
        return avg(reading).over(
            Window.partitionBy("member_id").orderBy("day_no").rangeBetween(1 - span, 0)
        )

    return days.withColumn("day_no", unix_date("record_date")).select(
        *MEMBER_DAY_KEY,
        trailing("hours_sleep", 7).alias("sleep_7d"),
        trailing("calories_consumed", 7).alias("consumed_7d"),
        trailing("exercise_calories_burned", 7).alias("burned_7d"),
        trailing("exercise_calories_burned", 28).alias("burned_28d"),
    )


def find_gaps(days: DataFrame) -> DataFrame:
    """The runs of unreported dates between two reported dates of a member."""
    gaps = days.withColumn(
        "previous", lag("record_date").over(member_history_window())
    ).select(
        "member_id",
        date_add("previous", 1).alias("gap_start"),
        date_sub("record_date", 1).alias("gap_end"),
        (datediff("record_date", "previous").cast("bigint") - 1).alias("missing_days"),
    )
    return gaps.where(col("missing_days") > 0)


def weight_trends(days: DataFrame) -> DataFrame:
    """The least-squares trend of weight, in pounds per week, of each member with two or more positive weights."""
    trend = 7 * regr_slope("weight", unix_date("record_date"))
    members = (
        days.where(col("weight") > 0)
        .groupBy("member_id")
        .agg(
            count("*").alias("weigh_ins"),
            min_by("weight", "record_date").alias("first_weight"),
            max_by("weight", "record_date").alias("last_weight"),
            when(F.abs(trend) < TREND_TOLERANCE, 0.0)
            .otherwise(trend)
            .alias("pounds_per_week"),
        )
    )
    return members.where(col("weigh_ins") >= 2)


def find_outlier_readings(
    days: DataFrame, min_readings: int = 14, spreads: float = 5.0
) -> DataFrame:
    """Readings more than ``spreads`` median absolute deviations, taken as at least 1, from the member's median."""
    by_measure = map_from_arrays(lit(READING_COLUMNS), array(*READING_COLUMNS))
    readings = days.repartition("member_id").select(
        *MEMBER_DAY_KEY, explode(by_measure).alias("measure", "reading")
    )
    series = Window.partitionBy("member_id", "measure")
    distance = F.abs(col("reading") - col("member_median"))
    return (
        readings.where(col("reading").isNotNull())
        .withColumns(
            {
                "member_median": median("reading").over(series),
                "readings": count("*").over(series),
            }
        )
        .where(col("readings") >= min_readings)
        .withColumn("spread", median(distance).over(series))
        .where(distance > spreads * greatest("spread", lit(1.0)))
        .drop("readings")
    )
