"""Reports on members' daily fitness records."""

from pyspark.sql import DataFrame, SparkSession

from pacetally.operators import guidelines, members
from pacetally.plans import sql
from pacetally.sources.dataset import (
    CALORIE_NEED_LINES,
    FITNESS_DAYS,
    SLEEP_NEED_LINES,
    read_lookup_lines,
)
from pacetally.sources.scratch import scratch_table
from pacetally.sources.warehouse import overwrite_table, read_table

_NIGHTS = f"""(
    SELECT *, min_sleep_hours_per_day - hours_sleep AS hours_short
    FROM {sql.join_first_band(sql.MEMBER_DAYS, sql.SLEEP_BANDS)})"""


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.get_latest_daily_records(FITNESS_DAYS.read(spark, data_dir))


def _read_sleep_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    return guidelines.sleep_needs_by_age(
        read_lookup_lines(spark, SLEEP_NEED_LINES.path(data_dir))
    )


def member_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table of member profiles, with the validity period of each version."""
    table = scratch_table(spark, "member_profiles")
    overwrite_table(members.build_profile_versions(_days(spark, data_dir)), table)
    return read_table(spark, table)


MEMBER_PROFILE_HISTORY_SQL = f"""
SELECT member_id, row_number() OVER history AS version_no, first_name, last_name, gender, birth_date, height,
       record_date AS valid_from, lead(record_date) OVER history AS valid_to
FROM (
    FROM (SELECT *, json_array(first_name, last_name, gender, birth_date, height) AS profile FROM {sql.MEMBER_DAYS})
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY member_id ORDER BY record_date))
WINDOW history AS (PARTITION BY member_id ORDER BY record_date)
"""


def calorie_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's daily intake and exercise with the calorie requirement for their gender and age."""
    calorie_needs = guidelines.calorie_needs_by_age(
        read_lookup_lines(spark, CALORIE_NEED_LINES.path(data_dir))
    )
    return guidelines.compute_calorie_balances(_days(spark, data_dir), calorie_needs)


CALORIE_BALANCE_SQL = f"""
SELECT member_id, record_date, age, sedentary, moderately_active, active,
       calories_consumed - exercise_calories_burned - sedentary AS balance
FROM {sql.join_first_band(sql.MEMBER_DAYS, sql.CALORIE_BANDS, "gender = band_gender")}
"""


def sleep_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per member and month with sleep below, within or above the recommended range for their age."""
    return guidelines.summarize_monthly_sleep(
        _days(spark, data_dir), _read_sleep_needs(spark, data_dir)
    )


SLEEP_ADEQUACY_SQL = f"""
SELECT member_id, date_trunc('month', record_date)::DATE AS month_start,
       count(*) FILTER (hours_short > 0) AS short_days,
       count(*) FILTER (hours_short <= 0 AND hours_sleep <= max_sleep_hours_per_day) AS adequate_days,
       count(*) FILTER (hours_short <= 0 AND hours_sleep > max_sleep_hours_per_day) AS long_days,
       count(*) FILTER (hours_short IS NULL) AS unrated_days,
       sum(greatest(hours_short, 0))::BIGINT AS sleep_debt
FROM {_NIGHTS} GROUP BY ALL
"""


def short_sleep_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days on which a member slept less than recommended."""
    return guidelines.find_short_sleep_streaks(
        _days(spark, data_dir), _read_sleep_needs(spark, data_dir)
    )


SHORT_SLEEP_STREAKS_SQL = f"""
SELECT member_id, min(record_date) AS first_date, max(record_date) AS last_date, count(*) AS streak_days,
       sum(hours_short)::BIGINT AS sleep_debt
FROM (
    SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY member_id ORDER BY record_date) AS streak_no
    FROM (
        SELECT *, record_date - lag(record_date) OVER (PARTITION BY member_id ORDER BY record_date) AS step
        FROM {_NIGHTS} WHERE hours_short > 0))
GROUP BY member_id, streak_no HAVING streak_days >= 3
"""


def cohort_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sleep, intake, exercise and BMI by month, gender and age decade, with subtotals."""
    return members.cohort_rollup(_days(spark, data_dir))


COHORT_HEALTH_ROLLUP_SQL = f"""
SELECT (3 - grouping(month_start) - grouping(gender) - grouping(age_decade))::INTEGER AS depth,
       month_start, gender, age_decade, count(DISTINCT member_id) AS members, count(*) AS member_days,
       avg(hours_sleep) AS mean_sleep, avg(calories_consumed) AS mean_consumed,
       avg(exercise_calories_burned) AS mean_burned,
       avg(703 * weight::DOUBLE / height ^ 2) FILTER (weight > 0 AND height > 0) AS mean_bmi
FROM (
    SELECT *, date_trunc('month', record_date)::DATE AS month_start,
           CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_decade
    FROM {sql.MEMBER_DAYS})
GROUP BY ROLLUP (month_start, gender, age_decade) HAVING count(*) > 0
"""


def member_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sleep, intake, exercise and weight change per member and week."""
    return members.weekly_summaries(_days(spark, data_dir))


MEMBER_WEEKLY_SUMMARY_SQL = f"""
WITH weeks AS (
    SELECT member_id, date_trunc('week', record_date)::DATE AS week_start, count(*) AS days_reported,
           avg(hours_sleep) AS mean_sleep, sum(calories_consumed)::BIGINT AS total_consumed,
           sum(exercise_calories_burned)::BIGINT AS total_burned,
           last(weight ORDER BY record_date) FILTER (weight IS NOT NULL) AS last_weight
    FROM {sql.MEMBER_DAYS} GROUP BY ALL)
SELECT weeks.*, weeks.last_weight - earlier.last_weight AS weight_change
FROM weeks LEFT JOIN weeks AS earlier
    ON earlier.member_id = weeks.member_id AND earlier.week_start = weeks.week_start - 7
"""


def rolling_member_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's rolling averages: 7-day for sleep, intake and exercise, plus 28-day for exercise."""
    return members.rolling_averages(_days(spark, data_dir))


ROLLING_MEMBER_AVERAGES_SQL = f"""
SELECT member_id, record_date, avg(hours_sleep) OVER one_week AS sleep_7d,
       avg(calories_consumed) OVER one_week AS consumed_7d, avg(exercise_calories_burned) OVER one_week AS burned_7d,
       avg(exercise_calories_burned) OVER four_weeks AS burned_28d
FROM {sql.MEMBER_DAYS}
WINDOW one_week AS (PARTITION BY member_id ORDER BY record_date RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (PARTITION BY member_id ORDER BY record_date RANGE INTERVAL 27 DAY PRECEDING)
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a member's device sent no records."""
    return members.find_gaps(_days(spark, data_dir))


REPORTING_GAPS_SQL = f"""
SELECT member_id, record_date + 1 AS gap_start, resumed - 1 AS gap_end, resumed - record_date - 1 AS missing_days
FROM (SELECT *, lead(record_date) OVER (PARTITION BY member_id ORDER BY record_date) AS resumed FROM {sql.RECORDS})
WHERE resumed > record_date + 1
"""


def member_weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's linear weight trend in pounds per week."""
    return members.weight_trends(_days(spark, data_dir))


MEMBER_WEIGHT_TREND_SQL = f"""
SELECT member_id, count(*) AS weigh_ins, arg_min(weight, x) AS first_weight, arg_max(weight, x) AS last_weight,
       7 * (count(*) * sum(x * weight) - sum(x) * sum(weight)) / (count(*) * sum(x * x) - sum(x) * sum(x))
           AS pounds_per_week
FROM (SELECT *, (record_date - DATE '1970-01-01')::HUGEINT AS x FROM {sql.MEMBER_DAYS} WHERE weight > 0)
GROUP BY member_id HAVING weigh_ins >= 2
"""


def unusual_member_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings relative to each member's median, which suggest device faults or health events."""
    return members.find_outlier_readings(_days(spark, data_dir))


UNUSUAL_MEMBER_DAYS_SQL = f"""
WITH readings AS (
    UNPIVOT {sql.MEMBER_DAYS} ON weight, hours_sleep, calories_consumed, exercise_calories_burned
    INTO NAME measure VALUE reading),
centred AS (
    FROM readings JOIN (
        SELECT member_id, measure, median(reading::DOUBLE) AS member_median
        FROM readings GROUP BY ALL HAVING count(*) >= 14) USING (member_id, measure))
SELECT member_id, record_date, measure, reading, member_median, spread
FROM centred JOIN (
    SELECT member_id, measure, median(abs(reading - member_median)) AS spread FROM centred GROUP BY ALL
) USING (member_id, measure)
WHERE abs(reading - member_median) > 5 * greatest(spread, 1)
"""
