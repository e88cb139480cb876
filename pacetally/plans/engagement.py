"""Session, activity and team history queries over the stored game events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pacetally.operators.activity import (
    count_active_users,
    compute_peak_rates,
    compute_retention,
)
from pacetally.operators.sessions import (
    find_sessions,
    mean_session_durations,
    peak_concurrency,
    session_length,
)
from pacetally.operators.stints import find_stints
from pacetally.plans import sql
from pacetally.sources.dataset import read_complete_events

_SESSIONS = sql.sessionize(sql.PLAYS)
_ACTIVE_DAYS = (
    f"(SELECT DISTINCT user_name, event_time::DATE AS event_date FROM {sql.PLAYS})"
)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a five-minute inactivity gap and return session bounds and durations."""
    return find_sessions(read_complete_events(spark, data_dir)).withColumn(
        "duration_minutes", session_length()
    )


USER_SESSIONS_SQL = f"""
SELECT user_name, session_start, session_end, events, {sql.SESSION_MICROS} // 60000000 AS duration_minutes
FROM {_SESSIONS}
"""


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by duration in whole minutes."""
    return (
        user_sessions(spark, data_dir)
        .groupBy("duration_minutes")
        .agg(count("*").alias("sessions"))
    )


SESSION_DURATION_SQL = f"SELECT duration_minutes, count(*) AS sessions FROM ({USER_SESSIONS_SQL}) GROUP BY ALL"


def mean_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration of sessions ending in each 30-minute window, to track engagement over time."""
    return mean_session_durations(find_sessions(read_complete_events(spark, data_dir)))


MEAN_SESSION_DURATION_SQL = f"""
SELECT {sql.time_bucket("session_end - INTERVAL 1 MILLISECOND", 30)} AS window_start,
       count(*) AS sessions, avg(duration_minutes) AS mean_duration
FROM ({USER_SESSIONS_SQL}) GROUP BY ALL
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's peak number of concurrent sessions and when it was first reached, for capacity planning."""
    return peak_concurrency(find_sessions(read_complete_events(spark, data_dir)))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH sessions AS {_SESSIONS},
changes AS (
    SELECT session_start AS moment, 1 AS change FROM sessions
    UNION ALL SELECT session_end, -1 FROM sessions
    UNION ALL SELECT unnest(range(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)), 0 FROM sessions),
levels AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS level FROM changes GROUP BY moment)
SELECT date_trunc('hour', moment) AS window_start, level AS peak_sessions, moment AS peak_at
FROM levels WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY level DESC, moment) = 1
"""


def peak_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's peak event count in a sliding 60-second window, to detect bots by rate rather than score."""
    return compute_peak_rates(read_complete_events(spark, data_dir))


PEAK_CLICK_RATES_SQL = f"""
SELECT user_name, count(*) OVER (PARTITION BY user_name) AS events, rate AS peak_events, event_time AS peak_start
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_name ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS rate
    FROM (SELECT DISTINCT * FROM {sql.PLAYS}))
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY rate DESC, event_time) = 1
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily counts of active, new and retained users, plus active users over the trailing seven days."""
    return count_active_users(read_complete_events(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = f"""
WITH active AS {_ACTIVE_DAYS},
seen AS (
    SELECT today AS event_date, user_name, list(today - event_date) AS days_ago
    FROM active JOIN (SELECT DISTINCT event_date AS today FROM active) ON event_date <= today
    GROUP BY today, user_name)
SELECT event_date, count(*) FILTER (list_min(days_ago) = 0) AS active_users,
       count(*) FILTER (list_max(days_ago) = 0) AS new_users,
       count(*) FILTER (list_has_all(days_ago, [0, 1])) AS retained_users,
       count(*) FILTER (list_min(days_ago) < 7) AS weekly_users
FROM seen GROUP BY event_date
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each cohort of users with the same first active date."""
    return compute_retention(read_complete_events(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH active AS {_ACTIVE_DAYS},
starts AS (
    SELECT user_name, min(event_date) AS cohort_date, count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
    FROM active GROUP BY user_name)
SELECT cohort_date, (event_date - cohort_date)::INTEGER AS day_offset, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM active JOIN starts USING (user_name) GROUP BY cohort_date, day_offset, cohort_size
"""


def team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's team history as sequentially numbered stints, with their time ranges and scores."""
    return find_stints(read_complete_events(spark, data_dir))


TEAM_STINTS_SQL = f"""
SELECT user_name, stint_no, team, min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) AS events, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY user_name ORDER BY event_time, event_id)::BIGINT AS stint_no
    FROM (
        SELECT *, team IS DISTINCT FROM lag(team) OVER (PARTITION BY user_name ORDER BY event_time, event_id) AS moved
        FROM {sql.PLAYS}))
GROUP BY user_name, stint_no, team
"""
