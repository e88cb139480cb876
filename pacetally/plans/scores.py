"""Score aggregation, spam detection and rankings over the stored game events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pacetally.operators.lateness import reconcile
from pacetally.operators.scores import (
    rank_users,
    compute_daily_standings,
    top_players,
    top_teams,
    total_scores,
)
from pacetally.operators.spam import (
    clean_team_scores,
    find_spammers,
    flag_spam_events,
    mean_user_totals,
    find_repeat_spammers,
)
from pacetally.operators.thresholds import find_threshold_crossings
from pacetally.plans import sql
from pacetally.sources.dataset import read_complete_events


def sum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time total score for each team and each user."""
    events = read_complete_events(spark, data_dir)
    team_totals, user_totals = (
        total_scores(events, lit(field).alias("field"), col(name_col).alias("name"))
        for field, name_col in (("team", "team"), ("user", "user_name"))
    )
    return team_totals.union(user_totals)


SUM_SCORES_SQL = f"""
SELECT 'team' AS field, team AS name, sum(score)::BIGINT AS total_score FROM {sql.PLAYS} GROUP BY team
UNION ALL SELECT 'user', user_name, sum(score)::BIGINT FROM {sql.PLAYS} GROUP BY user_name
"""


def mean_user_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean user total per hour, which is the baseline for spam detection."""
    return mean_user_totals(read_complete_events(spark, data_dir))


MEAN_USER_TOTAL_SQL = f"""
SELECT window_start, count(*) AS users, avg(total) AS mean_total
FROM (SELECT window_start, user_name, sum(score) AS total FROM {sql.PLAYS} GROUP BY ALL)
GROUP BY window_start
"""


def spammy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots: users whose hourly total exceeds 2.5 times that hour's mean."""
    return find_spammers(read_complete_events(spark, data_dir))


SPAMMY_USERS_SQL = f"SELECT * FROM {sql.hourly_spammers(sql.PLAYS)}"


def team_scores_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly team scores, excluding events from users flagged as spammers in that hour."""
    return clean_team_scores(flag_spam_events(read_complete_events(spark, data_dir)))


TEAM_SCORES_WITHOUT_SPAM_SQL = f"SELECT * FROM {sql.clean_scores_of(sql.PLAYS)}"


def top_teams_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three teams per hour (the prize winners), excluding spammers. Ties share a rank."""
    return top_teams(team_scores_without_spam(spark, data_dir))


TOP_TEAMS_PER_HOUR_SQL = f"""
SELECT *, rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS place
FROM {sql.clean_scores_of(sql.PLAYS)} QUALIFY place <= 3
"""


def repeat_spammers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users flagged as spammers in at least two hourly windows, with their team counts, for moderator review."""
    return find_repeat_spammers(flag_spam_events(read_complete_events(spark, data_dir)))


REPEAT_SPAMMERS_SQL = f"""
SELECT * FROM (
    SELECT user_name, count(*) AS spam_hours, sum(total_score)::BIGINT AS spam_score,
           min(window_start) AS first_flagged, max(window_start) AS last_flagged
    FROM {sql.hourly_spammers(sql.PLAYS)} GROUP BY user_name HAVING spam_hours >= 2)
JOIN (
    SELECT user_name, count(DISTINCT window_start) AS active_hours, count(DISTINCT team) AS teams
    FROM {sql.PLAYS} GROUP BY user_name) USING (user_name)
"""


def team_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events at which a team's running total, in event-time order, crossed another multiple of 5000."""
    return find_threshold_crossings(
        read_complete_events(spark, data_dir), ["team"], "event_time"
    )


TEAM_THRESHOLD_CROSSINGS_SQL = f"""
SELECT team, event_id, event_time, total_score FROM {sql.crossings_of(sql.PLAYS, "team", "event_time", 5000)}
"""


def reconcile_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live hourly team totals that differ from a batch recomputation because of dropped or duplicate events."""
    return reconcile(read_complete_events(spark, data_dir))


RECONCILE_LEADERBOARD_SQL = f"""
SELECT window_start, team,
       coalesce(sum(score) FILTER (NOT dropped), 0)::BIGINT AS live_score,
       sum(score) FILTER (original)::BIGINT AS true_score,
       coalesce(sum(score) FILTER (original AND dropped), 0)::BIGINT AS dropped_score,
       coalesce(sum(score) FILTER (NOT original AND NOT dropped), 0)::BIGINT AS repeated_score
FROM (
    SELECT *, received_at >= window_start + INTERVAL 3 HOUR AS dropped,
           row_number() OVER (PARTITION BY event_id) = 1 AS original
    FROM {sql.PLAYS})
GROUP BY window_start, team HAVING live_score <> true_score
"""


def top_players_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top five scorers and their share of the team total."""
    return top_players(read_complete_events(spark, data_dir))


TOP_PLAYERS_PER_TEAM_SQL = f"""
SELECT team, row_number() OVER (PARTITION BY team ORDER BY total_score DESC, user_name) AS place,
       user_name, total_score,
       CASE WHEN sum(total_score) OVER whole > 0 THEN total_score / sum(total_score) OVER whole END AS team_share
FROM (SELECT team, user_name, sum(score)::BIGINT AS total_score FROM {sql.PLAYS} GROUP BY ALL)
WINDOW whole AS (PARTITION BY team)
QUALIFY place <= 5
"""


def global_user_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's all-time rank, the fraction of users below them and the gap to the next higher total."""
    return rank_users(read_complete_events(spark, data_dir))


GLOBAL_USER_RANKS_SQL = f"""
SELECT user_name, total_score, rank() OVER (ORDER BY total_score DESC) AS place,
       (rank() OVER (ORDER BY total_score) - 1) / count(*) OVER () AS share_below,
       min(total_score) OVER (ORDER BY total_score RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - total_score
           AS points_behind
FROM (SELECT user_name, sum(score)::BIGINT AS total_score FROM {sql.PLAYS} GROUP BY user_name)
"""


def daily_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season standings after each local day: every team's running total, rank and rank change."""
    return compute_daily_standings(read_complete_events(spark, data_dir))


DAILY_TEAM_STANDINGS_SQL = f"""
WITH played AS (
    SELECT {sql.to_local_time("event_time")}::DATE AS played_on, team, sum(score) AS score FROM {sql.PLAYS} GROUP BY ALL),
totals AS (
    SELECT play_date, team, coalesce(sum(score) FILTER (played_on = play_date), 0)::BIGINT AS day_score,
           sum(score)::BIGINT AS total_score
    FROM played JOIN (SELECT DISTINCT played_on AS play_date FROM played) ON played_on <= play_date
    GROUP BY play_date, team)
SELECT *, lag(place) OVER (PARTITION BY team ORDER BY play_date) - place AS places_gained
FROM (SELECT *, rank() OVER (PARTITION BY play_date ORDER BY total_score DESC) AS place FROM totals)
"""
