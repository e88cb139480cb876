"""Score totals and leaderboards."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    row_number,
    sequence,
    when,
)

from pacetally.functions.times import GAME_TIMEZONE, HOUR, local_date, window_start
from pacetally.operators.ranking import top_n_per_group, with_ranks
from pacetally.sources.scratch import cut_lineage


def total_scores(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``score`` by ``keys`` into a 64-bit ``total_score``."""
    return events.groupBy(*keys).agg(F.sum("score").alias("total_score"))


def windowed_scores(events: DataFrame, *keys: str, size: timedelta = HOUR) -> DataFrame:
    """Sum scores by tumbling ``event_time`` window and ``keys``."""
    return total_scores(events, window_start("event_time", size), *keys)


def event_score_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count (``events``) and the summed score (``total_score``)."""
    return [count("*").alias("events"), F.sum("score").alias("total_score")]


def top_teams(team_scores: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` teams per ``window_start``. Tied teams share a rank and are all kept."""
    return top_n_per_group(
        team_scores, ["window_start"], [desc("total_score")], n, share_ties=True
    )


def top_players(events: DataFrame, n: int = 5) -> DataFrame:
    """Return each team's top ``n`` scorers, with their share of the team total if that total is positive."""
    player_totals = total_scores(events, "team", "user_name")
    team_totals = player_totals.groupBy("team").agg(
        F.sum("total_score").alias("team_total")
    )
    top = top_n_per_group(
        player_totals, ["team"], [desc("total_score"), "user_name"], n
    )
    share = when(col("team_total") > 0, col("total_score") / col("team_total"))
    return top.join(team_totals, "team").select(
        "team", "place", "user_name", "total_score", share.alias("team_share")
    )


def rank_users(events: DataFrame) -> DataFrame:
    """Return each user's all-time rank, the share of users below them and the gap to the next higher total."""
    return with_ranks(
        total_scores(events, "user_name"), [], "total_score", "user_name"
    ).select(
        "user_name",
        "total_score",
        "place",
        (col("below") / col("entrants")).alias("share_below"),
        (col("next_higher") - col("total_score")).alias("points_behind"),
    )


def compute_daily_standings(
    events: DataFrame, timezone: str = GAME_TIMEZONE
) -> DataFrame:
    """Return the standings after each local day of play, including every team that has played so far."""
    daily_scores = cut_lineage(
        total_scores(
            events, local_date("event_time", timezone).alias("play_date"), "team"
        )
    )
    standings = with_ranks(
        cut_lineage(_running_totals(daily_scores)), ["play_date"], "total_score", "team"
    )
    rank_gain = lag("place").over(
        Window.partitionBy("team").orderBy("play_date")
    ) - col("place")
    return standings.select(
        "play_date",
        "team",
        "day_score",
        "total_score",
        "place",
        rank_gain.alias("places_gained"),
    )


def _running_totals(daily_scores: DataFrame) -> DataFrame:
    """Return each team's cumulative score per play date, forward-filled over dates when the team didn't play."""
    # One row per date, so the unpartitioned windows stay small regardless of event volume.
    calendar = (
        daily_scores.select("play_date")
        .distinct()
        .withColumn("day_no", row_number().over(Window.orderBy("play_date")))
        .withColumn("season_days", count("*").over(Window.partitionBy()))
    )
    team_window = Window.partitionBy("team").orderBy("day_no")
    day_ranges = daily_scores.join(calendar, "play_date").select(
        "team",
        col("day_no").alias("played_on"),
        coalesce(lead("day_no").over(team_window) - 1, "season_days").alias("until"),
        col("total_score").alias("day_score"),
        F.sum("total_score").over(team_window).alias("total_score"),
    )
    filled = day_ranges.withColumn("day_no", explode(sequence("played_on", "until")))
    day_score = when(col("day_no") == col("played_on"), col("day_score")).otherwise(0)
    return filled.join(calendar, "day_no").select(
        "play_date", "team", day_score.alias("day_score"), "total_score"
    )
