"""Model training and prediction on the stored game events and fitness records."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacetally.models.churn import score_churn
from pacetally.models.exercise import forecast_exercise
from pacetally.models.intake import fit_least_squares
from pacetally.models.recommendations import recommend_teams
from pacetally.models.robots import score_robots
from pacetally.models.segments import segment_members
from pacetally.models.traffic import forecast_traffic
from pacetally.operators.members import get_latest_daily_records
from pacetally.sources.dataset import (
    FITNESS_DAYS,
    GAME_EVENTS,
    PLAYER_LABELS,
    read_complete_events,
)

CHURN_CUTOFF = datetime(2025, 11, 6, tzinfo=UTC)
TRAFFIC_CUTOFF = datetime(2025, 11, 8, tzinfo=UTC)
EXERCISE_CUTOFF = date(2025, 10, 1)
INTAKE_PREDICTORS = ["height", "weight", "hours_sleep", "exercise_calories_burned"]


def robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's likelihood of being a bot from their gameplay, training on labels outside the holdout set."""
    training_labels = PLAYER_LABELS.read(spark, data_dir).where(~col("held_out"))
    return score_robots(read_complete_events(spark, data_dir), training_labels)


def player_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of churn, defined as not playing in the four days after the cutoff."""
    return score_churn(read_complete_events(spark, data_dir), CHURN_CUTOFF)


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly event counts for the two days after the cutoff."""
    return forecast_traffic(GAME_EVENTS.read(spark, data_dir), TRAFFIC_CUTOFF)


def team_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new teams per user, based on the transfers of users who played for the same teams."""
    return recommend_teams(read_complete_events(spark, data_dir))


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into four segments by their mean sleep, intake and exercise."""
    return segment_members(get_latest_daily_records(FITNESS_DAYS.read(spark, data_dir)))


def calorie_intake_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily calorie intake on height, weight, sleep and exercise across all members."""
    fit = fit_least_squares(
        get_latest_daily_records(FITNESS_DAYS.read(spark, data_dir)),
        "calories_consumed",
        INTAKE_PREDICTORS,
    )
    return fit.withColumnRenamed("rows", "member_days")


def exercise_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each member's daily exercise calories for the 14 days starting at the cutoff, for goal setting."""
    return forecast_exercise(
        get_latest_daily_records(FITNESS_DAYS.read(spark, data_dir)), EXERCISE_CUTOFF
    )
