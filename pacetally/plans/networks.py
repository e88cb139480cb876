"""Graph analysis of teams and users in the stored game events."""

from pyspark.sql import DataFrame, SparkSession

from pacetally.operators.graphs import distance_to_robots, team_attraction, team_groups
from pacetally.sources.dataset import PLAYER_LABELS, read_complete_events


def linked_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of teams linked by shared users, to detect rings of team-hopping accounts."""
    return team_groups(read_complete_events(spark, data_dir))


def robot_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance to a confirmed bot in the teammate graph, to prioritize moderation."""
    return distance_to_robots(
        read_complete_events(spark, data_dir),
        PLAYER_LABELS.read(spark, data_dir).where("is_robot"),
    )


def team_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over user transfers to measure how strongly each team attracts users from other teams."""
    return team_attraction(read_complete_events(spark, data_dir))
