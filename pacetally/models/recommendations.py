"""Recommend teams to users based on player transfers to and from the teams they have played for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, least, lit, struct

from pacetally.operators.ranking import top_n_per_group, with_row_numbers
from pacetally.operators.skew import replicate_rows, with_group_aggregates
from pacetally.operators.stints import find_transfers
from pacetally.sources.scratch import cut_lineage

# An inbound transfer from a team is a weaker signal for recommending it than an outbound transfer to it.
ARRIVAL_WEIGHT = 0.5


def recommend_teams(events: DataFrame, places: int = 3) -> DataFrame:
    """Return ``(user_name, place, team, score, via_team)`` for the top ``places`` teams each user has not played for.

    A team's ``score`` is the user's share of events with one of their teams, ``via_team``, times the ``team_affinity``
    from that team, maximised over the user's teams. Any remaining slots are filled with the teams that have the most
    players, with score 0 and a null ``via_team``.
    """
    user_teams = teams_played(events)
    candidates = candidate_teams(events, user_teams, places)
    score = (col("share") * col("affinity")).alias("score")
    new_teams = (
        candidates.groupBy("user_name", col("target").alias("team"))
        .agg(
            F.max(
                struct(score, (-col("place")).alias("standing"), "via.via_team")
            ).alias("route")
        )
        .join(user_teams, ["user_name", "team"], "left_anti")
        .select("user_name", "team", "route.*")
    )
    top_teams = top_n_per_group(
        new_teams, ["user_name"], [desc("score"), desc("standing"), "team"], places
    )
    return top_teams.select("user_name", "place", "team", "score", "via_team")


def teams_played(events: DataFrame) -> DataFrame:
    """Return ``(user_name, team, events)`` with the per-user totals ``all_events`` and ``teams``."""
    user_teams = events.groupBy("user_name", "team").agg(
        count_distinct("event_id").alias("events")
    )
    totals = (F.sum("events").alias("all_events"), count("*").alias("teams"))
    return cut_lineage(
        with_group_aggregates(user_teams, ["user_name"], *totals, spread_by="team")
    )


def candidate_teams(events: DataFrame, user_teams: DataFrame, places: int) -> DataFrame:
    """Return one row per user, route (source team) and candidate ``target``, with its rank in the route as ``place``.

    A user's top teams are among the first ``places`` unplayed targets of some route. Each route is therefore limited to
    ``places`` plus the user's team count, which avoids an all-pairs comparison of users or teams.
    """
    targets = cut_lineage(_rank_route_targets(events, user_teams))
    routes = _build_user_routes(user_teams).join(
        cut_lineage(targets.groupBy("via").agg(count("*").alias("options"))), "via"
    )
    return replicate_rows(
        routes, least("options", col("teams") + places), "place"
    ).join(targets, ["via", "place"])


def team_affinity(events: DataFrame) -> DataFrame:
    """Return ``(source, target, affinity)``: the smoothed share (below 1) of the source's transfers with the target.

    Each user has a total weight of 1, split over their distinct transfers, so team-switching robots can't dominate.
    """
    weight = (1 / count("*")).alias("vote")
    transfers = with_group_aggregates(
        find_transfers(events).distinct(), ["user_name"], weight, spread_by="target"
    )
    outbound = transfers.select("source", "target", "vote")
    bidirectional = outbound.union(
        transfers.select("target", "source", ARRIVAL_WEIGHT * col("vote"))
    )
    # Sum as decimals so that equal weights tie regardless of row order.
    edges = bidirectional.groupBy("source", "target").agg(
        F.sum(col("vote").cast("decimal(10,9)")).alias("votes")
    )
    edges = with_group_aggregates(
        cut_lineage(edges),
        ["source"],
        F.sum("votes").alias("total"),
        spread_by="target",
    )
    affinity = col("votes").cast("double") / (col("total").cast("double") + 1)
    return edges.select("source", "target", affinity.alias("affinity"))


def _build_user_routes(user_teams: DataFrame) -> DataFrame:
    """Return each user's teams with their event ``share``, plus a null-team route. ``via`` is a null-safe join key."""
    shares = user_teams.select(
        "user_name", "teams", "team", (col("events") / col("all_events")).alias("share")
    )
    routes = shares.union(
        user_teams.select("user_name", "teams", lit(None), lit(0.0)).distinct()
    )
    return routes.withColumn("via", struct(col("team").alias("via_team")))


def _rank_route_targets(events: DataFrame, user_teams: DataFrame) -> DataFrame:
    """Rank each route's target teams by affinity. The null-team fallback route ranks all teams, largest first."""
    sizes = user_teams.groupBy(col("team").alias("target")).agg(
        count("*").alias("players")
    )
    targets = team_affinity(events).unionByName(
        sizes.withColumn("affinity", lit(0.0)), allowMissingColumns=True
    )
    targets = targets.withColumn("via", struct(col("source").alias("via_team"))).drop(
        "source"
    )
    return with_row_numbers(
        targets, ["via"], [desc("affinity"), desc("players"), "target"]
    ).drop("players")
