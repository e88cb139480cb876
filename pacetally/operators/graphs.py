"""Networks of teams and users.

Teammates are never listed in pairs: links run through the team or the user that they share. Every iteration is
written to shared storage, so plans stay short and a lost executor costs one step at most.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    struct,
    when,
)

from pacetally.operators.skew import (
    join_salted,
    with_salt,
    salt_bitmask,
    with_group_aggregates,
)
from pacetally.operators.stints import find_transfers
from pacetally.sources.scratch import Workspace, cut_lineage

DAMPING = 0.85
RANK_ITERATIONS = 20
HUB_DEGREE = 100_000
STEPS_PER_CHECKPOINT = 5
LAYERS_PER_CHECKPOINT = 32


def get_memberships(events: DataFrame) -> DataFrame:
    """The distinct ``(user_name, team)`` pairs."""
    return events.select("user_name", "team").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for undirected links given as two columns. A component's root, its least node, has no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). They never add to the links, and shorten a chain geometrically.
    """
    node = col("node")
    root = col("root")
    least = col("least")
    left, right = links.columns
    edges = links.select(
        greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    current = Workspace(links.sparkSession, "components")
    edges = current.save(edges.where(node != root).distinct())
    while not _is_forest_of_stars(edges):
        neighbours = edges.union(edges.select(root, node))
        around = with_group_aggregates(
            neighbours, ["node"], F.min(root).alias("least"), spread_by="root"
        )
        raised = around.where(root > node).select(
            root.alias("node"), F.least(least, node).alias("root")
        )

        above = with_group_aggregates(
            raised, ["node"], F.min(root).alias("least"), spread_by="root"
        )
        merged = above.select(
            when(root == least, node).otherwise(root).alias("node"), least.alias("root")
        )
        previous = current
        current = Workspace(links.sparkSession, "components")
        edges = current.save(merged.distinct())
        previous.remove()
    return edges


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether each node points to one root at most, and no root points onward."""
    ends = edges.select("node", lit(1).alias("points")).union(
        edges.select("root", lit(0))
    )
    unsettled = ends.groupBy("node").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return not unsettled.agg(bool_or("unsettled")).first()[0]


def team_groups(events: DataFrame) -> DataFrame:
    """Each team's group of teams linked by shared users, named after its least team, and the group's sizes."""
    members = cut_lineage(
        with_group_aggregates(
            get_memberships(events),
            ["user_name"],
            F.min("team").alias("home"),
            spread_by="team",
        )
    )
    roots = connected_components(members.select("team", "home")).withColumnRenamed(
        "node", "team"
    )
    teams = (
        members.groupBy("team")
        .agg(count_if(col("team") == col("home")).alias("users"))
        .join(roots, "team", "left")
        .withColumn("group_name", coalesce("root", "team"))
    )
    sizes = (count("*").alias("group_teams"), F.sum("users").alias("group_users"))
    grouped = with_group_aggregates(teams, ["group_name"], *sizes, spread_by="team")
    return grouped.select("team", "group_name", "group_teams", "group_users")


def distance_to_robots(events: DataFrame, robots: DataFrame) -> DataFrame:
    """Each user's ``hops``, in teammate steps, to the nearest of ``robots``, and the least name at that distance.

    The search runs breadth first over teams, through the few users who played for more than one. It has no limit;
    users whom it doesn't reach get nulls.
    """
    members = with_salt(cut_lineage(get_memberships(events)), "team")
    roamers = (
        members.groupBy("user_name")
        .agg(salt_bitmask(), (count("*") > 1).alias("roams"))
        .where("roams")
    )
    bridges = join_salted(
        members, roamers.withColumn("user_salts", col("salts")), ["user_name"]
    )
    bridges = with_salt(cut_lineage(bridges), "team")
    least_robot = F.min("robot").alias("robot")

    start = (
        members.join(robots, "user_name", "left_semi")
        .groupBy("team")
        .agg(F.min("user_name").alias("robot"))
    )
    frontier = previous = cut_lineage(start.withColumn("hops", lit(1)))
    layers, hops = [frontier], 1
    while not frontier.isEmpty():
        hops += 1
        users = (
            bridges.join(frontier, "team")
            .groupBy("user_name")
            .agg(least_robot, F.max("user_salts").alias("salts"))
        )
        teams = (
            join_salted(bridges, users, ["user_name"]).groupBy("team").agg(least_robot)
        )
        # Links go both ways, so a neighbour that has been reached is in one of the last two layers.
        fresh = teams.join(frontier.union(previous), "team", "left_anti")
        previous = frontier
        frontier = cut_lineage(fresh.withColumn("hops", lit(hops)))
        layers.append(frontier)
        if len(layers) == LAYERS_PER_CHECKPOINT:
            layers = [cut_lineage(reduce(DataFrame.union, layers))]

    route = when(col("hops").isNotNull(), struct("hops", "robot"))
    routes = members.join(reduce(DataFrame.union, layers), "team", "left")
    nearest = routes.groupBy("user_name").agg(F.min(route).alias("route"))
    is_robot = col("is_robot")
    confirmed = robots.select("user_name", lit(True).alias("is_robot")).distinct()
    return nearest.join(confirmed, "user_name", "left").select(
        "user_name",
        when(is_robot, 0).otherwise(col("route.hops")).alias("hops"),
        when(is_robot, col("user_name"))
        .otherwise(col("route.robot"))
        .alias("nearest_robot"),
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = RANK_ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """``(node, rank)``: PageRank over ``(source, target, weight)`` after exactly ``iterations``, from equal values.

    In each iteration, what isn't passed along an edge is shared equally among all nodes. Waiting for that global sum
    would stop the job at every step. But the iteration is linear: if ``wave k`` is what one unit on every node turns
    into after k steps along the edges, the result is a weighted sum of the waves, and the weights follow from the
    waves' totals. So the waves are computed first, several to a job.
    """
    outgoing = (F.sum("weight").alias("out_weight"), count("*").alias("degree"))
    share = (damping * col("weight") / col("out_weight")).alias("share")
    edges = with_group_aggregates(edges, ["source"], *outgoing, spread_by="target")
    shares = cut_lineage(
        edges.select(col("source").alias("node"), "target", share, "degree")
    )
    has_hub = not shares.where(col("degree") > HUB_DEGREE).isEmpty()

    wave = nodes.select("node", lit(1.0).alias("value"))
    saved = []
    unsaved = [wave.withColumn("step", lit(0))]
    for step in range(1, iterations + 1):
        # Adaptive execution splits a hub's edges only if the wave doesn't arrive already partitioned by node.
        passed = shares.join(
            wave.hint("rebalance") if has_hub else wave, "node"
        ).groupBy(col("target").alias("node"))
        wave = passed.agg(F.sum(col("share") * col("value")).alias("value"))
        unsaved.append(wave.withColumn("step", lit(step)))
        if step % STEPS_PER_CHECKPOINT == 0:
            saved.append(cut_lineage(reduce(DataFrame.union, unsaved)))
            wave = saved[-1].where(col("step") == step).drop("step")
            unsaved = []
    waves = reduce(DataFrame.union, saved + unsaved)

    totals = dict(waves.groupBy("step").agg(F.sum("value")).collect())
    weights: list[float] = []
    for _ in range(iterations + 1):
        in_transit = sum(
            weight * totals.get(step, 0.0)
            for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - in_transit) / totals.get(0, 1.0))
    return waves.groupBy("node").agg(
        F.sum(col("value") * get(lit(weights), "step")).alias("rank")
    )


def team_attraction(events: DataFrame) -> DataFrame:
    """Each team's transfers in and out, and ``attraction``, its PageRank in the network of those transfers."""
    moves = cut_lineage(
        find_transfers(events)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    ends = (
        events.select(
            col("team").alias("node"), lit(0).alias("arrived"), lit(0).alias("left")
        )
        .union(moves.select("target", "weight", lit(0)))
        .union(moves.select("source", lit(0), "weight"))
    )
    teams = cut_lineage(
        ends.groupBy("node").agg(
            F.sum("arrived").alias("transfers_in"), F.sum("left").alias("transfers_out")
        )
    )
    ranked = teams.join(page_rank(teams, moves), "node")
    return ranked.withColumnsRenamed({"node": "team", "rank": "attraction"})
