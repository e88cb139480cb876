"""Compare graph queries with reference implementations of breadth-first search and PageRank power iteration."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from pacetally.operators import graphs
from pacetally.plans import networks, sql
from tests.support import assert_rows_equal, create_df, run_sql, collect_sorted_rows

MEMBERS_SCHEMA = "user_name string, team string"


def load_team_memberships(data_dir):
    teams_by_user = defaultdict(set)
    users_by_team = defaultdict(set)
    for user, team in collect_sorted_rows(
        run_sql(data_dir, f"SELECT DISTINCT user_name, team FROM {sql.PLAYS}")
    ):
        teams_by_user[user].add(team)
        users_by_team[team].add(user)
    return teams_by_user, users_by_team


def shortest_path_lengths(source, adjacency, reverse_adjacency):
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = (
            set().union(
                *(
                    reverse_adjacency[node]
                    for node in set().union(*map(adjacency.get, frontier))
                )
            )
            - distances.keys()
        )
    return distances


def test_team_groups(spark, data_dir):
    teams_by_user, users_by_team = load_team_memberships(data_dir)
    components = {
        team: shortest_path_lengths(team, users_by_team, teams_by_user)
        for team in users_by_team
    }
    expected = [
        (
            team,
            min(component),
            len(component),
            len(set().union(*map(users_by_team.get, component))),
        )
        for team, component in components.items()
    ]
    assert_rows_equal(networks.linked_team_groups(spark, data_dir), expected)


def test_each_long_chain_forms_one_connected_component(spark):
    ascending = list(range(150))
    shuffled = random.Random(1).sample(range(1000, 1150), 150)
    edges_df = create_df(
        spark,
        [*pairwise(ascending), *pairwise(shuffled), (7000, 7000)],
        "left int, right int",
    )
    expected = [
        (node, min(chain))
        for chain in (ascending, shuffled)
        for node in chain
        if node != min(chain)
    ]
    assert_rows_equal(graphs.connected_components(edges_df), expected)


def test_robot_proximity(spark, data_dir):
    teams_by_user, users_by_team = load_team_memberships(data_dir)
    robots = [
        user
        for (user,) in collect_sorted_rows(
            run_sql(data_dir, "SELECT user_name FROM player_labels WHERE is_robot")
        )
    ]
    hops_by_robot = {
        robot: shortest_path_lengths(robot, teams_by_user, users_by_team)
        for robot in robots
        if robot in teams_by_user
    }
    expected = [
        (
            user,
            *min(
                (
                    (hops[user], robot)
                    for robot, hops in hops_by_robot.items()
                    if user in hops
                ),
                default=(None, None),
            ),
        )
        for user in teams_by_user
    ]
    assert_rows_equal(networks.robot_proximity(spark, data_dir), expected)


def test_bfs_traverses_entire_chain_across_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LAYERS_PER_CHECKPOINT", 4)
    memberships = [
        (f"user{i}", f"team{i + offset}") for i in range(10) for offset in (0, 1)
    ]
    distances_df = graphs.distance_to_robots(
        create_df(spark, memberships, MEMBERS_SCHEMA),
        create_df(spark, [("user0",)], "user_name string"),
    )
    assert_rows_equal(distances_df, [(f"user{i}", i, "user0") for i in range(10)])


def test_transfer_rank(spark, data_dir, monkeypatch):
    monkeypatch.setattr(graphs, "HUB_DEGREE", 7)
    plays = collect_sorted_rows(
        run_sql(
            data_dir,
            f"SELECT DISTINCT user_name, event_time, event_id, team FROM {sql.PLAYS}",
        )
    )
    transfers = [
        (prev[3], curr[3])
        for prev, curr in pairwise(plays)
        if prev[0] == curr[0] and prev[3] != curr[3]
    ]
    teams = {play[3] for play in plays}
    out_degree = Counter(source for source, _ in transfers)
    in_degree = Counter(target for _, target in transfers)
    ranks = {team: 1 / len(teams) for team in teams}
    for _ in range(20):
        dangling_mass = sum(ranks[team] for team in teams if not out_degree[team])
        contributions = {team: dangling_mass / len(teams) for team in teams}
        for source, target in transfers:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams}
    expected = [
        (team, in_degree[team], out_degree[team], ranks[team]) for team in teams
    ]
    assert_rows_equal(networks.team_transfer_rank(spark, data_dir), expected)
