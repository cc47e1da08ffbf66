"""Graph algorithms over players who share matches. Each iteration is materialized to truncate lineage."""

from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from pickwise.operators.joins import HotKeys, is_broadcastable, join_lookup
from pickwise.operators.picks import KNOWN_TEAMS, distinct_matches
from pickwise.operators.relational import exprs
from pickwise.rules import BOT
from pickwise.sources.files import write_parquet
from pickwise.sources.scratch import materialize, scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with an arbitrary `component` label, given undirected edges `a`, `b` with no self-loops.

    Uses randomized contraction: each iteration maps every vertex to the member of its closed neighborhood with
    the lowest hash. The graph shrinks by a constant factor, so even a long chain takes few iterations
    (Bögeholz, Brand and Todor, 2020). `edges` is read several times, so pass a materialized table.
    """
    contractions = []
    while True:
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (vertex, neighbor)"
        )
        representative = expr(
            f"min(struct(xxhash64(neighbor, {len(contractions)}), neighbor)).neighbor AS component"
        )
        mapping = materialize(adjacency.groupBy("vertex").agg(representative), "merges")
        # A vertex representing much of the graph can be an endpoint of most edges, which makes it a hot join key.
        can_broadcast = is_broadcastable(mapping)
        contractions.append((mapping, can_broadcast))
        for endpoint in ("a", "b"):
            relabeled = join_lookup(
                edges,
                mapping.toDF(endpoint, "component"),
                [endpoint],
                small=can_broadcast,
            )
            edges = relabeled.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct(), "edges")
        if edges.isEmpty():
            return _propagate_component_labels(contractions)


def _propagate_component_labels(
    contractions: list[tuple[DataFrame, bool]],
) -> DataFrame:
    """Propagate the final labels back to the original vertices, given each iteration's `(mapping, can_broadcast)`."""
    labels, _ = contractions[-1]
    for (_, can_broadcast), (previous_mapping, _) in pairwise(reversed(contractions)):
        joined = join_lookup(
            previous_mapping,
            labels.toDF("component", "final"),
            ["component"],
            "left",
            can_broadcast,
        )
        labels = joined.selectExpr("vertex", "coalesce(final, component) AS component")
    return labels


def build_teammate_edges(
    matches: DataFrame, min_shared_matches: int = 5, share_denominator: int = 5
) -> DataFrame:
    """Return edges `a < b` between human players who are frequent teammates.

    A pair must share at least `min_shared_matches` matches, and at least `1 / share_denominator` of each player's
    matches. Pairs are generated within each match document, so a very active player adds rows but never a
    larger group.
    """
    humans_sql = f"filter(info.participants, seated -> seated.teamId = team AND seated.puuid <> '{BOT}').puuid"
    pairs = (
        distinct_matches(matches)
        .selectExpr(
            f"transform({KNOWN_TEAMS}, team -> array_distinct({humans_sql})) AS lineups"
        )
        .selectExpr("lineups", "explode_outer(array_distinct(flatten(lineups))) AS a")
        .selectExpr("a", "filter(lineups, lineup -> array_contains(lineup, a)) AS own")
        .selectExpr(
            "a",
            "explode_outer(if(size(own) = 1, own[0], array_distinct(flatten(own)))) AS b",
        )
        .filter("a <= b")
    )
    pair_counts = materialize(
        pairs.groupBy("a", "b").count().filter(f"count >= {min_shared_matches}"),
        "teammates",
    )
    # Self-pairs hold each player's total match count.
    totals = pair_counts.filter("a = b").select("a", "count")
    edges = pair_counts.filter("a < b")
    for endpoint in ("a", "b"):
        edges_with_total = join_lookup(
            edges, totals.toDF(endpoint, "total"), [endpoint]
        )
        edges = edges_with_total.filter(f"count * {share_denominator} >= total").drop(
            "total"
        )
    return edges.select("a", "b")


def premade_groups(edges: DataFrame) -> DataFrame:
    """Return each connected player's `group_id` (the smallest member ID), `group_size` and degree (`links`)."""
    edges = materialize(edges, "links")
    members = materialize(
        connected_components(edges).toDF("player_id", "component"), "members"
    )
    groups = members.groupBy("component").agg(
        *exprs("min(player_id) AS group_id", "count(*) AS group_size")
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS player_id")
        .groupBy("player_id")
        .count()
    )
    joined = join_lookup(members.join(degrees, "player_id"), groups, ["component"])
    return joined.selectExpr(
        "player_id", "group_id", "group_size", "int(count) AS links"
    )


def crawl_distance(match_index: DataFrame, request_counts: DataFrame) -> DataFrame:
    """Compute each human player's distance in `hops`, via shared matches, from the player with the most `requests`.

    Runs a breadth-first search on the bipartite player-match graph, so it never enumerates the player pairs
    within a match. Each level is written as a partition of one table, which keeps the query plan flat at any
    depth. Unreachable players get null.
    """
    spark = match_index.sparkSession
    human_entries = match_index.filter(f"player_id <> '{BOT}'").select(
        "player_id", "match_id"
    )
    edges = materialize(human_entries.distinct(), "listings")
    players = materialize(edges.select("player_id").distinct(), "players")
    seed_player = (
        request_counts.join(players, "player_id")
        .orderBy(desc("requests"), "player_id")
        .limit(1)
    )
    levels_path = scratch_path(spark, "levels")
    frontier = previous_frontier = write_parquet(
        seed_player.select("player_id"), f"{levels_path}/hops=0"
    )
    for hops in count(1):
        if frontier.isEmpty():
            break
        neighbors, edges = _expand_frontier(edges, frontier)
        # Neighbors can only be in the previous, current or next level, so excluding two levels is enough.
        unvisited = neighbors.join(
            frontier.union(previous_frontier).hint("merge"), "player_id", "left_anti"
        )
        previous_frontier = frontier
        frontier = write_parquet(unvisited, f"{levels_path}/hops={hops}")
    return players.join(
        spark.read.schema("player_id string, hops int").parquet(levels_path),
        "player_id",
        "left",
    )


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the players who share a match with `frontier`, and the player-match edges left to search."""
    matches = (
        join_lookup(edges, frontier, ["player_id"], "left_semi")
        .select("match_id")
        .distinct()
    )
    matches = materialize(
        matches.selectExpr("match_id", "true AS is_reached"), "reached-matches"
    )
    if is_broadcastable(matches):
        return (
            edges.join(broadcast(matches), "match_id").select("player_id").distinct(),
            edges,
        )
    # Prune the traversed edges after a large level, so that the remaining iterations are cheap.
    flagged = HotKeys(edges, ["match_id"]).join(edges, matches, "left")
    flagged = materialize(flagged, "listings", "is_reached")
    neighbors = flagged.filter("is_reached").select("player_id").distinct()
    return neighbors, flagged.filter("is_reached IS NULL").drop("is_reached")
