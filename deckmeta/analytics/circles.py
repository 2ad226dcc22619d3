"""Connected components ("circles") of the graph of players linked by matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import after
from deckmeta.operators.graph import connected_components
from deckmeta.operators.outcomes import Matches
from deckmeta.operators.relational import lookup_join, with_group_totals
from deckmeta.sources.scratch import materialize

# The two halves of a 128-bit hash of the set of oversized matches that a player took part in.
_ATTENDANCE_HASH_COLUMNS = ["high", "low"]


def find_player_components(matches: Matches, block_size: int = 1_000) -> DataFrame:
    """Return each player's component id (its smallest player id), component size and distinct ``opponents`` count.

    Only regular matches, which have few players, are expanded into all pairs. Oversized matches (``matches.crowds``)
    use star edges that connect every player to a single representative.
    """
    pair_edges = materialize(_build_opponent_edges(matches.seated))
    if matches.crowds is None:
        edges = pair_edges
        opponent_counts = _count_edge_opponents(pair_edges)
    else:
        oversized_matches = materialize(matches.crowds.select("match_id", "player_id"))
        star_edges = with_group_totals(
            oversized_matches, ["match_id"], F.min("player_id").alias("a")
        )
        edges = pair_edges.unionByName(
            star_edges.select("a", F.col("player_id").alias("b"))
        )
        opponent_counts = _count_all_opponents(
            pair_edges, oversized_matches, block_size
        )

    players = materialize(
        opponent_counts.groupBy("player_id")
        .agg(F.sum("opponents").alias("opponents"))
        .join(
            connected_components(edges).withColumnRenamed("node", "player_id"),
            "player_id",
        )
    )
    components = with_group_totals(
        players,
        ["component"],
        F.min("player_id").alias("circle_id"),
        F.count("*").alias("circle_size"),
    )
    return components.select("player_id", "circle_id", "circle_size", "opponents")


def _build_opponent_edges(regular_matches: DataFrame) -> DataFrame:
    """Return distinct edges ``a`` < ``b`` between players in a regular match. Single-player matches give self-loops."""
    matches = regular_matches.select(F.col("seats.player_id").alias("players"))
    exploded = matches.select("players", F.posexplode("players").alias("position", "a"))
    neighbors = F.when(F.size("players") == 1, F.col("players")).otherwise(
        after(F.col("players"), F.col("position"))
    )
    return exploded.select("a", F.explode(neighbors).alias("b")).distinct()


def _count_edge_opponents(edges: DataFrame) -> DataFrame:
    """Return partial ``opponents`` counts that sum, per ``player_id``, to the node degree excluding self-loops."""
    opponents = (F.col("a") != F.col("b")).cast("long")
    return edges.select(
        F.explode(F.array("a", "b")).alias("player_id"), opponents.alias("opponents")
    )


def _count_all_opponents(
    edges: DataFrame, oversized_matches: DataFrame, block_size: int
) -> DataFrame:
    """Return partial distinct-opponent counts across both regular and oversized matches.

    Players in the same set of oversized matches have the same opponent count there, so it is computed once per
    equivalence class. An edge adds an opponent only if its two players share no oversized match.
    """
    hash_cols = [
        F.bit_xor(F.xxhash64(F.lit(seed), "match_id")).alias(name)
        for seed, name in enumerate(_ATTENDANCE_HASH_COLUMNS)
    ]
    player_hashes = materialize(oversized_matches.groupBy("player_id").agg(*hash_cols))
    classes = player_hashes.groupBy(*_ATTENDANCE_HASH_COLUMNS).agg(
        F.count("*").alias("players"), F.min("player_id").alias("example")
    )
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()))
    match_classes = oversized_matches.join(
        classes, F.col("player_id") == F.col("example")
    ).select("match_id", "class", "players")
    cooccurrences = pair_cooccurring_classes(materialize(match_classes), block_size)
    class_pairs = materialize(
        cooccurrences.select("class_a", "class_b", "players_b").distinct()
    )
    per_class = class_pairs.groupBy(F.col("class_a").alias("class")).agg(
        (F.sum("players_b") - 1).alias("opponents")
    )

    members = player_hashes.join(classes, _ATTENDANCE_HASH_COLUMNS).select(
        "player_id", "class"
    )
    for endpoint in "ab":
        edges = lookup_join(
            edges, members.toDF(endpoint, f"class_{endpoint}"), [endpoint], "left"
        )
    uncounted_edges = edges.join(class_pairs, ["class_a", "class_b"], "left_anti")
    return (
        lookup_join(members, per_class, ["class"])
        .drop("class")
        .unionByName(_count_edge_opponents(uncounted_edges))
    )


def pair_cooccurring_classes(match_classes: DataFrame, block_size: int) -> DataFrame:
    """Pair the classes in each oversized match with a blocked self-join, limiting each join key to two blocks."""
    blocked = with_group_totals(
        match_classes, ["match_id"], F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("class"), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = blocked.select("match_id", block_id, all_block_ids, "class").toDF(
        "match_id", "block_a", "block_b", "class_a"
    )
    right = blocked.select("match_id", all_block_ids, block_id, "class", "players")
    join_keys = left.columns[:3]
    return left.join(
        right.toDF(*join_keys, "class_b", "players_b").hint("shuffle_hash"), join_keys
    )
