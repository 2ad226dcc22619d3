"""Card co-occurrence and frequent itemset mining.

Players often copy decklists, so the input is first deduplicated into distinct card sets weighted by count.
Combinations are then generated within each row, which avoids self-joining decklists on card.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import after, fingerprint
from deckmeta.operators.relational import lookup_join, union_all
from deckmeta.sources.scratch import materialize


def count_card_sets(decklists: DataFrame) -> DataFrame:
    """Return each distinct, sorted set of ``cards`` with its decklist count in ``lists``."""
    return decklists.groupBy(F.col("cards.card").alias("cards")).agg(
        F.count("*").alias("lists")
    )


def count_lists_per_card(card_sets: DataFrame) -> DataFrame:
    """Count the decklists that contain each ``card``."""
    return (
        card_sets.select(F.explode("cards").alias("card"), "lists")
        .groupBy("card")
        .agg(F.sum("lists").alias("lists"))
    )


def compute_card_slots(card_sets: DataFrame) -> DataFrame:
    """Return each ``card`` of each card set with the set's ``lists`` count and ``slot``, a hash of the other cards."""
    exploded = card_sets.select(
        "cards", "lists", F.explode_outer("cards").alias("card")
    )
    return exploded.select(
        fingerprint(F.array_remove("cards", F.col("card"))).alias("slot"),
        "card",
        "lists",
    )


def count_card_pairs(card_sets: DataFrame) -> DataFrame:
    """Count the decklists containing each pair ``card_a`` < ``card_b``, as ``lists_both``."""
    exploded = card_sets.select("*", F.posexplode("cards").alias("position", "card_a"))
    pairs = exploded.select(
        "card_a",
        F.explode(after(F.col("cards"), F.col("position"))).alias("card_b"),
        "lists",
    )
    return pairs.groupBy("card_a", "card_b").agg(F.sum("lists").alias("lists_both"))


def count_symmetric_pairs(card_sets: DataFrame) -> DataFrame:
    """Return ``count_card_pairs`` in both directions, as ``card``, ``companion`` and ``lists_both``."""
    directions = [
        F.struct(
            F.col(f"card_{a}").alias("card"), F.col(f"card_{b}").alias("companion")
        )
        for a, b in ("ab", "ba")
    ]
    return count_card_pairs(card_sets).select(
        F.inline(F.array(*directions)), "lists_both"
    )


def compute_pair_lift(decklists: DataFrame, min_lists: int = 5) -> DataFrame:
    """Compute lift (observed co-occurrence over that expected under independence) for pairs meeting ``min_lists``."""
    card_sets = materialize(count_card_sets(decklists))
    pairs = count_card_pairs(card_sets).filter(F.col("lists_both") >= min_lists)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            count_lists_per_card(card_sets).toDF(f"card_{side}", f"lists_{side}"),
            [f"card_{side}"],
        )
    total_lists = card_sets.agg(F.sum("lists").cast("double")).scalar()
    marginal_product = F.col("lists_a").cast("double") * F.col("lists_b")
    return pairs.withColumn(
        "lift", F.col("lists_both") * total_lists / marginal_product
    )


def mine_frequent_itemsets(
    decklists: DataFrame,
    min_size: int = 3,
    max_size: int = 5,
    min_lists: int = 5,
    min_percent: int = 1,
) -> DataFrame:
    """Return itemsets of ``min_size`` to ``max_size`` cards whose support meets both ``min_lists`` and ``min_percent``.

    Itemsets grow by one card per iteration (pattern growth; Han, Pei and Yin 2000). MLlib's FPGrowth has no maximum
    itemset size and would enumerate every subset of a popular deck.
    """
    card_sets = materialize(count_card_sets(decklists))
    total_lists = card_sets.agg(F.sum("lists")).first()[0] or 0
    min_support_count = max(min_lists, math.ceil(total_lists * min_percent / 100))
    projections = card_sets.select(
        F.array().cast("array<string>").alias("package"),
        F.col("cards").alias("rest"),
        "lists",
    )
    frequent_dfs = []
    for size in range(1, max_size + 1):
        candidates = projections.select(
            "package", F.explode("rest").alias("card"), "lists"
        )
        support_counts = candidates.groupBy("package", "card").agg(
            F.sum("lists").alias("lists")
        )
        frequent = materialize(
            support_counts.filter(F.col("lists") >= min_support_count)
        )
        if size >= min_size:
            frequent_dfs.append(frequent)
        if size < max_size:
            projections = materialize(_extend_itemsets(projections, frequent))
    cards = F.sort_array(F.array_append("package", F.col("card")))
    itemsets = union_all(frequent_dfs).select(
        cards.alias("cards"), F.size(cards).alias("package_size"), "lists"
    )
    return itemsets.withColumn("support", F.col("lists") / total_lists)


def _extend_itemsets(projections: DataFrame, frequent: DataFrame) -> DataFrame:
    """Extend each prefix (``package``) with every card in its suffix (``rest``) that keeps the itemset frequent.

    Cards are taken in ascending order of support. The remaining suffixes then hold the staples that decklists have in
    common, so most rows merge in the aggregation.
    """
    cards_by_support = F.sort_array(F.collect_list(F.struct("lists", "card")))["card"]
    extensions = frequent.groupBy("package").agg(cards_by_support.alias("extensions"))
    pruned = lookup_join(projections, extensions, ["package"]).withColumn(
        "rest", F.array_intersect("extensions", "rest")
    )
    exploded = pruned.select(
        "package", "rest", "lists", F.posexplode_outer("rest").alias("position", "card")
    )
    extended = exploded.filter(F.col("position") < F.size("rest") - 1).select(
        F.array_append("package", F.col("card")).alias("package"),
        after(F.col("rest"), F.col("position")).alias("rest"),
        "lists",
    )
    return extended.groupBy("package", "rest").agg(F.sum("lists").alias("lists"))
