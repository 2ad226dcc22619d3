"""Card substitutes inferred from observed player swaps and card co-occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.analytics.synergies import (
    count_lists_per_card,
    count_card_sets,
    count_symmetric_pairs,
    compute_card_slots,
)
from deckmeta.operators.relational import first_per_key, lookup_join, union_all
from deckmeta.sources.scratch import materialize, materialize_all

# The kinds of evidence for a substitute, strongest first.
SUBSTITUTE_BASES = ["swap", "company", "popularity"]


def find_card_substitutes(decklists: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` substitutes for every played card, each with its ``basis`` and a ``score`` from 0 to 1.

    Observed swaps rank first. Cards with too few swaps fall back to co-occurrence similarity with all other cards,
    and any remaining ranks are filled with the most played cards.
    """
    card_sets = materialize(count_card_sets(decklists))
    swaps, card_counts = materialize_all(
        _score_by_swaps(card_sets), count_lists_per_card(card_sets)
    )
    covered_cards = swaps.groupBy("card").count().filter(F.col("count") >= top_k)
    uncovered_cards = materialize(
        card_counts.select("card").join(covered_cards, "card", "left_anti")
    )
    scores_by_basis = (
        swaps,
        _score_by_cooccurrence(uncovered_cards, card_sets, card_counts),
        _score_by_popularity(uncovered_cards, card_sets, card_counts, top_k + 1),
    )
    candidates = union_all(
        df.withColumn("basis", F.lit(basis)) for basis, df in enumerate(scores_by_basis)
    )
    deduplicated = first_per_key(
        candidates.filter(F.col("card") != F.col("substitute")),
        ["card", "substitute"],
        "basis",
    )
    rank = F.row_number().over(
        Window.partitionBy("card").orderBy("basis", F.desc("score"), "substitute")
    )
    ranked = deduplicated.select(
        "card",
        rank.alias("substitute_rank"),
        "substitute",
        F.lit(SUBSTITUTE_BASES)[F.col("basis")].alias("basis"),
        "score",
    )
    return ranked.filter(F.col("substitute_rank") <= top_k)


def _score_by_swaps(card_sets: DataFrame) -> DataFrame:
    """Score cards that fill the same slot, where a slot is a card set with one card removed.

    Sample a decklist containing the card, then any decklist with the same slot. The score is the probability that the
    substitute fills that slot, given that a different card fills it.
    """
    # A slot has one row per card that fills it regardless of popularity, so the catalog size bounds this window.
    slot_window = Window.partitionBy("high", "low")
    shares = compute_card_slots(card_sets).select("slot.*", "card", "lists")
    shares = shares.withColumn(
        "share", F.col("lists") / F.sum("lists").over(slot_window)
    ).filter(F.col("share") < 1)
    candidates = F.collect_list(
        F.struct(F.col("card").alias("substitute"), "share")
    ).over(slot_window)
    weights = (
        shares.select("card", "lists", candidates.alias("options"))
        .select("card", "lists", F.inline("options"))
        .filter(F.col("card") != F.col("substitute"))
        .groupBy("card", "substitute")
        .agg(_rounded_sum(F.col("lists") * F.col("share")).alias("weight"))
    )
    score = F.col("weight") / F.sum("weight").over(Window.partitionBy("card"))
    return weights.select("card", "substitute", score.alias("score"))


def _score_by_cooccurrence(
    cards: DataFrame, card_sets: DataFrame, card_counts: DataFrame
) -> DataFrame:
    """Score card pairs by the cosine similarity of their co-occurrence vectors.

    The score is discounted by the share of the card's decklists that already contain the substitute. Staples co-occur
    with everything, so companion cards are downweighted by popularity.
    """
    pair_counts = materialize(count_symmetric_pairs(card_sets))
    weighted = lookup_join(
        pair_counts, card_counts.toDF("companion", "lists"), ["companion"]
    ).withColumn("weight", F.col("lists_both") / F.sqrt("lists"))
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("card")))
    vectors = materialize(
        weighted.select("card", "companion", (F.col("weight") / norm).alias("weight"))
    )
    similarities = (
        vectors.join(cards, "card")
        .join(vectors.toDF("substitute", "companion", "other_weight"), "companion")
        .groupBy("card", "substitute")
        .agg(_rounded_sum(F.col("weight") * F.col("other_weight")).alias("cosine"))
    )
    overlaps = pair_counts.join(card_counts, "card").withColumnRenamed(
        "companion", "substitute"
    )
    overlap_discount = 1 - F.coalesce(F.col("lists_both") / F.col("lists"), F.lit(0))
    scored = similarities.join(overlaps, ["card", "substitute"], "left").withColumn(
        "score", F.col("cosine") * overlap_discount
    )
    return scored.filter(F.col("score") > 0).select("card", "substitute", "score")


def _score_by_popularity(
    cards: DataFrame, card_sets: DataFrame, card_counts: DataFrame, top_k: int
) -> DataFrame:
    """Pair every card with the ``top_k`` most played cards, scored by their share of all decklists."""
    share = F.col("lists") / card_sets.agg(F.sum("lists")).scalar()
    top_cards = (
        card_counts.orderBy(F.desc("lists"), "card")
        .limit(top_k)
        .select("card", share)
        .toDF("substitute", "score")
    )
    candidates = cards.withColumn(
        "offers", top_cards.agg(F.collect_list(F.struct("*"))).scalar()
    )
    return candidates.select("card", F.inline("offers"))


def _rounded_sum(values: Column) -> Column:
    """Sum and round the values so that floating-point summation order does not affect tie-breaking."""
    return F.round(F.sum(values), 6)
