"""Card recommendations for completing a decklist. Counts stay in DataFrames to scale to any catalog size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.analytics.synergies import (
    count_lists_per_card,
    count_card_sets,
    count_symmetric_pairs,
    compute_card_slots,
)
from deckmeta.functions.arrays import collect_in_order, fingerprint
from deckmeta.functions.scores import wilson_lower_bound
from deckmeta.operators.relational import lookup_join
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize, materialize_all


def suggest_cards(
    decklists: DataFrame, training: DataFrame, top_k: int = 3
) -> DataFrame:
    """Add ``suggestions``: the ``top_k`` cards to add to ``cards`` (a sorted array of names), best first.

    Cards that complete the set to an exact match in ``training`` rank first. Next come association rule votes, where
    each card in the set votes for its ``top_k`` best companions not already in the set. The most played cards rank
    last. Ties are broken by name in ascending order.
    """
    training_sets, query_sets = materialize_all(
        count_card_sets(training), decklists.select("cards").distinct()
    )
    query_sets = query_sets.withColumn("slot", fingerprint(F.col("cards")))
    card_counts = materialize(count_lists_per_card(training_sets))
    completions = (
        compute_card_slots(training_sets)
        .join(query_sets, "slot", "left_semi")
        .withColumnRenamed("card", "companion")
    )

    # A set of n cards contains at most n of a card's companions, so rules ranked beyond n + top_k can be pruned.
    max_rank = F.size("cards") + top_k
    rank = F.row_number().over(
        Window.partitionBy("card").orderBy(F.desc("weight"), "companion")
    )
    rules = (
        _mine_association_rules(training_sets, card_counts)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= query_sets.agg(F.max(max_rank)).scalar())
    )
    rules_by_card = rules.groupBy("card").agg(
        collect_in_order(F.col("rank"), F.struct("companion", "weight")).alias("rules")
    )
    query_cards = query_sets.withColumn(
        "card", F.explode(F.array_append("cards", F.lit(None).cast("string")))
    )
    applicable_rules = F.filter(
        F.slice("rules", 1, max_rank),
        lambda rule: ~F.array_contains("cards", rule["companion"]),
    )
    votes = lookup_join(query_cards, materialize(rules_by_card), ["card"]).select(
        "slot", "card", F.inline(F.slice(applicable_rules, 1, top_k))
    )

    scores = (
        F.sum("lists"),
        F.sum(F.when(F.col("card").isNotNull(), F.col("weight"))),
        F.sum("weight"),
    )
    sort_key = F.array(*(-F.coalesce(score, F.lit(0)) for score in scores)).alias(
        "demerit"
    )
    scored = (
        votes.unionByName(completions, allowMissingColumns=True)
        .groupBy("slot", "companion")
        .agg(sort_key)
    )
    ranked_cards = collect_in_order(F.col("demerit"), F.col("companion"))
    suggestions = scored.groupBy("slot").agg(
        F.slice(ranked_cards, 1, top_k).alias("suggestions")
    )
    joined = lookup_join(
        decklists.withColumn("slot", fingerprint(F.col("cards"))),
        suggestions,
        ["slot"],
        "left",
    )
    return joined.select(
        *decklists.columns, F.coalesce("suggestions", F.array()).alias("suggestions")
    )


def recommend_hidden_cards(decklists: DataFrame) -> DataFrame:
    """Hide one card per decklist and suggest three from the remaining cards, for leave-one-out evaluation.

    Trains on decklists that are not ``held_out``. The hidden card is selected by the length of the player id, so the
    evaluation is deterministic.
    """
    decklists = materialize(decklists.select(*ENTRY_KEYS, "held_out", "cards"))
    names = F.col("cards.card")
    hidden_card = F.get(names, F.length("player_id") % F.size(names))
    masked = decklists.filter(F.size(names) > 1).withColumns(
        {"hidden_card": hidden_card, "cards": F.array_remove(names, hidden_card)}
    )
    return suggest_cards(masked, decklists.filter(~F.col("held_out"))).drop("cards")


def _mine_association_rules(card_sets: DataFrame, card_counts: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``card`` -> ``companion`` rule. A null card matches any decklist.

    The weight is the Wilson lower bound of the rule's confidence times the card's inverse document frequency, since
    staples carry little information. Weights are scaled to integers so that sums, and therefore ties, are exact.
    """
    total_decklists = card_sets.agg(F.sum("lists")).scalar()
    baseline_counts = card_counts.toDF("companion", "lists_both").withColumn(
        "lists", total_decklists
    )
    counts = lookup_join(
        count_symmetric_pairs(card_sets), card_counts, ["card"]
    ).unionByName(baseline_counts, allowMissingColumns=True)
    weight = wilson_lower_bound(F.col("lists_both"), F.col("lists")) * F.log1p(
        total_decklists / F.col("lists")
    )
    return counts.select(
        "card", "companion", (weight * 2**40).cast("long").alias("weight")
    )
