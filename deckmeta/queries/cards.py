"""Reports on cards and decklists."""

from pyspark.sql import DataFrame, SparkSession

from deckmeta.analytics import cards, decklists, evolution, sets, synergies, variants
from deckmeta.operators import decks
from deckmeta.plans.metagame import Metagame


def deck_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned decklists: copies per card name, with reprints merged and duplicate loads removed."""
    game = Metagame.from_tables(spark, folder)
    return decks.deck_contents(game.table("deck_lines"), game.table("cards"))


def card_usage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each card's monthly usage: the number of decks that include it and the copies played."""
    game = Metagame.from_tables(spark, folder)
    return cards.compute_monthly_usage(game.with_tournament(game.lists))


def archetype_core_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archetype's consensus decklist, with inclusion rates and copy counts per card."""
    game = Metagame.from_tables(spark, folder)
    return cards.find_core_cards(game.lists, game.entries)


def card_win_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each archetype's win rate with and without each of its optional cards."""
    game = Metagame.from_tables(spark, folder)
    return cards.compute_win_impact(game.entries, game.records, game.lists)


def approx_card_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct player count for each printing, per month and overall."""
    game = Metagame.from_tables(spark, folder)
    return cards.estimate_card_reach(game.with_tournament(game.table("deck_lines")))


def card_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift of card pairs that co-occur in decks."""
    return synergies.compute_pair_lift(Metagame.from_tables(spark, folder).lists)


def frequent_card_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent itemsets of three to five cards from the decklists."""
    return synergies.mine_frequent_itemsets(Metagame.from_tables(spark, folder).lists)


def copied_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Find identical decklists used by multiple players, and the first player to use each."""
    game = Metagame.from_tables(spark, folder)
    return decklists.find_copied_decklists(game.with_tournament(game.lists, "left"))


def decklist_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find decklists with scraping errors or with cards missing from the catalog."""
    game = Metagame.from_tables(spark, folder)
    return decklists.audit_decklists(game.table("deck_lines"), game.table("cards"))


def evolution_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's root and depth in its evolution chain, and the number of decks that play the chain."""
    game = Metagame.from_tables(spark, folder)
    return evolution.summarize_evolution_chains(
        game.table("deck_lines"), game.table("cards")
    )


def deck_variant_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group decklists into connected components, linking those that differ by a single card swap."""
    return variants.cluster_deck_variants(Metagame.from_tables(spark, folder).builds)


def nearest_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbor of each distinct set of cards among all others played."""
    return variants.find_nearest_decklists(Metagame.from_tables(spark, folder).builds)


def set_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the catalog's sets by release order and count the printings played from each."""
    game = Metagame.from_tables(spark, folder)
    return sets.rank_sets_by_release(game.table("cards"), game.table("deck_lines"))


def set_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly share of decklists that include a printing from each set."""
    game = Metagame.from_tables(spark, folder)
    return sets.compute_set_adoption(
        game.with_tournament(
            sets.collect_sets_per_entry(game.table("deck_lines"), game.table("cards"))
        )
    )
