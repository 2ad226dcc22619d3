"""Rating, forecasting and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from deckmeta.analytics import counters, trends
from deckmeta.models import (
    clusters,
    equilibrium,
    forecast,
    naming,
    ratings,
    strength,
    substitutes,
    suggestions,
    winner,
)
from deckmeta.models.features import get_vector_size, with_holdout_flag
from deckmeta.operators.catalog import assign_card_ids
from deckmeta.operators.outcomes import get_decided_duels
from deckmeta.plans.metagame import Metagame
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize


def archetype_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each archetype's Bradley-Terry strength, which adjusts for opponent strength."""
    return strength.estimate_archetype_strength(
        Metagame.from_tables(spark, folder).head_to_head
    )


def player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's rating, updated monthly from results against rated opponents."""
    game = Metagame.from_tables(spark, folder)
    return ratings.compute_player_ratings(game.with_tournament(game.pairs))


def meta_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a mixed-strategy Nash equilibrium over each month's established archetypes."""
    game = Metagame.from_tables(spark, folder)
    game.decks = materialize(game.decks)
    return equilibrium.compute_meta_equilibrium(
        trends.monthly_shares(game.dated_entries),
        counters.compute_payoffs(game.head_to_head),
    )


def forecast_archetype_share(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each archetype's share for the next week with entries, training only on earlier weeks."""
    counts = materialize(
        trends.count_weekly_entries(Metagame.from_tables(spark, folder).dated_entries)
    )
    return forecast.forecast_shares(trends.compute_weekly_trend(counts))


def predict_match_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each duel's win probability, excluding the results of holdout tournaments from training."""
    game = Metagame.from_tables(spark, folder)
    lead_cards = winner.get_lead_cards(game.table("deck_lines"), game.flagged_cards)
    return winner.predict_winners(
        with_holdout_flag(game.with_tournament(get_decided_duels(game.pairs), "left")),
        lead_cards,
    )


def cluster_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each decklist to one of at most 40 clusters, with its distance from the centroid."""
    game = Metagame.from_tables(spark, folder)
    return clusters.cluster_decklists(game.builds, get_vector_size(game.numbered_cards))


def infer_archetype(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each decklist's archetype from its supporting cards only, and return it with the true label."""
    game = Metagame.from_tables(spark, folder)
    labelled = with_holdout_flag(
        game.with_tournament(
            game.builds.join(game.decks, list(ENTRY_KEYS), "left"), "left"
        )
    )
    return naming.infer_archetypes(labelled, assign_card_ids(game.flagged_cards))


def recommend_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three candidates to complete each decklist after masking one of its cards."""
    game = Metagame.from_tables(spark, folder)
    return suggestions.recommend_hidden_cards(
        with_holdout_flag(game.with_tournament(game.lists, "left"))
    )


def card_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each card's top five substitutes: the cards that replace it in otherwise identical decklists."""
    return substitutes.find_card_substitutes(Metagame.from_tables(spark, folder).lists)
