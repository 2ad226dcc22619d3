"""Monthly Nash equilibrium of the zero-sum matchup game: the archetype mix that no archetype can exploit."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.operators.relational import lookup_join


def compute_meta_equilibrium(
    monthly_shares: DataFrame, payoffs: DataFrame, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the equilibrium ``weight`` of each eligible archetype per month.

    No eligible archetype has an expected payoff above ``tolerance`` against the resulting mix. Eligibility requires
    at least 1% of the month's entries, which bounds each payoff matrix at 100 by 100.
    """
    eligible = monthly_shares.where(100 * F.col("entries") >= F.col("month_entries"))
    monthly_decks = eligible.select("month_start", "deck", "entries")
    deck1_payoffs = lookup_join(
        payoffs,
        monthly_decks.select("month_start", F.col("deck").alias("deck1")),
        ["deck1"],
    )
    monthly_payoffs = lookup_join(
        deck1_payoffs,
        monthly_decks.select("month_start", F.col("deck").alias("deck2")),
        ["month_start", "deck2"],
    )

    def solve_month(decks_pdf: pd.DataFrame, payoffs_pdf: pd.DataFrame) -> pd.DataFrame:
        decks_pdf = decks_pdf.sort_values("deck")
        decks = pd.Index(decks_pdf["deck"])
        matrix = np.zeros((len(decks), len(decks)))
        matrix[
            decks.get_indexer(payoffs_pdf["deck1"]),
            decks.get_indexer(payoffs_pdf["deck2"]),
        ] = payoffs_pdf["payoff"]
        return decks_pdf.assign(weight=solve_zero_sum_game(matrix, tolerance))

    cogrouped = monthly_decks.groupBy("month_start").cogroup(
        monthly_payoffs.withColumnRenamed("month_start", "month").groupBy("month")
    )
    return cogrouped.applyInPandas(
        solve_month, "month_start DATE, deck STRING, entries BIGINT, weight DOUBLE"
    )


def solve_zero_sum_game(payoffs: np.ndarray, tolerance: float) -> np.ndarray:
    """Solve a symmetric zero-sum game using mirror prox (Nemirovski 2004), which converges at O(1 / iterations)."""

    def softmax(scores: np.ndarray) -> np.ndarray:
        weights = np.exp(scores - scores.max())
        return weights / weights.sum()

    scaled = payoffs / max(np.abs(payoffs).max(), tolerance)
    scores, strategy_sum = np.zeros(len(payoffs)), np.zeros(len(payoffs))
    while True:
        look_ahead = softmax(scores + scaled @ softmax(scores))
        scores += scaled @ look_ahead
        strategy_sum += look_ahead
        avg_strategy = strategy_sum / strategy_sum.sum()
        if (payoffs @ avg_strategy).max() <= tolerance:
            return avg_strategy
