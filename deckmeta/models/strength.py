"""Bradley-Terry archetype strengths: ``a`` beats ``b`` with probability ``s(a) / (s(a) + s(b))``.

The model is a DataFrame of log-strengths updated through joins, so it scales to any size. Only about a dozen aggregates
per iteration are collected to the driver.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.operators.graph import connected_components
from deckmeta.operators.relational import lookup_join
from deckmeta.sources.scratch import RollingScratch, materialize

_MAX_STEPS = 1_000
_HISTORY_SIZE = 12
_DAMPING = 0.5


def estimate_archetype_strength(
    head_to_head: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each archetype's record against other archetypes and its maximum-likelihood ``strength``.

    A prior of one win and one loss against a dummy opponent of strength 1 fixes the scale and keeps strengths finite.
    """
    pairs = materialize(head_to_head.filter(F.col("deck1") != F.col("deck2")))
    records = pairs.groupBy(F.col("deck1").alias("deck")).agg(
        F.sum("total_match").alias("total_match"), F.sum("match_win").alias("match_win")
    )
    decks = materialize(records.withColumn("id", F.monotonically_increasing_id()))
    for side in "12":
        pairs = pairs.join(
            decks.select("deck", "id").toDF(f"deck{side}", f"id{side}"), f"deck{side}"
        )
    edges = materialize(
        pairs.select("id1", "id2", "match_win", "match_loose").hint("rebalance")
    )
    components = connected_components(edges.select("id1", "id2").toDF("a", "b")).toDF(
        "id", "group"
    )
    return decks.join(_fit_bradley_terry(edges, components, tolerance), "id").select(
        *records.columns, F.exp("log").alias("strength")
    )


def _fit_bradley_terry(
    edges: DataFrame, components: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate ``_with_next_step`` until every log-strength changes by less than ``tolerance``.

    Plain fixed-point iteration converges slowly when well-sampled decks are linked by only a few matches. Anderson
    acceleration (Anderson 1965) instead combines the targets of recent steps, with weights that minimize the norm of
    the combined step. If this increases the loss, the solver falls back to the plain step.
    """
    empty_history = dict.fromkeys(("steps", "targets"), F.array().cast("array<double>"))
    scratch = RollingScratch(keep=3)
    accepted = state = scratch.write(
        components.withColumns({"log": F.lit(0.0), **empty_history})
    )
    latest_step = F.get("steps", 0)
    agg_exprs = [F.sum("loss"), F.max(F.abs(latest_step))]
    agg_exprs += [
        F.sum(latest_step * F.get("steps", lag)) for lag in range(_HISTORY_SIZE)
    ]
    best_loss = math.inf
    gram_matrix = np.zeros((0, 0))
    for _ in range(_MAX_STEPS):
        updated = scratch.write(_with_next_step(state, edges))
        loss, largest_step, *dot_products = updated.agg(*agg_exprs).first()
        if len(gram_matrix) > 1 and loss > best_loss * (1 + 1e-12):
            state = accepted.withColumns({"log": F.get("targets", 0), **empty_history})
            gram_matrix = np.zeros((0, 0))
        elif (largest_step or 0) < tolerance:
            return updated
        else:
            accepted, best_loss = updated, loss
            gram_matrix = np.pad(gram_matrix, (1, 0))[:_HISTORY_SIZE, :_HISTORY_SIZE]
            gram_matrix[0] = gram_matrix[:, 0] = dot_products[: len(gram_matrix)]
            state = accepted.withColumn("log", _anderson_extrapolate(gram_matrix))
    raise RuntimeError(f"Strengths did not converge in {_MAX_STEPS} steps.")


def _with_next_step(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Prepend each deck's next step to ``steps`` and the resulting log-strength to ``targets``, and add its ``loss``.

    The update balances a deck's wins and losses, each weighted by the probability of the opposite outcome (Newman
    2023). Only the prior constrains a uniform shift of a connected component, so each component is also shifted towards
    an even record against the dummy opponent.
    """
    deck_strengths, opponent_strengths = (
        state.select("id", "log").toDF(f"id{side}", f"log{side}") for side in "12"
    )
    log_odds = F.col("log1") - F.col("log2")
    match_stats = (
        edges.join(opponent_strengths, "id2")
        .join(deck_strengths, "id1")
        .groupBy(F.col("id1").alias("id"))
        .agg(
            F.sum(F.col("match_win") * _win_probability(-log_odds)).alias(
                "surprising_wins"
            ),
            F.sum(F.col("match_loose") * _win_probability(log_odds)).alias(
                "surprising_losses"
            ),
            F.sum(F.col("match_win") * _log_loss(log_odds)).alias("cost"),
        )
    )
    log_strength = F.col("log")
    shifts = state.groupBy("group").agg(
        (
            F.log(F.sum(_win_probability(-log_strength)))
            - F.log(F.sum(_win_probability(log_strength)))
        ).alias("shift")
    )
    imbalance = F.log(
        F.col("surprising_wins") + _win_probability(-log_strength)
    ) - F.log(F.col("surprising_losses") + _win_probability(log_strength))
    step = _DAMPING * (imbalance + F.col("shift"))
    return lookup_join(state.join(match_stats, "id"), shifts, ["group"]).select(
        "id",
        "group",
        "log",
        (F.col("cost") + _log_loss(log_strength) + _log_loss(-log_strength)).alias(
            "loss"
        ),
        F.slice(F.array_prepend("steps", step), 1, _HISTORY_SIZE).alias("steps"),
        F.slice(
            F.array_prepend("targets", log_strength + step), 1, _HISTORY_SIZE
        ).alias("targets"),
    )


def _anderson_extrapolate(gram_matrix: np.ndarray) -> Column:
    """Combine ``targets`` using weights that sum to one and minimize the norm of the weighted sum of steps."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weighted = F.zip_with(
        "targets",
        F.lit(weights / weights.sum()),
        lambda target, weight: target * weight,
    )
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def _win_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_loss(log_odds: Column) -> Column:
    """Compute the negative log of ``_win_probability`` in a numerically stable form that avoids overflow."""
    return F.greatest(-log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
