"""Match winner prediction from the players and the lead creatures of their decklists."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.operators.outcomes import join_player_entries
from deckmeta.operators.relational import lookup_join
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize, materialize_all

# Smoothing prior per entity type: the number of evenly split pseudo-games added to its win/loss record.
_PRIOR_GAMES = {"player": 20, "creature": 100}
_FEATURES = ("player_edge", "creature_edge", "weakness_edge")
_MAX_LOG_ODDS = 30.0


def get_lead_cards(lines: DataFrame, flagged_cards: DataFrame) -> DataFrame:
    """Return the ``lead`` card of each entry with a decklist, preferring final-stage cards, then the most hit points."""
    priority_window = Window.orderBy(
        F.desc_nulls_last("is_last_evolution"), F.desc_nulls_last("hp"), "full_url"
    )
    ranked = flagged_cards.filter(F.col("name") != "").select(
        F.col("full_url").alias("card_url"),
        F.row_number().over(priority_window).alias("rank"),
        F.struct("name", "element_type", "weakness").alias("lead"),
    )
    ranked = materialize(ranked)
    ranked_lines = lookup_join(
        lines.filter(F.col("card_count") > 0), ranked, ["card_url"]
    )
    return lookup_join(
        ranked_lines.groupBy(*ENTRY_KEYS).agg(F.min("rank").alias("rank")),
        ranked,
        ["rank"],
    ).select(*ENTRY_KEYS, "lead")


def predict_winners(matches: DataFrame, lead_cards: DataFrame) -> DataFrame:
    """Predict ``p_a_wins`` for matches where both players have a decklist, training only on those not ``held_out``.

    Fits a logistic regression on player a's advantage in three features: player form, lead creature form and printed
    weakness. Form is a smoothed win/loss aggregate joined back to the matches, so the model size is independent of
    the number of players.
    """
    lead_a, lead_b = F.col("lead_a"), F.col("lead_b")
    matches = materialize(
        join_player_entries(matches, lead_cards, "lead").select(
            "match_id",
            "player_a",
            "player_b",
            "held_out",
            "a_won",
            lead_a["name"].alias("creature_a"),
            lead_b["name"].alias("creature_b"),
            (
                _exploits_weakness(lead_a, lead_b) - _exploits_weakness(lead_b, lead_a)
            ).alias("weakness_edge"),
        )
    )
    training = matches.filter(~F.col("held_out"))
    by_player, by_creature = materialize_all(
        _aggregate_win_loss_records(training, "player"),
        _aggregate_win_loss_records(training, "creature"),
    )
    examples = materialize(
        _with_advantage_feature(
            _with_advantage_feature(matches, by_player, "player"),
            by_creature,
            "creature",
        )
    )

    weights = _fit_logistic_regression(examples.filter(~F.col("held_out")))
    log_odds = sum(
        weight * F.col(feature) for weight, feature in zip(weights, _FEATURES)
    )
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return examples.select(
        "match_id",
        "player_a",
        "player_b",
        "held_out",
        "a_won",
        (1 / (1 + F.exp(-clipped_log_odds))).alias("p_a_wins"),
    )


def _exploits_weakness(attacker: Column, defender: Column) -> Column:
    return F.when(
        (defender["weakness"] == attacker["element_type"])
        & (defender["weakness"] != ""),
        1.0,
    ).otherwise(0.0)


def _signed_outcome(side: str) -> Column:
    """Return 1 if the side won the match and -1 if it lost."""
    return F.when(F.col("a_won") == (side == "a"), 1).otherwise(-1)


def _aggregate_win_loss_records(training: DataFrame, entity: str) -> DataFrame:
    """Aggregate ``games`` and ``balance`` (wins minus losses) per player or creature.

    Mirror matches are excluded because they carry no signal.
    """
    side_results = [
        F.struct(
            F.col(f"{entity}_{side}").alias("subject"),
            _signed_outcome(side).alias("result"),
        )
        for side in "ab"
    ]
    results = training.filter(F.col(f"{entity}_a") != F.col(f"{entity}_b")).select(
        F.inline(F.array(*side_results))
    )
    return results.groupBy("subject").agg(
        F.count("*").alias("games"), F.sum("result").alias("balance")
    )


def _with_advantage_feature(
    matches: DataFrame, records: DataFrame, entity: str
) -> DataFrame:
    """Add ``<entity>_edge``, the form of side a minus that of side b.

    Each training match is left out of the records used for its own feature to avoid target leakage.
    """
    is_recorded = (
        ~F.col("held_out") & (F.col(f"{entity}_a") != F.col(f"{entity}_b"))
    ).cast("int")
    for side in "ab":
        join_key = f"{entity}_{side}"
        net_wins = F.coalesce("balance", F.lit(0)) - is_recorded * _signed_outcome(side)
        num_games = F.coalesce("games", F.lit(0)) - is_recorded
        matches = lookup_join(
            matches, records.withColumnRenamed("subject", join_key), [join_key], "left"
        )
        matches = matches.withColumn(
            f"form_{side}", net_wins / (num_games + _PRIOR_GAMES[entity])
        ).drop("games", "balance")
    return matches.withColumn(f"{entity}_edge", F.col("form_a") - F.col("form_b")).drop(
        "form_a", "form_b"
    )


def _fit_logistic_regression(training: DataFrame) -> list[float]:
    """Fit a logistic regression on a histogram of the matches and return the feature coefficients.

    No intercept is fitted because being player a gives no advantage.
    """
    if training.isEmpty():
        return [0.0] * len(_FEATURES)
    histogram = training.groupBy(
        "a_won", *(F.round(feature, 2).alias(feature) for feature in _FEATURES)
    ).count()
    examples = histogram.withColumns(
        {
            "features": array_to_vector(F.array(*_FEATURES)),
            "label": F.col("a_won").cast("double"),
        }
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        fitIntercept=False,
        regParam=1e-3,
        tol=1e-9,
    )
    return regression.fit(materialize(examples)).coefficients.toArray().tolist()
