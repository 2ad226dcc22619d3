"""Elo-style player ratings, updated once a month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.dates import month_start
from deckmeta.functions.scores import DRAW, WINNER
from deckmeta.operators.relational import lookup_join
from deckmeta.sources.folder import empty_table
from deckmeta.sources.scratch import RollingScratch, materialize

INITIAL_RATING = 1500.0
# A rating advantage of this many points corresponds to 10:1 odds of winning.
RATING_SCALE = 400
# Monthly rating changes are damped by adding this many pseudo-matches whose scores equal the expected score.
DAMPING_MATCHES = 10

_RATINGS_SCHEMA = "player_id STRING, match_count BIGINT, active_months INT, rating DOUBLE, peak_rating DOUBLE"


def compute_player_ratings(dated_pairs: DataFrame) -> DataFrame:
    """Compute each player's match count, active months, final ``rating`` and ``peak_rating``.

    Ratings stay fixed within a month, so all its matches are scored in parallel and only months are sequential.
    """
    label = F.col("label_a")
    rated_matches = dated_pairs.filter(
        (label == DRAW) | (label != F.col("label_b"))
    ).select(
        "player_a",
        "player_b",
        F.when(label == WINNER, 1.0)
        .when(label == DRAW, 0.5)
        .otherwise(0.0)
        .alias("score_a"),
        month_start(F.col("played_at")).alias("month"),
    )
    matches = materialize(rated_matches, partition_by="month")
    ratings = empty_table(matches.sparkSession, _RATINGS_SCHEMA)
    scratch = RollingScratch()
    for month in sorted(matches.agg(F.collect_set("month")).first()[0]):
        ratings = scratch.write(
            update_monthly_ratings(ratings, matches.filter(F.col("month") == month))
        )
    return ratings


def update_monthly_ratings(ratings: DataFrame, matches: DataFrame) -> DataFrame:
    """Update ratings from one month of matches, given as ``player_a``, ``player_b`` and ``score_a``."""
    for side in "ab":
        side_ratings = ratings.select(
            F.col("player_id").alias(f"player_{side}"),
            F.col("rating").alias(f"rating_{side}"),
        )
        matches = lookup_join(matches, side_ratings, [f"player_{side}"], "left")
    expected_a = 1 / (
        1 + F.pow(10, (F.col("rating_b") - F.col("rating_a")) / RATING_SCALE)
    )
    scored = matches.fillna(INITIAL_RATING, ["rating_a", "rating_b"]).withColumn(
        "surprise", F.col("score_a") - expected_a
    )

    def residual_struct(side: str, residual: Column) -> Column:
        return F.struct(
            F.col(f"player_{side}").alias("player_id"), residual.alias("surprise")
        )

    residuals = scored.select(
        F.inline(
            F.array(
                residual_struct("a", F.col("surprise")),
                residual_struct("b", -F.col("surprise")),
            )
        )
    )
    num_matches = F.count("surprise")
    rating_change = (
        RATING_SCALE
        * F.coalesce(F.sum("surprise"), F.lit(0.0))
        / (num_matches + DAMPING_MATCHES)
    )
    rating = F.coalesce(F.max("rating"), F.lit(INITIAL_RATING)) + rating_change
    return (
        ratings.unionByName(residuals, allowMissingColumns=True)
        .groupBy("player_id")
        .agg(
            (F.coalesce(F.max("match_count"), F.lit(0)) + num_matches).alias(
                "match_count"
            ),
            (
                F.coalesce(F.max("active_months"), F.lit(0))
                + (num_matches > 0).cast("int")
            ).alias("active_months"),
            rating.alias("rating"),
            F.greatest(F.max("peak_rating"), rating).alias("peak_rating"),
        )
    )
