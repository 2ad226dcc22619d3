"""Column expressions for match outcomes and derived statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deckmeta.functions.arrays import deduplicate_consecutive

# Outcome labels. The dashboard depends on these exact spellings.
WINNER = "Winner"
LOSER = "Looser"
DRAW = "Draw"

# Maps each win/loss/draw column to the outcome it counts.
RECORD_OUTCOMES = {"wins": WINNER, "losses": LOSER, "draws": DRAW}


def deduplicate_seats(seats: Column) -> Column:
    """Keep each player's first seat in an array of ``(player_id, seat, score)`` structs, sorted by player ID."""
    return deduplicate_consecutive(F.sort_array(seats), "player_id")


def number_seats(results: Column) -> Column:
    """Number a match's ``(player_id, score)`` structs by array position, then apply ``deduplicate_seats``."""

    def with_seat(result: Column, seat: Column) -> Column:
        return F.struct(
            result["player_id"].alias("player_id"),
            seat.alias("seat"),
            result["score"].alias("score"),
        )

    return deduplicate_seats(F.transform(results, with_seat))


def classify_outcome(score: Column, max_score: Column, min_score: Column) -> Column:
    """Classify a score as a win, loss or draw, given the match's maximum and minimum non-null scores."""
    return (
        F.when(max_score == min_score, DRAW)
        .when(score == max_score, WINNER)
        .otherwise(LOSER)
    )


def count_outcomes(label: Column) -> list[Column]:
    """Aggregate outcome labels into ``wins``, ``losses`` and ``draws``."""
    return [
        F.count_if(label == outcome).alias(name)
        for name, outcome in RECORD_OUTCOMES.items()
    ]


def sum_outcome_counts() -> list[Column]:
    """Sum each of the ``wins``, ``losses`` and ``draws`` columns."""
    return [F.sum(name).alias(name) for name in RECORD_OUTCOMES]


def wilson_lower_bound(wins: Column, games: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for the win rate, or null if there are no games."""
    n = games.cast("double")
    p = wins / n
    margin = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return F.when(wins > 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)).when(
        games > 0, 0.0
    )
