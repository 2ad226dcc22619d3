"""Deriving wins, losses and draws from match results."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.functions.scores import (
    RECORD_OUTCOMES,
    WINNER,
    count_outcomes,
    deduplicate_seats,
    number_seats,
    classify_outcome,
)
from deckmeta.operators.relational import prevent_filter_pushdown, lookup_join
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize

# A match with more players than this is considered large and is never collected into a single row.
MAX_SEATS = 64


class Matches(NamedTuple):
    """All matches, split by size into two representations.

    ``seated`` has one row per regular match: ``match_id``, ``tournament_id`` and ``seats`` as returned by
    ``deduplicate_seats``. ``crowds`` has the ``label_outcomes`` rows for large matches, if there are any.
    """

    seated: DataFrame
    crowds: DataFrame | None = None


def group_matches(results: DataFrame, tournament_matches: DataFrame) -> Matches:
    """Group seats by match in one shuffle, deduplicating rows map-side.

    Seat numbers are unique within a match, so a range check on them rules out large matches. Parquet statistics
    usually answer that check without scanning any rows. An unknown match gets a null ``tournament_id``.
    """
    large_match_outcomes = None
    if not results.filter((F.col("seat") < 0) | (F.col("seat") >= MAX_SEATS)).isEmpty():
        results, large_match_outcomes = _split_results_by_match_size(
            results, tournament_matches
        )
    return Matches(
        group_seats_by_match(results).join(tournament_matches, "match_id", "left"),
        large_match_outcomes,
    )


def has_large_matches(documents: DataFrame) -> bool:
    """Return whether any tournament document has a match with more than ``MAX_SEATS`` results."""
    return not documents.filter(
        F.exists("matches", lambda match: F.size(match["match_results"]) > MAX_SEATS)
    ).isEmpty()


def split_matches_by_size(grouped_matches: DataFrame, split_large: bool) -> Matches:
    """Build ``Matches`` from already grouped seats, as in a document, exploding large matches if ``split_large``."""
    if not split_large:
        return Matches(grouped_matches)
    is_large = F.size("seats") > MAX_SEATS
    return Matches(
        grouped_matches.filter(~is_large),
        label_outcomes(Matches(grouped_matches.filter(is_large))),
    )


def group_seats_by_match(results: DataFrame) -> DataFrame:
    """Return one row per ``match_id`` with its deduplicated ``seats``."""
    seat = F.struct("player_id", "seat", "score")
    return results.groupBy("match_id").agg(
        deduplicate_seats(F.collect_set(seat)).alias("seats")
    )


def label_outcomes(matches: Matches) -> DataFrame:
    """Return one row per ``match_id`` and ``player_id`` with ``score``, ``tournament_id`` and ``winner_looser``."""
    scores = F.col("seats.score")
    with_score_range = matches.seated.withColumns(
        {"highest": F.array_max(scores), "lowest": F.array_min(scores)}
    )
    labelled = _label_seats(
        with_score_range.select(
            "match_id", "tournament_id", "highest", "lowest", F.inline("seats")
        )
    )
    return labelled if matches.crowds is None else labelled.unionByName(matches.crowds)


def with_outcome(results: DataFrame, matches: Matches) -> DataFrame:
    """Add ``winner_looser`` to results with one row per match and player, using the ``matches`` built from them.

    Labels of regular matches are already partitioned by match, so only the results are shuffled.
    """
    keys = ["match_id", "player_id"]
    grouped_labels = (
        label_outcomes(Matches(matches.seated))
        .dropna(subset="player_id")
        .groupBy("match_id")
    )
    labels_by_match = grouped_labels.agg(
        F.collect_list(F.struct("player_id", "winner_looser")).alias("labels")
    )
    player_labels = F.filter(
        "labels", lambda label: label["player_id"] == F.col("player_id")
    )["winner_looser"]
    columns = [*keys, *results.drop(*keys).columns]
    labelled = results.join(labels_by_match, "match_id").select(
        *columns, F.explode(player_labels).alias("winner_looser")
    )
    if matches.crowds is None:
        return labelled
    return labelled.unionByName(
        results.join(matches.crowds.select(*keys, "winner_looser"), keys)
    )


def aggregate_entry_results(outcomes: DataFrame) -> DataFrame:
    """Count the ``wins``, ``losses`` and ``draws`` of each player in each tournament."""
    return outcomes.groupBy(*ENTRY_KEYS).agg(*count_outcomes(F.col("winner_looser")))


def round_results(ordered_matches: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Return one row per match and player with the outcome, deck and prior record in ``match_pos`` order.

    ``is_last`` marks a player's last match of the tournament.
    """
    with_seats = prevent_filter_pushdown(
        ordered_matches.withColumn(
            "match_results", number_seats(F.col("match_results"))
        )
    )
    scores = F.col("match_results.score")
    with_score_range = with_seats.withColumns(
        {"highest": F.array_max(scores), "lowest": F.array_min(scores)}
    )
    seats = with_score_range.select("*", F.inline("match_results")).join(
        archetypes, list(ENTRY_KEYS), "left"
    )
    outcome = classify_outcome(F.col("score"), F.col("highest"), F.col("lowest"))
    player_window = Window.partitionBy(*ENTRY_KEYS).orderBy("match_pos")
    preceding_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    return seats.select(
        "tournament_id",
        "match_pos",
        "player_id",
        "round_pos",
        "layout",
        "score",
        outcome.alias("winner_looser"),
        "deck",
        *(
            F.count_if(outcome == label).over(preceding_window).alias(f"{name}_before")
            for name, label in RECORD_OUTCOMES.items()
        ),
        F.lead("match_pos").over(player_window).isNull().alias("is_last"),
    )


def get_two_player_matches(matches: Matches) -> DataFrame:
    """Return two-player matches of known tournaments: ``player_a`` (the smaller id), ``player_b`` and their labels."""
    a, b = F.get("seats", 0), F.get("seats", 1)
    max_score = F.greatest(a["score"], b["score"])
    min_score = F.least(a["score"], b["score"])
    return matches.seated.filter(
        (F.size("seats") == 2) & F.col("tournament_id").isNotNull()
    ).select(
        "match_id",
        "tournament_id",
        a["player_id"].alias("player_a"),
        b["player_id"].alias("player_b"),
        classify_outcome(a["score"], max_score, min_score).alias("label_a"),
        classify_outcome(b["score"], max_score, min_score).alias("label_b"),
    )


def get_decided_duels(pairs: DataFrame) -> DataFrame:
    """Filter ``get_two_player_matches`` rows to those with a winner and a loser; ``a_won`` replaces the labels."""
    decided = pairs.filter(F.col("label_a") != F.col("label_b"))
    return decided.withColumn("a_won", F.col("label_a") == WINNER).drop(
        "label_a", "label_b"
    )


def player_views(pairs: DataFrame) -> DataFrame:
    """Explode ``get_two_player_matches`` rows into one per player, with ``player_id``, ``opponent_id`` and ``label``."""

    def build_perspective(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.col(f"player_{side}").alias("player_id"),
            F.col(f"player_{opponent_side}").alias("opponent_id"),
            F.col(f"label_{side}").alias("label"),
        )

    exploded = pairs.select(
        "*", F.inline(F.array(build_perspective("a", "b"), build_perspective("b", "a")))
    )
    return exploded.drop("player_a", "player_b", "label_a", "label_b")


def join_player_entries(
    pairs: DataFrame, entries: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join ``column`` from both players' entries as ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        side_entries = entries.select(
            "tournament_id",
            F.col("player_id").alias(f"player_{side}"),
            F.col(column).alias(f"{column}_{side}"),
        )
        pairs = lookup_join(
            pairs, side_entries, [f"player_{side}", "tournament_id"], how
        )
    return pairs


def _split_results_by_match_size(
    results: DataFrame, tournament_matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the raw results of regular matches, and those of large matches labelled by joining their score range."""
    seats = results.groupBy("match_id", "player_id").agg(
        F.min("seat").alias("seat"), F.min_by("score", "seat").alias("score")
    )
    match_stats = seats.groupBy("match_id").agg(
        F.count("*").alias("players"),
        F.max("score").alias("highest"),
        F.min("score").alias("lowest"),
    )
    large_matches = materialize(
        match_stats.filter(F.col("players") > MAX_SEATS).join(
            tournament_matches, "match_id", "left"
        )
    )
    return lookup_join(results, large_matches, ["match_id"], "left_anti"), _label_seats(
        lookup_join(seats, large_matches, ["match_id"])
    )


def _label_seats(seats: DataFrame) -> DataFrame:
    outcome = classify_outcome(F.col("score"), F.col("highest"), F.col("lowest"))
    return seats.select(
        "match_id",
        "player_id",
        "score",
        "tournament_id",
        outcome.alias("winner_looser"),
    )
