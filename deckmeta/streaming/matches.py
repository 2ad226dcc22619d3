"""Incrementally update match outcomes from seat records that may be split across batches, out of order or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.scores import DRAW, LOSER, WINNER, classify_outcome
from deckmeta.operators.outcomes import group_seats_by_match
from deckmeta.operators.relational import build_range_filter
from deckmeta.sources.batch_table import KeyedTable
from deckmeta.sources.folder import Folder
from deckmeta.sources.scratch import RollingScratch
from deckmeta.streaming.runner import run_available_batches

_OUTCOMES_TABLE = "match_outcomes"
_SCHEMA = "match_id BIGINT, tournament_id STRING, players INT, winners ARRAY<STRING>, losers ARRAY<STRING>, is_draw BOOLEAN"
_SEATS_SCHEMA = "seats ARRAY<STRUCT<player_id STRING, seat INT, score INT>>"


def match_outcomes(output: Folder) -> KeyedTable:
    """Return the ``track_match_outcomes`` sink, which has one row per match."""
    return KeyedTable(output, _OUTCOMES_TABLE, _SCHEMA, ["match_id"])


def track_match_outcomes(
    results_df: DataFrame, matches_df: DataFrame, output: Folder
) -> None:
    """Upsert the outcome of every match in a stream of results; ``matches_df`` is a static table.

    The query is stateless. The sink stores each match's seats with its outcome, so late data is never dropped, and is
    sorted by match id on write. Each batch reads only the affected id ranges from the sink and ``matches_df``.
    """
    sink = KeyedTable(
        output, _OUTCOMES_TABLE, f"{_SCHEMA}, {_SEATS_SCHEMA}", ["match_id"]
    )
    scratch = RollingScratch()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_ids_df = scratch.write(batch_df.select("match_id").distinct())
        range_filter = build_range_filter(affected_ids_df, "match_id")
        existing_df = (
            sink.read(before=batch_id)
            .filter(range_filter)
            .join(affected_ids_df, "match_id", "left_semi")
        )
        existing_seats_df = existing_df.select("match_id", F.inline("seats"))
        match_seats_df = group_seats_by_match(
            existing_seats_df.union(batch_df.select(*existing_seats_df.columns))
        )
        sink.upsert(
            _summarize_outcomes(match_seats_df)
            .join(matches_df.filter(range_filter), "match_id", "left")
            .orderBy("match_id"),
            batch_id,
        )

    run_available_batches(results_df, output, _OUTCOMES_TABLE, write_batch)


def _summarize_outcomes(matches_df: DataFrame) -> DataFrame:
    def get_players_with_outcome(outcome: str) -> Column:
        matching_seats = F.filter(
            "seats",
            lambda seat: classify_outcome(
                seat["score"], F.col("highest"), F.col("lowest")
            )
            == outcome,
        )
        return matching_seats["player_id"]

    score_bounds_df = matches_df.withColumns(
        {"highest": F.array_max("seats.score"), "lowest": F.array_min("seats.score")}
    )
    return score_bounds_df.select(
        "match_id",
        "seats",
        F.size("seats").alias("players"),
        get_players_with_outcome(WINNER).alias("winners"),
        get_players_with_outcome(LOSER).alias("losers"),
        (F.size(get_players_with_outcome(DRAW)) > 0).alias("is_draw"),
    )
