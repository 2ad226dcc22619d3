"""Flatten accepted tournament documents into typed staging rows. Only match id allocation requires a shuffle.

Functions that take ``passthrough_cols`` copy those columns from each input row to the rows derived from it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import total
from deckmeta.functions.dates import parse_event_time
from deckmeta.functions.scores import number_seats
from deckmeta.functions.text import ascii_only, null_to_empty, to_integer
from deckmeta.operators.relational import (
    prevent_filter_pushdown,
    compute_running_offsets,
)
from deckmeta.settings import UNPLACED


def stage_tournaments(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed header row per document, with non-ASCII characters removed from the name."""
    return documents.select(
        F.col("id").alias("tournament_id"),
        ascii_only(F.col("name")).alias("tournament_name"),
        parse_event_time(F.col("date")).alias("tournament_date"),
        F.col("organizer").alias("tournament_organizer"),
        F.col("format").alias("tournament_format"),
        to_integer(F.col("nb_players")).alias("tournament_nb_players"),
        *passthrough_cols,
    )


def stage_decklists(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per line of each player's decklist, including duplicates."""
    players = documents.select(
        F.col("id").alias("tournament_id"), *passthrough_cols, F.inline("players")
    )
    lines = players.select(
        "tournament_id",
        *passthrough_cols,
        F.col("id").alias("player_id"),
        F.inline("decklist"),
    )
    card_cols = [
        F.col(field).alias(f"card_{field}")
        for field in ("type", "name", "url", "count")
    ]
    return lines.select("tournament_id", "player_id", *card_cols, *passthrough_cols)


def stage_entrants(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per document and player. Null names default to an empty string, null placings to ``UNPLACED``."""
    return documents.select(
        F.col("id").alias("tournament_id"), *passthrough_cols, F.inline("players")
    ).select(
        "tournament_id",
        F.col("id").alias("player_id"),
        null_to_empty(F.col("name")).alias("player_name"),
        F.coalesce("placing", F.lit(UNPLACED)).alias("player_placing"),
        F.col("country").alias("player_country"),
        *passthrough_cols,
    )


def allocate_match_id_ranges(documents: DataFrame, last_used_id: int = 0) -> DataFrame:
    """Allocate contiguous match ids, ordered by tournament id and file path.

    Returns ``id``, ``file_path``, ``first_match_id`` and ``match_count`` for each document that has matches.
    """
    offsets = compute_running_offsets(
        documents.filter(F.size("matches") > 0), ["id", "file_path"], F.size("matches")
    )
    return offsets.select(
        "id",
        "file_path",
        (F.col("offset") + last_used_id + 1).alias("first_match_id"),
        F.col("size").cast("int").alias("match_count"),
    )


def stage_matches(id_ranges: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the output of ``allocate_match_id_ranges`` into one row per match, including matches without results."""
    positions = id_ranges.withColumn(
        "match_pos", F.explode(F.sequence(F.lit(0), F.col("match_count") - 1))
    )
    return positions.select(
        (F.col("first_match_id") + F.col("match_pos")).alias("match_id"),
        F.col("id").alias("tournament_id"),
        "file_path",
        "match_pos",
        *passthrough_cols,
    )


def build_seated_matches(
    documents: DataFrame, id_ranges: DataFrame | None = None, *passthrough_cols: str
) -> DataFrame:
    """Return one row per match, with the schema of ``outcomes.Matches.seated``.

    If ``id_ranges`` is omitted, each match's id is its position within its document.
    """
    if id_ranges is None:
        with_first_id = documents.withColumn("first_match_id", F.lit(0).cast("long"))
    else:
        with_first_id = documents.join(
            id_ranges.select("file_path", "first_match_id"), "file_path", "left"
        )
    matches = with_first_id.select(
        "id",
        "first_match_id",
        *passthrough_cols,
        F.posexplode("matches").alias("match_pos", "match"),
    )
    seated_matches = matches.select(
        F.col("id").alias("tournament_id"),
        (F.col("first_match_id") + F.col("match_pos")).alias("match_id"),
        number_seats(F.col("match.match_results")).alias("seats"),
        *passthrough_cols,
    )
    return prevent_filter_pushdown(seated_matches)


def stage_match_results(seated_matches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the output of ``build_seated_matches`` into one row per match and player."""
    return seated_matches.select("*", F.inline("seats")).select(
        "match_id", "seat", "player_id", "score", *passthrough_cols
    )


def result_count() -> Column:
    """Return the number of rows that ``stage_match_results`` produces for a document."""
    return total(
        F.transform(
            "matches",
            lambda match: F.size(F.array_distinct(match["match_results"]["player_id"])),
        )
    )
