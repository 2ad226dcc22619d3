"""Per-tournament attributes: date, field size, player placings and latest card set."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.cards import set_rank
from deckmeta.functions.text import to_integer
from deckmeta.operators.relational import first_per_key, lookup_join
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.settings import RELEASE_ORDER

# Join keys for each matching mode: (deck line column, catalog column).
_CARD_KEYS = {"name": ("card_name", "name"), "url": ("card_url", "full_url")}


def tournament_facts(headers: DataFrame) -> DataFrame:
    """Deduplicate headers to one row per tournament, with ``played_at``, ``field_size`` and ``organizer``."""
    return headers.groupBy("tournament_id").agg(
        F.min("tournament_date").alias("played_at"),
        F.max("tournament_nb_players").alias("field_size"),
        F.min("tournament_organizer").alias("organizer"),
    )


def aggregate_entrants(entrants: DataFrame) -> DataFrame:
    """Return one row per player and tournament, with the best ``final_placing`` (null if unplaced) and ``country``."""
    placing = to_integer(F.col("player_placing"))
    return entrants.groupBy(*ENTRY_KEYS).agg(
        F.min(F.when(placing > 0, placing)).alias("final_placing"),
        F.min("player_country").alias("country"),
    )


def latest_sets(
    deck_lines: DataFrame,
    cards: DataFrame,
    match_on: Literal["name", "url"] = "name",
    release_order: Sequence[str] = RELEASE_ORDER,
) -> DataFrame:
    """Return the latest set among each tournament's cards, as ``extension_max`` (label) and ``extension_order``.

    Joining on name matches every reprint of a card, but never matches creatures because their deck lines have
    a print suffix. Joining on URL matches only the printing that was played. Ties resolve to the smallest label.
    """
    line_key, card_key = _CARD_KEYS[match_on]
    newest_first = (F.desc("extension_order"), "extension_max")
    card_sets = cards.dropna(subset=[card_key, "extension"]).select(
        F.col(card_key).alias(line_key),
        F.col("extension").alias("extension_max"),
        set_rank(F.col("extension"), release_order).alias("extension_order"),
    )
    matched_lines = lookup_join(
        deck_lines, first_per_key(card_sets, [line_key], *newest_first), [line_key]
    )
    tournament_sets = matched_lines.select(
        "tournament_id", "extension_max", "extension_order"
    ).distinct()
    return first_per_key(tournament_sets, ["tournament_id"], *newest_first)


def with_latest_set(df: DataFrame, latest_set_lookup: DataFrame) -> DataFrame:
    """Add the ``extension_max`` of each row's tournament, or null if it has none."""
    return lookup_join(
        df,
        latest_set_lookup.select("tournament_id", "extension_max"),
        ["tournament_id"],
        "left",
    )


def compare_latest_sets(
    headers: DataFrame, by_url: DataFrame, by_name: DataFrame
) -> DataFrame:
    """Return each tournament's latest set as matched by URL and by name, and flag any mismatch."""
    by_name = by_name.select(
        "tournament_id", F.col("extension_max").alias("extension_by_name")
    )
    joined = (
        headers.select("tournament_id")
        .distinct()
        .join(
            by_url.withColumnRenamed("extension_max", "extension_by_url"),
            "tournament_id",
            "left",
        )
        .join(by_name, "tournament_id", "left")
    )
    return joined.withColumn(
        "differs", ~F.col("extension_by_url").eqNullSafe(F.col("extension_by_name"))
    )
