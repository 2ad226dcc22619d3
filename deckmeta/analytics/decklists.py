"""Decklist duplicate detection and validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import fingerprint, total
from deckmeta.operators.decks import (
    catalog_line_struct,
    deduplicate_printings,
    merge_printings,
)
from deckmeta.operators.relational import lookup_join
from deckmeta.schemas import ENTRY_KEYS


def find_copied_decklists(dated_decklists: DataFrame) -> DataFrame:
    """Return each decklist used by multiple players, with its first appearance. Null dates sort last."""
    appearance = F.struct(
        F.col("played_at").isNull(),
        "played_at",
        *ENTRY_KEYS,
        F.col("cards").alias("contents")
    )
    groups = dated_decklists.groupBy(fingerprint(F.col("cards"))).agg(
        F.min(appearance).alias("first"),
        F.count("*").alias("lists"),
        F.count_distinct("player_id").alias("players"),
        F.count_distinct("tournament_id").alias("tournament_count"),
    )
    return groups.filter(F.col("players") > 1).select(
        F.col("first.tournament_id").alias("first_tournament_id"),
        F.col("first.player_id").alias("first_player_id"),
        F.col("first.played_at").alias("first_played"),
        "first.contents",
        "lists",
        "players",
        "tournament_count",
    )


def audit_decklists(
    lines: DataFrame, cards: DataFrame, deck_size: int = 20, max_copies: int = 2
) -> DataFrame:
    """Return entries with a wrong deck size, unknown URLs, too many copies of a card or a missing evolution parent."""
    catalog = cards.select(
        F.col("full_url").alias("card_url"), "full_url", "name", "evolves_from"
    )
    is_known = F.col("full_url").isNotNull()
    # An entry's known lines form one group, bounded by the catalog size. Each unknown URL gets its own group.
    groups = (
        lookup_join(lines, catalog, ["card_url"], "left")
        .groupBy(
            *ENTRY_KEYS,
            is_known.alias("is_known"),
            F.when(~is_known, F.col("card_url")).alias("unknown_url")
        )
        .agg(
            F.collect_set(catalog_line_struct()).alias("lines"),
            F.collect_set(F.nullif("evolves_from", F.lit(""))).alias("parents"),
        )
        .withColumn(
            "played",
            F.filter("lines", lambda line: (line["card"] != "") & (line["copies"] > 0)),
        )
        .withColumn("cards", merge_printings(F.col("played")))
    )
    over_limit = F.filter("cards", lambda item: item["copies"] > max_copies)["card"]

    def collect_from_known_lines(names: Column) -> Column:
        return F.sort_array(F.flatten(F.collect_list(F.when(F.col("is_known"), names))))

    audited = groups.groupBy(*ENTRY_KEYS).agg(
        F.sum(total(deduplicate_printings(F.col("lines"))["copies"])).alias(
            "total_cards"
        ),
        F.count_if(~F.col("is_known")).cast("int").alias("unknown_urls"),
        collect_from_known_lines(over_limit).alias("over_limit"),
        collect_from_known_lines(F.array_except("parents", "cards.card")).alias(
            "missing_parents"
        ),
    )
    card_violation_count = (
        F.col("unknown_urls") + F.size("over_limit") + F.size("missing_parents")
    )
    return audited.filter(
        (F.col("total_cards") != deck_size) | (card_violation_count > 0)
    )
