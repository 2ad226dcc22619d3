"""Transformations from raw deck lines to archetypes and clean decklists.

Lines are joined to the catalog first and then partially aggregated into one set per entry before the shuffle. The
set size is bounded by the catalog, and repeated lines are deduplicated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import bind, fingerprint, deduplicate_consecutive, total
from deckmeta.operators.relational import lookup_join
from deckmeta.schemas import ENTRY_KEYS


def get_final_stage_lines(lines: DataFrame, flagged_cards: DataFrame) -> DataFrame:
    """Return the entry keys and ``card_url`` of each final-stage creature line, joined to its catalog row."""
    final_cards = flagged_cards.filter("is_last_evolution").withColumnRenamed(
        "full_url", "card_url"
    )
    return lookup_join(lines.select(*ENTRY_KEYS, "card_url"), final_cards, ["card_url"])


def assign_deck_archetypes(lines: DataFrame, flagged_cards: DataFrame) -> DataFrame:
    """Derive each entry's ``deck`` name from its final-stage creatures and list their printings in ``card_urls``.

    Entries without a final-stage creature are dropped. ``deck`` is null if none of those creatures has a name.
    """
    aggregated = (
        get_final_stage_lines(lines, flagged_cards)
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.collect_set("name").alias("names"),
            F.collect_set("card_url").alias("card_urls"),
        )
    )
    deck = F.when(F.size("names") > 0, F.array_join(F.sort_array("names"), ", "))
    return aggregated.select(
        "player_id", "tournament_id", deck.alias("deck"), "card_urls"
    )


def build_deck_card_bridge(archetypes: DataFrame) -> DataFrame:
    """Build the bridge table linking each archetype to every final-stage printing played in it."""
    return count_deck_card_uses(archetypes).drop("uses")


def count_deck_card_uses(archetypes: DataFrame) -> DataFrame:
    """Return the rows of ``build_deck_card_bridge`` with ``uses``, the number of entries for each row."""
    deck_cards = archetypes.select("deck", F.explode("card_urls").alias("card_url"))
    return deck_cards.groupBy("deck", "card_url").agg(F.count("*").alias("uses"))


def build_decklists(
    lines: DataFrame, cards: DataFrame, card_column: str = "name"
) -> DataFrame:
    """Return one row per entry with ``cards``, a sorted array of ``card`` and ``copies`` structs.

    Only named catalog cards are included, and entries with none are dropped. ``card_column`` is the catalog column
    that identifies a card in the decklists.
    """
    return _collect_lines_by_entry(lines, cards, card_column).select(
        *ENTRY_KEYS, merge_printings(F.col("lines")).alias("cards")
    )


def deck_contents(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per entry and named catalog card, with its ``copies`` and the number of ``printings`` used."""
    merged = merge_printings(F.col("lines"), ("card", "copies", "printings"))
    return _collect_lines_by_entry(lines, cards, "name").select(
        *ENTRY_KEYS, F.inline(merged)
    )


def deduplicate_decklists(decklists: DataFrame) -> DataFrame:
    """Return each distinct ``cards`` value with its decklist count (``lists``) and the ``first`` entry that uses it."""
    return decklists.groupBy(fingerprint(F.col("cards")).alias("fingerprint")).agg(
        F.first("cards").alias("cards"),
        F.count("*").alias("lists"),
        F.min(F.struct(*ENTRY_KEYS)).alias("first"),
    )


def join_results_to_entries(decklists: DataFrame, results: DataFrame) -> DataFrame:
    """Join results keyed by the ``fingerprint`` from ``deduplicate_decklists`` back to all matching entries."""
    entries = decklists.select(
        *ENTRY_KEYS, fingerprint(F.col("cards")).alias("fingerprint")
    )
    return lookup_join(entries, results, ["fingerprint"]).drop("fingerprint")


def catalog_line_struct(card_column: str = "name") -> Column:
    """Build a struct of ``card``, ``printing`` and ``copies`` from a deck line joined to the catalog.

    A hash of the URL is sufficient for ``printing``, since it only has to distinguish the few printings in one decklist.
    """
    return F.struct(
        F.col(card_column).alias("card"),
        F.xxhash64("card_url").alias("printing"),
        F.col("card_count").cast("long").alias("copies"),
    )


def deduplicate_printings(lines: Column) -> Column:
    """Deduplicate an array of ``catalog_line_struct`` values by printing, keeping the one with the most copies."""
    return deduplicate_consecutive(F.sort_array(lines, asc=False), "printing")


def merge_printings(
    lines: Column, fields: Sequence[str] = ("card", "copies")
) -> Column:
    """Sum copies across printings in an array of ``catalog_line_struct`` values.

    Returns a sorted array with one struct per card. ``fields`` may also include ``printings``.
    """

    def aggregate_by_card(printings: Column) -> Column:
        def build_card_struct(card: Column) -> Column:
            counts = F.filter(printings, lambda line: line["card"] == card)["copies"]
            values = {
                "card": card,
                "copies": total(counts),
                "printings": F.size(counts),
            }
            return F.struct(*(values[field].alias(field) for field in fields))

        return F.transform(F.array_distinct(printings["card"]), build_card_struct)

    all_cards_unique = F.size(F.array_distinct(lines["card"])) == F.size(lines)
    columns = {
        "card": lines["card"],
        "copies": lines["copies"],
        "printings": F.array_repeat(F.lit(1), F.size(lines)),
    }
    unmerged = F.arrays_zip(*(columns[field].alias(field) for field in fields))
    return F.sort_array(
        F.when(all_cards_unique, unmerged).otherwise(
            bind(deduplicate_printings(lines), aggregate_by_card)
        )
    )


def _collect_lines_by_entry(
    lines: DataFrame, cards: DataFrame, card_column: str
) -> DataFrame:
    named_cards = cards.filter(F.col("name") != "").select(
        F.col("full_url").alias("card_url"), card_column
    )
    matched_lines = lookup_join(
        lines.filter(F.col("card_count") > 0), named_cards, ["card_url"]
    )
    return matched_lines.groupBy(*ENTRY_KEYS).agg(
        F.collect_set(catalog_line_struct(card_column)).alias("lines")
    )
