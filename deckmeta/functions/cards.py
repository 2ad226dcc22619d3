"""Column expressions for parsing card and set text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deckmeta.functions.arrays import last_where
from deckmeta.functions.text import null_to_empty, strip, strip_label, to_integer
from deckmeta.settings import CREATURE_TYPE_PREFIX, PROMO_SET, RELEASE_ORDER


def is_creature(card_type: Column) -> Column:
    return card_type.startswith(CREATURE_TYPE_PREFIX)


def parse_deck_line(heading: Column, href: Column, text: Column) -> Column:
    """Parse a link like ``2 Oak (A1-2)`` under a heading like ``Support (15)``. Assumes a single-digit count."""
    return F.struct(
        F.substring_index(heading, " ", 1).alias("type"),
        href.alias("url"),
        F.substr(text, F.lit(3)).alias("name"),
        to_integer(F.substring(text, 1, 1)).alias("count"),
    )


def parse_type_line(line: Column) -> list[Column]:
    """Parse ``Creature - Stage 1 - Evolves from Sprout`` into ``card_type``, ``stage`` and ``evolves_from``."""
    parts = F.split(line, " - ", 2)
    details = null_to_empty(F.get(parts, 1))
    return [
        strip(F.get(parts, 0)).alias("card_type"),
        F.regexp_extract(details, "Basic|Stage 1|Stage 2", 0).alias("stage"),
        strip(F.regexp_extract(details, r"(?sU)Evolves from\s(.*)", 1)).alias(
            "evolves_from"
        ),
    ]


def parse_title_line(line: Column) -> list[Column]:
    """Parse ``Oak - Grass - 120 HP`` into the string columns ``element_type`` and ``hp``."""
    parts = F.split(line, " - ")
    return [
        strip(null_to_empty(F.get(parts, 1))).alias("element_type"),
        strip_label(F.get(parts, 2), "HP").alias("hp"),
    ]


def parse_attack(line: Column) -> Column:
    """Drop the energy cost that opens a stripped line like ``GG Root Slam 60``; a lone word stays."""
    return F.regexp_replace(line, r"(?U)\A\S++\s+", "")


def parse_weakness_retreat(text_nodes: Column) -> list[Column]:
    """Parse ``weakness`` and ``retreat`` from labeled text nodes, using the last node with each label."""
    weakness = last_where(text_nodes, lambda node: node.contains("Weakness:"))
    retreat = last_where(
        text_nodes, lambda node: node.contains("Retreat:") & ~node.contains("Weakness:")
    )
    return [
        strip_label(weakness, "Weakness:").alias("weakness"),
        strip_label(retreat, "Retreat:").alias("retreat"),
    ]


def split_set_name(cell: Column) -> list[Column]:
    """Split ``First DawnA1a`` before its last capital A into ``set_name`` and ``set_code``."""
    code = F.concat(F.lit("A"), strip(F.substring_index(cell, "A", -1)))
    return [
        strip(F.regexp_replace(cell, r"A[^A]*+\z", "")).alias("set_name"),
        F.when(cell.contains("A"), code).otherwise("").alias("set_code"),
    ]


def set_code_from_name(card_name: Column) -> Column:
    """Extract the set code from the first parentheses in a card name: ``Oak (A1a-5)`` yields ``A1a``."""
    set_code = F.regexp_extract(card_name, r"\A[^()]*+\(([^)-]*+)[^)]*+\)", 1)
    return (
        F.when(card_name.contains("(A"), set_code)
        .when(card_name.contains("(P"), PROMO_SET)
        .otherwise("No extension")
    )


def set_rank(label: Column, release_order: Sequence[str] = RELEASE_ORDER) -> Column:
    """Rank a set label like ``First Dawn (A1)`` by release order: 2 for the oldest, 1 for promos and unknown sets."""
    ranks = [
        F.when(label.contains(f"({code})"), rank)
        for rank, code in enumerate(release_order, start=2)
    ]
    return F.coalesce(*ranks, F.lit(1))
