"""The card catalog: one row per printing, with the final-evolution flag used to derive archetype names.

No broadcast hints are used. The catalog is derived with semi and anti joins only, so Spark's size estimate stays
that of the source file: the catalog is broadcast when it is small and shuffled otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.functions.cards import is_creature, set_code_from_name
from deckmeta.functions.text import to_integer
from deckmeta.operators.checked import accepted, first_failure_reason
from deckmeta.operators.relational import first_per_key
from deckmeta.schemas import CARD_FIELDS


def validate_card_records(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each raw card record, or null if the record is valid."""
    hp = F.col("hp")
    return records.select(
        "*",
        first_failure_reason(
            missing_url=F.col("full_url").isNull(),
            bad_hp=(hp != "") & to_integer(hp).isNull(),
        ),
    )


def stage_cards(records: DataFrame) -> DataFrame:
    """Return the first valid record for each printing, with ``hp`` cast to an integer."""
    first_records = first_per_key(
        accepted(validate_card_records(records)), ["full_url"], "record_pos"
    )
    return first_records.withColumn(
        "hp", to_integer(F.nullif(F.col("hp"), F.lit("")))
    ).select(*CARD_FIELDS)


def flag_last_evolution(cards: DataFrame) -> DataFrame:
    """Add ``is_last_evolution``, which is true if no card evolves from this name and null for non-creatures."""
    parents = cards.select(F.col("evolves_from").alias("parent"))
    is_parent = F.col("name") == F.col("parent")
    is_creature_card = is_creature(F.col("card_type"))
    non_final_cards = cards.join(parents, is_parent, "left_semi").withColumn(
        "is_last_evolution", F.when(is_creature_card, False)
    )
    final_cards = cards.join(parents, is_parent, "left_anti").withColumn(
        "is_last_evolution", F.when(is_creature_card, True)
    )
    return non_final_cards.unionByName(final_cards)


def assign_card_ids(cards: DataFrame) -> DataFrame:
    """Return the named printings with a zero-based ``card_id`` per distinct name, assigned in sorted order."""
    return cards.filter(F.col("name") != "").withColumn(
        "card_id", F.dense_rank().over(Window.orderBy("name")) - 1
    )


def get_played_cards(lines: DataFrame) -> DataFrame:
    """Return the distinct creature printings in the deck lines, with the set code parsed from the card name."""
    return count_played_card_uses(lines).drop("uses")


def count_played_card_uses(lines: DataFrame) -> DataFrame:
    """Return the rows of ``get_played_cards`` with ``uses``, the number of deck lines for each row."""
    creatures = lines.filter(is_creature(F.col("card_type"))).groupBy(
        "card_type", "card_name", "card_url"
    )
    return creatures.agg(
        set_code_from_name(F.col("card_name")).alias("extension"),
        F.count("*").alias("uses"),
    )
