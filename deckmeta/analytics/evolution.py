"""Evolution chains: the root of each card's chain and the usage of each chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.operators.relational import lookup_join
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize


def resolve_evolution_roots(cards: DataFrame) -> DataFrame:
    """Return each card name with its ``parent``, ``root_name`` and ``depth``.

    Uses pointer jumping: each iteration doubles the distance covered up the chain. Once an iteration resolves no new
    roots, only cards in or descended from a cycle remain. Their ``root_name`` and ``depth`` are null.
    """
    named_cards = cards.filter(F.col("name") != "")
    names = named_cards.select(F.col("name").alias("parent")).distinct()
    edges = named_cards.join(names, F.col("evolves_from") == F.col("parent"), "left")
    parents = edges.groupBy("name").agg(F.min("parent").alias("parent"))
    paths = materialize(
        parents.withColumns(
            {
                "top": F.coalesce("parent", "name"),
                "steps": F.col("parent").isNotNull().cast("long"),
                "is_rooted": F.col("parent").isNull(),
            }
        )
    )
    while True:
        ancestor_paths = paths.drop("parent").toDF(
            "top", "next_top", "next_steps", "next_is_rooted"
        )
        extended_paths = materialize(
            paths.join(ancestor_paths, "top").select(
                "name",
                "parent",
                F.col("next_top").alias("top"),
                (F.col("steps") + F.col("next_steps")).alias("steps"),
                F.col("next_is_rooted").alias("is_rooted"),
                (F.col("next_is_rooted") & ~F.col("is_rooted")).alias("just_rooted"),
            )
        )
        paths = extended_paths.drop("just_rooted")
        if extended_paths.filter("just_rooted").isEmpty():
            break
    is_rooted = F.col("is_rooted")
    return paths.select(
        "name",
        "parent",
        F.when(is_rooted, F.col("top")).alias("root_name"),
        F.when(is_rooted, F.col("steps")).cast("int").alias("depth"),
    )


def summarize_evolution_chains(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Extend ``resolve_evolution_roots`` with ``family_lists``, the count of entries using any card with that root."""
    roots = resolve_evolution_roots(cards)
    cards_with_root = cards.join(roots.dropna(subset="root_name"), "name")
    printings = materialize(
        cards_with_root.select(F.col("full_url").alias("card_url"), "root_name")
    )
    played_lines = lookup_join(
        lines.filter(F.col("card_count") > 0), printings, ["card_url"]
    )
    roots_per_entry = played_lines.groupBy(*ENTRY_KEYS).agg(
        F.collect_set("root_name").alias("roots")
    )
    root_counts = (
        roots_per_entry.select(F.explode("roots").alias("root_name"))
        .groupBy("root_name")
        .count()
    )
    entry_count = F.when(F.col("root_name").isNotNull(), F.coalesce("count", F.lit(0)))
    return roots.join(root_counts, "root_name", "left").select(
        *roots.columns, entry_count.alias("family_lists")
    )
