"""Card usage and win-rate impact metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.functions.dates import month_start, months_apart
from deckmeta.schemas import ENTRY_KEYS


def compute_monthly_usage(dated_decklists: DataFrame) -> DataFrame:
    """Return decklist count, inclusion rate, average copies, rank and months since debut per month and card."""
    usage = (
        _explode_cards(
            dated_decklists.select(
                month_start(F.col("played_at")).alias("month_start"), "cards"
            )
        )
        .groupBy("month_start", "card")
        .agg(
            F.count("*").alias("lists"),
            F.avg("copies").alias("avg_copies"),
            F.count_if("is_first").alias("opened"),
        )
    )
    month_window = Window.partitionBy("month_start")
    debut_month = F.min("month_start").over(Window.partitionBy("card"))
    return usage.select(
        "month_start",
        "card",
        "lists",
        (F.col("lists") / F.sum("opened").over(month_window)).alias("inclusion_rate"),
        "avg_copies",
        F.rank().over(month_window.orderBy(F.desc("lists"))).alias("usage_rank"),
        months_apart(debut_month, F.col("month_start")).alias("months_since_debut"),
    )


def find_core_cards(decklists: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each archetype's consensus decklist. ``is_core`` flags cards with an inclusion rate of at least 90%."""
    by_copies = (
        _explode_cards(decklists.join(entries, list(ENTRY_KEYS)))
        .groupBy("deck", "card", "copies")
        .agg(F.count("*").alias("lists"), F.count_if("is_first").alias("opened"))
    )
    by_card = by_copies.groupBy("deck", "card").agg(
        F.sum("lists").alias("lists"),
        F.sum("opened").alias("opened"),
        F.min_by("copies", F.struct(-F.col("lists"), "copies")).alias("usual_copies"),
    )
    decklist_count = F.sum("opened").over(Window.partitionBy("deck"))
    return by_card.select(
        "deck",
        "card",
        "lists",
        (F.col("lists") / decklist_count).alias("inclusion_rate"),
        "usual_copies",
        (10 * F.col("lists") >= 9 * decklist_count).alias("is_core"),
    )


def compute_win_impact(
    entries: DataFrame, records: DataFrame, decklists: DataFrame, min_matches: int = 20
) -> DataFrame:
    """Compare decided matches, wins and win rates of entries with and without each card, per archetype."""
    entry_results = entries.join(records, list(ENTRY_KEYS)).join(
        decklists, list(ENTRY_KEYS), "left"
    )
    matches = F.col("wins") + F.col("losses")
    wins = F.col("wins")
    is_first = F.col("is_first")
    by_card = (
        _explode_cards(entry_results)
        .groupBy("deck", "card")
        .agg(
            F.sum(matches).alias("matches_with"),
            F.sum(wins).alias("wins_with"),
            F.sum(F.when(is_first, matches)).alias("opened_matches"),
            F.sum(F.when(is_first, wins)).alias("opened_wins"),
        )
    )
    deck_window = Window.partitionBy("deck")
    compared = by_card.select(
        "deck",
        "card",
        "matches_with",
        "wins_with",
        (F.sum("opened_matches").over(deck_window) - F.col("matches_with")).alias(
            "matches_without"
        ),
        (F.sum("opened_wins").over(deck_window) - F.col("wins_with")).alias(
            "wins_without"
        ),
    )
    eligible = compared.filter(
        F.col("card").isNotNull()
        & (F.least("matches_with", "matches_without") >= min_matches)
    )
    return eligible.withColumns(
        {
            f"win_rate_{side}": F.col(f"wins_{side}") / F.col(f"matches_{side}")
            for side in ("with", "without")
        }
    )


def estimate_card_reach(dated_lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Return line counts and approximate distinct players per printing, by month and overall (null month).

    The overall estimate is the union of the monthly HyperLogLog sketches, so the input is scanned once. Sketches
    with ``2 ** 14`` buckets have a standard error below 1%.
    """
    monthly = (
        dated_lines.filter(F.col("card_url").isNotNull())
        .groupBy("card_url", month_start(F.col("played_at")).alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.xxhash64("player_id"), lg_config_k).alias("sketch"),
        )
    )
    return monthly.groupingSets(
        [["card_url", "month_start"], ["card_url"]], "card_url", "month_start"
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )


def _explode_cards(decklists: DataFrame) -> DataFrame:
    """Explode decklists to one row per card. A missing decklist yields a single row with a null card.

    ``is_first`` is true for exactly one row per decklist. Summing over those rows gives decklist-level totals in
    the same aggregation as the card-level totals, which avoids a second scan.
    """
    exploded = decklists.select(
        "*", F.posexplode_outer("cards").alias("position", "item")
    )
    is_first = F.coalesce("position", F.lit(0)) == 0
    return exploded.select(
        "*", "item.card", "item.copies", is_first.alias("is_first")
    ).drop("cards", "position", "item")
