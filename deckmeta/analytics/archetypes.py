"""Archetype popularity and performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.scores import sum_outcome_counts, wilson_lower_bound
from deckmeta.operators.relational import with_group_totals, with_rank
from deckmeta.sources.scratch import materialize


def compute_share_by_set(era_entries: DataFrame) -> DataFrame:
    """Return each archetype's entry count, player count, share and popularity rank per set era."""
    counts = materialize(
        era_entries.groupBy("extension_max", "deck").agg(
            F.count("*").alias("entries"),
            F.count_distinct("player_id").alias("players"),
        )
    )
    shares = with_group_totals(
        counts, ["extension_max"], F.sum("entries").alias("era_entries")
    ).select(*counts.columns, (F.col("entries") / F.col("era_entries")).alias("share"))
    return with_rank(shares, ["extension_max"], ["entries"], "popularity_rank")


def compute_win_rates(entries_with_record: DataFrame) -> DataFrame:
    """Return each archetype's record, win rate over decided matches and the Wilson lower bound of that rate."""
    totals = entries_with_record.groupBy("deck").agg(
        F.count("*").alias("entries"), *sum_outcome_counts()
    )
    wins = F.col("wins")
    decided = F.col("wins") + F.col("losses")
    return totals.withColumns(
        {
            "win_rate": F.try_divide(wins, decided),
            "win_rate_low": wilson_lower_bound(wins, decided),
        }
    )


def top_cut_conversion(
    placed_entries: DataFrame, min_field_size: int = 16
) -> DataFrame:
    """Return each archetype's top-8 conversion rate in larger tournaments and its ``lift`` over the overall rate."""
    placing = F.col("final_placing")
    counts = materialize(
        placed_entries.filter(F.col("field_size") >= min_field_size)
        .groupBy("deck")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(placing <= 8).alias("top8"),
            F.count_if(placing == 1).alias("titles"),
        )
    )
    overall_rate = counts.agg(F.try_divide(F.sum("top8"), F.sum("entries"))).scalar()
    rates = counts.withColumn("conversion", F.col("top8") / F.col("entries"))
    return rates.withColumn("lift", F.try_divide("conversion", overall_rate))


def compute_placing_quartiles(
    placed_entries: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quartiles of placing divided by field size for each archetype, using mergeable sketches.

    The rank error of each quartile is at most ``1 / accuracy`` of the archetype's entry count.
    """
    finishes = placed_entries.filter(F.col("final_placing") <= F.col("field_size"))
    quartiles = F.percentile_approx(
        F.col("final_placing") / F.col("field_size"), [0.25, 0.5, 0.75], accuracy
    )
    deck_stats = finishes.groupBy("deck").agg(
        F.count("*").alias("entries"), quartiles.alias("quartiles")
    )
    quartile_cols = [
        F.col("quartiles")[index].alias(name)
        for index, name in enumerate(("p25", "p50", "p75"))
    ]
    return deck_stats.select("deck", "entries", *quartile_cols)
