"""Weekly and monthly trends in the archetype distribution."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deckmeta.functions.dates import month_start, week_start
from deckmeta.operators.relational import lookup_join, with_group_totals
from deckmeta.sources.scratch import materialize


def monthly_shares(dated_entries: DataFrame) -> DataFrame:
    """Return ``entries``, total ``month_entries`` and their ratio, ``share``, per ``month_start`` and ``deck``."""
    counts = materialize(
        _count_entries_by_period(
            dated_entries, month_start(F.col("played_at")).alias("month_start")
        )
    )
    with_totals = with_group_totals(
        counts, ["month_start"], F.sum("entries").alias("month_entries")
    )
    return with_totals.withColumn("share", F.col("entries") / F.col("month_entries"))


def count_weekly_entries(dated_entries: DataFrame) -> DataFrame:
    """Count ``entries`` per ``week_start`` and ``deck``."""
    return _count_entries_by_period(
        dated_entries, week_start(F.col("played_at")).alias("week_start")
    )


def compute_weekly_totals(counts: DataFrame) -> DataFrame:
    """Return the total ``week_entries`` for each week that has entries."""
    return counts.groupBy("week_start").agg(F.sum("entries").alias("week_entries"))


def compute_weekly_trend(counts: DataFrame) -> DataFrame:
    """Compute each archetype's weekly share, previous calendar week share and rolling four-calendar-week share."""

    def lookback_window(
        window: WindowSpec, start_weeks_ago: int, end_weeks_ago: int
    ) -> WindowSpec:
        return window.orderBy(F.unix_date("week_start")).rangeBetween(
            -7 * start_weeks_ago, -7 * end_weeks_ago
        )

    global_window = Window.partitionBy()
    deck_window = Window.partitionBy("deck")
    weekly_totals = compute_weekly_totals(counts).withColumns(
        {
            "previous_week_entries": F.sum("week_entries").over(
                lookback_window(global_window, 1, 1)
            ),
            "four_week_entries": F.sum("week_entries").over(
                lookback_window(global_window, 3, 0)
            ),
        }
    )
    previous_entries = F.coalesce(
        F.sum("entries").over(lookback_window(deck_window, 1, 1)), F.lit(0)
    )
    return lookup_join(counts, weekly_totals, ["week_start"]).select(
        "week_start",
        "deck",
        "entries",
        (F.col("entries") / F.col("week_entries")).alias("share"),
        (previous_entries / F.col("previous_week_entries")).alias("previous_share"),
        (
            F.sum("entries").over(lookback_window(deck_window, 3, 0))
            / F.col("four_week_entries")
        ).alias("share_4w"),
    )


def compute_weekly_shift(counts: DataFrame) -> DataFrame:
    """Compute weekly archetype diversity and the total variation distance from the previous week with entries.

    The distance is one minus the overlap of the two distributions, so only archetypes present in both are needed.
    """
    global_window = Window.orderBy("week_start")
    deck_window = Window.partitionBy("deck").orderBy("week_start")
    weekly_totals = compute_weekly_totals(counts).withColumn(
        "last_week", F.lag(F.struct("week_start", "week_entries")).over(global_window)
    )
    lagged_counts = lookup_join(counts, weekly_totals, ["week_start"]).withColumn(
        "last_seen", F.lag(F.struct("week_start", "entries")).over(deck_window)
    )
    # Compare shares over a common denominator so that identical distributions give exactly 0.
    entries = F.col("entries").cast("double")
    week_total = F.col("week_entries").cast("double")
    previous_total = F.col("last_week.week_entries")
    overlap = F.when(
        F.col("last_seen.week_start") == F.col("last_week.week_start"),
        F.least(entries * previous_total, F.col("last_seen.entries") * week_total),
    ).otherwise(0.0)
    return lagged_counts.groupBy("week_start").agg(
        F.sum("entries").alias("entries"),
        F.count("*").alias("archetypes"),
        F.count_if(F.col("last_seen").isNull()).alias("new_archetypes"),
        F.min_by("deck", F.struct(-entries, "deck")).alias("top_deck"),
        (F.max(week_total * week_total) / F.sum(entries * entries)).alias(
            "effective_archetypes"
        ),
        (1 - F.sum(overlap) / F.max(week_total * previous_total)).alias("shift"),
    )


def _count_entries_by_period(dated_entries: DataFrame, period: Column) -> DataFrame:
    return dated_entries.groupBy(period, "deck").agg(F.count("*").alias("entries"))
