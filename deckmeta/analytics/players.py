"""Player participation, performance and retention reports, designed to avoid skew from very active players."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.functions.dates import month_start, months_apart
from deckmeta.functions.scores import count_outcomes, sum_outcome_counts
from deckmeta.operators.outcomes import player_views
from deckmeta.operators.relational import lookup_join, with_group_totals, with_rank
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize


def summarize_careers(appearances: DataFrame) -> DataFrame:
    """Aggregate player career stats from one row per tournament entry, with date, placing, record and deck if known."""
    per_deck = appearances.groupBy("player_id", "deck").agg(
        F.count("*").alias("tournament_count"),
        F.count_if(F.col("final_placing") == 1).alias("titles"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
        *sum_outcome_counts(),
    )
    deck_sort_key = F.struct(F.col("deck").isNull(), -F.col("tournament_count"), "deck")
    return per_deck.groupBy("player_id").agg(
        F.sum("tournament_count").alias("tournament_count"),
        F.sum("titles").alias("titles"),
        F.min("first_played").alias("first_played"),
        F.max("last_played").alias("last_played"),
        *sum_outcome_counts(),
        F.count("deck").alias("archetypes"),
        F.min_by("deck", deck_sort_key).alias("main_deck"),
    )


def count_deck_switches(dated_entries: DataFrame) -> DataFrame:
    """Count archetype transitions between consecutive entries by the same player."""
    transitions = _with_previous_deck(dated_entries).dropna(subset="from_deck")
    counts = materialize(
        transitions.groupBy("from_deck", F.col("deck").alias("to_deck")).agg(
            F.count("*").alias("moves"), F.count_distinct("player_id").alias("players")
        )
    )
    with_totals = with_group_totals(
        counts, ["from_deck"], F.sum("moves").alias("moves_out")
    )
    return with_totals.select(
        *counts.columns, (F.col("moves") / F.col("moves_out")).alias("share")
    )


def retention(dated_entrants: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, with players grouped by their first active month."""
    activity = dated_entrants.groupBy("player_id").agg(
        F.collect_set(month_start(F.col("played_at"))).alias("months")
    )
    months = activity.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_later = months_apart(F.col("cohort_month"), F.col("month")).alias(
        "months_later"
    )
    counts = months.groupBy("cohort_month", months_later).agg(
        F.count("*").alias("players")
    )
    cohorts = counts.withColumn(
        "cohort_size", F.max("players").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn("retention", F.col("players") / F.col("cohort_size"))


def build_participation_cube(dated_entrants: DataFrame) -> DataFrame:
    """Count entries, players and tournaments by month, organizer and country, including all subtotals.

    ``rolled_up`` is the grouping id, with one bit per rolled-up dimension. It distinguishes subtotals from real nulls.
    """
    dimensions = ("month_start", "organizer", "country")
    members = F.array(
        F.struct(F.lit(True).alias("is_player"), F.col("player_id").alias("member")),
        F.struct(
            F.lit(False).alias("is_player"), F.col("tournament_id").alias("member")
        ),
    )
    monthly = dated_entrants.withColumn("month_start", month_start(F.col("played_at")))
    exploded = monthly.select(*dimensions, F.inline(members))
    # Pre-aggregate at the finest grain, since the cube expands every input row eightfold.
    base_counts = exploded.groupBy(*exploded.columns).agg(F.count("*").alias("entries"))
    grouping_sets = [
        [*dims, "is_player", "member"]
        for size in range(4)
        for dims in combinations(dimensions, size)
    ]
    distinct_members = base_counts.groupingSets(
        grouping_sets, "is_player", "member", *dimensions
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("entries").alias("entries"),
    )
    return distinct_members.groupBy("rolled_up", *dimensions).agg(
        F.sum(F.when(F.col("is_player"), F.col("entries"))).alias("entries"),
        F.count_if("is_player").alias("players"),
        F.count_if(~F.col("is_player")).alias("tournament_count"),
    )


def recompute_standings(
    pairs: DataFrame, win_points: int = 3, draw_points: int = 1
) -> DataFrame:
    """Rank each tournament's players by points, breaking ties by their opponents' total points."""
    player_results = player_views(materialize(pairs.drop("match_id")))
    outcome_aggs = count_outcomes(F.col("label"))
    points = win_points * F.col("wins") + draw_points * F.col("draws")
    records = player_results.groupBy(*ENTRY_KEYS).agg(*outcome_aggs)
    opponents = records.select(
        "tournament_id",
        F.col("player_id").alias("opponent_id"),
        points.alias("opponent_points"),
    )
    standings = (
        lookup_join(player_results, opponents, ["tournament_id", "opponent_id"])
        .groupBy(*ENTRY_KEYS)
        .agg(*outcome_aggs, F.sum("opponent_points").alias("opponent_points"))
        .select(*records.columns, points.alias("points"), "opponent_points")
    )
    return with_rank(
        materialize(standings),
        ["tournament_id"],
        ["points", "opponent_points"],
        "standing",
    )


def _with_previous_deck(dated_entries: DataFrame) -> DataFrame:
    """Add ``from_deck``, the deck of the player's previous entry.

    The first window is partitioned by player and day. The second links consecutive days using only each day's first
    and last entry, so for a very active player that partition is bounded by the number of days.
    """
    order_cols = ("played_at", "tournament_id")
    day = F.col("played_at").cast("date")
    day_window = Window.partitionBy("player_id", day).orderBy(*order_cols)
    lagged = dated_entries.withColumns(
        {
            "from_deck": F.lag("deck").over(day_window),
            "next_deck": F.lead("deck").over(day_window),
        }
    )
    is_interior = F.col("from_deck").isNotNull() & F.col("next_deck").isNotNull()
    boundary_window = Window.partitionBy("player_id", F.when(is_interior, day)).orderBy(
        *order_cols
    )
    return lagged.withColumn(
        "from_deck", F.coalesce("from_deck", F.lag("deck").over(boundary_window))
    ).drop("next_deck")
