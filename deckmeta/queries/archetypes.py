"""Reports on archetypes: popularity, results, counters and trends."""

from pyspark.sql import DataFrame, SparkSession

from deckmeta.analytics import archetypes, counters, trends
from deckmeta.operators import matchups
from deckmeta.operators.decks import get_final_stage_lines
from deckmeta.operators.outcomes import get_decided_duels
from deckmeta.plans import reports
from deckmeta.plans.metagame import Metagame
from deckmeta.sources.scratch import materialize, new_folder


def entry_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fact table: each entry's archetype, date, placing and match record."""
    facts = reports.entry_records(Metagame.from_tables(spark, folder))
    return new_folder(spark, "facts").replace("entry_records", facts)


def archetype_share_by_set(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archetype's share of entries per card set era."""
    game = Metagame.from_tables(spark, folder)
    return archetypes.compute_share_by_set(game.with_era(game.entries))


def archetype_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archetype's overall record and win rate, with a lower bound that penalizes small samples."""
    game = Metagame.from_tables(spark, folder)
    return archetypes.compute_win_rates(game.with_record(game.entries))


def top_cut_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each archetype reaches the top eight or wins in larger tournaments."""
    return reports.top_cut_conversion(Metagame.from_tables(spark, folder))


def approx_finish_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each archetype's placings, normalized by tournament size."""
    game = Metagame.from_tables(spark, folder)
    return archetypes.compute_placing_quartiles(
        game.with_tournament(game.placed_entries)
    )


def matchup_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise archetype win rates across all tournaments."""
    return matchups.matchup_matrix(Metagame.from_tables(spark, folder).matchups)


def best_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three most reliable counters to each archetype per card set era."""
    game = Metagame.from_tables(spark, folder)
    return counters.find_best_counters(game.with_era(game.meetings))


def expected_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archetype's expected win rate against each month's metagame."""
    game = Metagame.from_tables(spark, folder)
    game.decks = materialize(game.decks)
    return counters.compute_expected_win_rates(
        trends.monthly_shares(game.dated_entries), game.head_to_head
    )


def element_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute matchup results by lead creature element, and the effect of printed weaknesses."""
    game = Metagame.from_tables(spark, folder)
    return counters.compute_element_matchups(
        get_decided_duels(game.pairs),
        get_final_stage_lines(game.table("deck_lines"), game.flagged_cards),
    )


def weekly_archetype_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archetype's weekly share, previous-week share and rolling four-week share."""
    return trends.compute_weekly_trend(
        trends.count_weekly_entries(Metagame.from_tables(spark, folder).dated_entries)
    )


def weekly_meta_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each week's metagame diversity and its shift from the previous week with entries."""
    return trends.compute_weekly_shift(
        trends.count_weekly_entries(Metagame.from_tables(spark, folder).dated_entries)
    )
