"""Queries that repair the loaded tables and report the changes."""

from pyspark.sql import DataFrame, SparkSession

from deckmeta.operators import matchups, outcomes
from deckmeta.plans import repair
from deckmeta.plans.metagame import Metagame
from deckmeta.sources.scratch import materialize, new_folder


def remove_double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each tournament's first load, and return the status and differences of every load."""
    metagame = Metagame.from_tables(spark, folder)
    _, load_report = repair.remove_duplicate_loads(
        metagame, metagame.table("match_loads"), new_folder(spark, "cleaned")
    )
    return load_report


def repair_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return every match result with the player's entrant id, the original id and the outcome."""
    repaired, results = repair.repair_player_ids(
        Metagame.from_tables(spark, folder), new_folder(spark, "repaired")
    )
    return outcomes.with_outcome(results, repaired.matches)


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse with deduplicated loads and corrected ids, and compare matchups before and after."""
    metagame = Metagame.from_tables(spark, folder)
    tables = repair.repair_warehouse(
        metagame, metagame.table("match_loads"), new_folder(spark, "repaired")
    )
    matches = metagame.matches._replace(seated=materialize(metagame.matches.seated))
    raw_stats = materialize(
        matchups.compute_matchup_stats(matches, tables["decks"], stored=True)
    )
    return matchups.compare_matchup_stats(
        tables["stats_decks"], raw_stats, "raw_"
    ).drop("raw_match_loose")
