"""Reports on players and participation."""

from pyspark.sql import DataFrame, SparkSession

from deckmeta.analytics import circles, players
from deckmeta.plans import reports
from deckmeta.plans.metagame import Metagame


def player_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each player's tournaments, titles, match record and most-played archetype."""
    return reports.player_careers(Metagame.from_tables(spark, folder))


def deck_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count archetype transitions between players' consecutive entries."""
    return players.count_deck_switches(
        Metagame.from_tables(spark, folder).dated_entries
    )


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention in later months for each monthly cohort of new players."""
    game = Metagame.from_tables(spark, folder)
    return players.retention(game.with_tournament(game.table("entrants")))


def participation_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries, players and tournaments by month, organizer and country, with all subtotals."""
    game = Metagame.from_tables(spark, folder)
    return players.build_participation_cube(game.with_tournament(game.entrants))


def recomputed_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each tournament's standings from its results, breaking ties by opponent strength."""
    return players.recompute_standings(Metagame.from_tables(spark, folder).pairs)


def player_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the player match graph, which reveal isolated player groups."""
    return circles.find_player_components(Metagame.from_tables(spark, folder).matches)
