"""Data quality queries for the crawl and the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from deckmeta.analytics import quality
from deckmeta.extract import cards
from deckmeta.extract.scrape import scrape_kind
from deckmeta.operators import integrity
from deckmeta.operators.checked import accepted
from deckmeta.operators.documents import parse_files
from deckmeta.plans import monitoring, tracing
from deckmeta.plans.metagame import Metagame
from deckmeta.sources.scratch import new_folder
from deckmeta.sources.tables import read_for_parsing, read_table


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a report of duplicate keys and orphaned foreign keys in the flat tables."""
    table_names = (
        "tournaments",
        "deck_lines",
        "card_records",
        "tournament_matches",
        "match_results",
    )
    violations = integrity.integrity_violations(
        *(read_table(spark, folder, name) for name in table_names)
    )
    return new_folder(spark, "integrity").replace(
        "reports/integrity_violations", violations
    )


def page_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current pages of each kind that are invalid or incomplete, an early sign that a site has changed."""
    return monitoring.summarize_page_errors(
        *(
            read_for_parsing(spark, folder, name)
            for name in ("site_pages", "catalog_pages")
        )
    )


def trace_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Report each tournament's progress from listing to staging, and write those not loaded to a backlog."""
    fetches, files = (
        read_for_parsing(spark, folder, name)
        for name in ("site_pages", "tournament_files")
    )
    return tracing.trace_tournaments(
        fetches, files, Metagame.from_tables(spark, folder), new_folder(spark, "trace")
    )


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the site's listed cards with the catalog per set, and report decklists affected by missing cards."""
    listed_sets = cards.extract_listed_sets(
        scrape_kind(read_table(spark, folder, "catalog_pages"), cards.SET_INDEX)
    )
    metagame = Metagame.from_tables(spark, folder)
    return quality.compute_catalog_coverage(
        listed_sets, metagame.table("cards"), metagame.table("deck_lines")
    )


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields where stored printings differ from their current pages. Catalog merges never update these."""
    pages = cards.validate_card_pages(
        scrape_kind(read_for_parsing(spark, folder, "catalog_pages"), cards.CARD_PAGES)
    )
    return quality.detect_catalog_drift(
        Metagame.from_tables(spark, folder).table("cards"), accepted(pages)
    )


def file_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return files that duplicate a tournament, flagging changes to its header, players or matches."""
    return quality.find_file_revisions(
        accepted(parse_files(read_for_parsing(spark, folder, "tournament_files")))
    )


def unmatched_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return player ids in match results that match no entrant of the tournament, with the most likely entrant."""
    metagame = Metagame.from_tables(spark, folder)
    return quality.find_unmatched_players(metagame.outcomes, metagame.table("entrants"))


def double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return tournaments whose matches appear to have been reloaded under new ids and are double-counted."""
    metagame = Metagame.from_tables(spark, folder)
    return quality.detect_duplicate_loads(
        metagame.matches.seated, metagame.table("tournaments")
    )
