"""Queries that validate, flatten and load tournament files and card records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.operators import catalog, documents, integrity, staging
from deckmeta.operators.checked import accepted
from deckmeta.operators.relational import lookup_join
from deckmeta.plans import loading, refresh, reports, upkeep, warehouse
from deckmeta.plans.metagame import Metagame
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.folder import Folder
from deckmeta.sources.scratch import materialize, new_folder
from deckmeta.sources.staging_area import StagingArea
from deckmeta.sources.tables import read_for_parsing, read_table
from deckmeta.sources.versions import Versions


def validate_tournament_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each file can be loaded and, if not, which part failed validation."""
    return loading.validate_files(
        _read_tournament_files(spark, folder), new_folder(spark, "validation")
    )


def compact_tournament_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the accepted files into one nested table that preserves all player fields."""
    return loading.compact_files(
        _read_tournament_files(spark, folder), new_folder(spark, "documents")
    )


def tournament_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count players, non-empty decklists and matches per accepted file."""
    return documents.compute_ingest_counts(_read_valid_documents(spark, folder))


def stage_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed tournament header of every accepted file."""
    return staging.stage_tournaments(_read_valid_documents(spark, folder))


def stage_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deck lines of every accepted file."""
    return staging.stage_decklists(_read_valid_documents(spark, folder))


def stage_entrants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the players in every accepted file, with name, placing and country."""
    return staging.stage_entrants(_read_valid_documents(spark, folder))


def stage_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every match in the accepted files, with consecutive IDs starting at 1."""
    return staging.stage_matches(
        staging.allocate_match_id_ranges(_read_valid_documents(spark, folder))
    )


def stage_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return one score per match and player from the accepted files."""
    matches = materialize(
        _read_valid_documents(spark, folder).select("id", "file_path", "matches")
    )
    seated_matches = staging.build_seated_matches(
        matches, staging.allocate_match_id_ranges(matches)
    )
    return staging.stage_match_results(seated_matches).drop("seat")


def stage_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first valid record for each printing, with typed columns."""
    return loading.load_cards(
        read_table(spark, folder, "card_records"), new_folder(spark, "card-records")
    )


def load_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five staging tables, and count their rows by tournament."""
    records = read_table(spark, folder, "card_records")
    tables = loading.load_staging_tables(
        _read_tournament_files(spark, folder), records, new_folder(spark, "staging")
    )
    results = tables["wrk_match_results"].join(
        tables["wrk_matches"], "match_id", "left"
    )
    return integrity.manifest({**tables, "wrk_match_results": results})


def load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of files read, files rejected and accepted content, collected while storing the parsed files."""
    totals = (
        loading.parse_loads(_read_tournament_files(spark, folder))
        .quarantine(new_folder(spark, "totals"))
        .totals
    )
    metrics = spark.range(1).select(
        *(F.lit(total).cast("long").alias(name) for name, total in totals.items())
    )
    return metrics.withColumnRenamed("rows", "files")


def staged_results(spark: SparkSession, folder: str) -> DataFrame:
    """Import the flat tables into bucketed staging tables, and read back every result with its outcome and deck."""
    game = Metagame.from_staging(
        StagingArea.current(_build_staging_folder(spark, folder))
    )
    return game.outcomes.join(game.decks, list(ENTRY_KEYS), "left")


def append_new_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Append new tournaments from the files to a copy of the flat tables, and return each file's load outcome."""
    output = new_folder(spark, "staging")
    loading.import_flat_tables(_read_flat_tables(spark, folder), output)
    return loading.append_new_tournaments(_read_tournament_files(spark, folder), output)


def merge_card_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored catalog with newly collected printings, and recompute the final-stage flags."""
    fetches = read_for_parsing(spark, folder, "catalog_pages")
    records = read_table(spark, folder, "card_records")
    return catalog.flag_last_evolution(
        warehouse.refresh_catalog(fetches, records, new_folder(spark, "catalog"))
    )


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from the flat tables, refresh it with the files and card pages, and return the changes."""
    output = _build_warehouse_folder(spark, folder)
    return refresh.refresh_warehouse(
        _read_tournament_files(spark, folder),
        read_for_parsing(spark, folder, "catalog_pages"),
        output,
    )


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a warehouse built from the flat tables, and reconcile it with a full rebuild by table and tournament."""
    output = _build_warehouse_folder(spark, folder)
    refresh.refresh_warehouse(
        _read_tournament_files(spark, folder),
        read_for_parsing(spark, folder, "catalog_pages"),
        output,
    )
    return upkeep.audit_warehouse(Versions(output).open()).content


def files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the files, write the dashboard reports, and return each entry enriched with deck and player metrics."""
    records = read_table(spark, folder, "card_records")
    tables = reports.files_to_reports(
        _read_tournament_files(spark, folder), records, new_folder(spark, "reports")
    )
    decks = tables["top_cut_conversion"].select("deck", "conversion", "lift")
    decks = decks.toDF("deck", "deck_conversion", "deck_lift")
    careers = tables["player_careers"].select(
        "player_id", "tournament_count", "titles", "wins", "main_deck"
    )
    careers = careers.toDF(
        "player_id", "career_tournaments", "career_titles", "career_wins", "main_deck"
    )
    return lookup_join(
        lookup_join(tables["entry_records"], decks, ["deck"], "left"),
        careers,
        ["player_id"],
        "left",
    )


def _build_warehouse_folder(spark: SparkSession, folder: str) -> Folder:
    """Create an output folder with the flat tables staged and the warehouse derived from them."""
    output = _build_staging_folder(spark, folder)
    warehouse.derive_warehouse(
        Metagame.from_staging(StagingArea.current(output)), output
    )
    return output


def _build_staging_folder(spark: SparkSession, folder: str) -> Folder:
    """Create an output folder whose staging area contains the flat tables and the catalog."""
    output = new_folder(spark, "staging")
    cards = catalog.stage_cards(read_table(spark, folder, "card_records"))
    loading.import_flat_tables(_read_flat_tables(spark, folder), output, cards)
    return output


def _read_flat_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the flat source tables that a warehouse is derived from."""
    names = ("tournaments", "deck_lines", "tournament_matches", "match_results")
    return {name: read_table(spark, folder, name) for name in names}


def _read_tournament_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_for_parsing(spark, folder, "tournament_files")


def _read_valid_documents(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(documents.parse_files(_read_tournament_files(spark, folder)))
