"""Command-line interface with one subcommand per job, each taking its input paths and output folder."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deckmeta import schemas
from deckmeta.extract.listings import extract_collected_ids
from deckmeta.operators import catalog
from deckmeta.operators.fetches import get_current_pages
from deckmeta.plans import (
    collection,
    history,
    loading,
    mirror,
    refresh,
    repair,
    reports,
    tracing,
    upkeep,
    warehouse,
)
from deckmeta.plans.metagame import Metagame
from deckmeta.queries import discover_queries
from deckmeta.session import build_session
from deckmeta.settings import DEFAULT_SITES, Sites
from deckmeta.sources import json_files, page_cache
from deckmeta.sources.database import Database
from deckmeta.sources.folder import Folder
from deckmeta.sources.page_store import PageStore
from deckmeta.sources.rejects import rejected_files
from deckmeta.sources.staging_area import TOURNAMENT_TABLES
from deckmeta.sources.text_files import list_files
from deckmeta.sources.versions import Version, Versions
from deckmeta.streaming import decklists, matches, tournaments
from deckmeta.streaming.warehouse import stream_files_to_warehouse

PASSWORD_ENV_VAR = "DECKMETA_DB_PASSWORD"


class Run:
    """Provides a command's Spark session and resolves its inputs and output folder from the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    @property
    def output(self) -> Folder:
        return Folder(self.spark, self.options.output)

    def versions(self) -> Versions:
        versions = Versions(Folder(self.spark, self.options.folder))
        if not versions.numbers():
            raise LookupError(f"Nothing is published in {self.options.folder}.")
        return versions

    def version(self) -> Version:
        return self.versions().open(self.options.version)

    def fetches(self, path: str) -> DataFrame:
        store = PageStore(Folder(self.spark, path))
        return (
            store.history()
            if store.exists
            else self.spark.read.schema(schemas.FETCHES_SCHEMA).parquet(path)
        )

    def fetch_stream(self, path: str) -> DataFrame:
        store = PageStore(Folder(self.spark, path))
        return (
            store.follow()
            if store.exists
            else self.spark.readStream.schema(schemas.FETCHES_SCHEMA).parquet(path)
        )

    def files(self) -> DataFrame:
        return json_files.TOURNAMENT_READERS[self.options.files_layout](
            self.spark, self.options.files
        )

    def cards(self) -> DataFrame:
        return json_files.CARD_READERS[self.options.cards_layout](
            self.spark, self.options.cards
        )

    def collected(self) -> DataFrame | None:
        if not self.options.collected:
            return None
        return extract_collected_ids(
            list_files(self.spark, self.options.collected), prefix=""
        )

    def flagged_cards(self) -> DataFrame:
        return catalog.flag_last_evolution(catalog.stage_cards(self.cards()))

    def staged_game(self) -> Metagame:
        return Metagame.from_tables(self.spark, self.options.staging)

    def database(self) -> Database:
        credentials = {
            "user": self.options.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        properties = {key: value for key, value in credentials.items() if value}
        return Database(
            self.spark, self.options.jdbc_url, properties, self.options.connections
        )

    def sites(self) -> Sites:
        options = self.options
        return Sites(
            options.first_list_url,
            options.card_site,
            tuple(options.sets),
            not options.keep_nul,
        )


def store_pages(run: Run) -> None:
    """Merge a batch of fetches into the page store."""
    PageStore(run.output / "pages").merge(run.fetches(run.options.pages))


def compact_pages(run: Run) -> None:
    """Compact the page store by dropping superseded copies, and report what was retained for each URL."""
    run.output.replace(
        "reports/compacted_pages", PageStore(run.output / "pages").compact()
    )


def import_cache(run: Run) -> None:
    """Import a crawler's one-file-per-page cache as a table."""
    run.output.replace(
        "cached_pages",
        page_cache.read_page_cache(run.spark, run.options.crawler_folder),
    )


def export_cache(run: Run) -> None:
    """Seed a crawler's cache with the stored pages, so that it doesn't fetch them again."""
    page_cache.write_page_cache(
        get_current_pages(run.fetches(run.options.pages)), run.output.path
    )


def plan_crawl(run: Run) -> None:
    """List the URLs to fetch next."""
    collection.plan_crawl(
        run.fetches(run.options.pages), run.output, run.collected(), run.sites()
    )


def plan_card_crawl(run: Run) -> None:
    """List the card site's URLs to fetch next."""
    collection.plan_card_crawl(
        run.fetches(run.options.card_pages), run.output, run.sites()
    )


def collect_tournaments(run: Run) -> None:
    """Append a JSON document for each tournament that is new and complete."""
    fetches = run.fetches(run.options.pages)
    collection.collect_tournaments(
        fetches, run.output, run.collected(), run.sites(), run.options.strict
    )


def collect_from_cache(run: Run) -> None:
    """Collect tournaments from a crawler's cache; only the list pages come from the fetches."""
    crawler_folder = run.options.crawler_folder
    fetches = run.fetches(run.options.pages)
    collection.collect_from_cache(
        crawler_folder,
        fetches,
        run.output,
        run.collected(),
        run.sites(),
        run.options.strict,
    )


def collect_rounds(run: Run) -> None:
    """Overwrite the round-by-round results."""
    collection.collect_round_results(
        run.fetches(run.options.pages), run.flagged_cards(), run.output, run.sites()
    )


def collect_cards(run: Run) -> None:
    """Overwrite the JSON card catalog."""
    collection.collect_card_catalog(
        run.fetches(run.options.card_pages), run.output, run.sites(), run.options.strict
    )


def collect_sets(run: Run) -> None:
    """Overwrite the JSON list of card sets."""
    collection.collect_set_index(run.fetches(run.options.card_pages), run.output)


def validate_files(run: Run) -> None:
    """Quarantine the tournament files that would break a load."""
    loading.validate_files(run.files(), run.output)


def compact_files(run: Run) -> None:
    """Compact tournament files into one nested table."""
    loading.compact_files(run.files(), run.output)


def load_staging(run: Run) -> None:
    """Refresh the staging tables."""
    loading.load_staging_tables(
        run.files(), run.cards(), run.output, run.options.strict
    )


def import_staging(run: Run) -> None:
    """Overwrite the staging tables with externally loaded flat tables and card records."""
    metagame = Metagame.from_tables(run.spark, run.options.tables)
    source = Folder(run.spark, run.options.tables)
    tables = {
        name: metagame.table(name)
        for name in TOURNAMENT_TABLES.values()
        if source.has(f"{name}.parquet")
    }
    loading.import_flat_tables(tables, run.output, metagame.table("cards"))


def write_reports(run: Run) -> None:
    """Refresh the staging tables and overwrite the reports on entries, top cuts and careers."""
    reports.files_to_reports(run.files(), run.cards(), run.output)


def append_tournaments(run: Run) -> None:
    """Append new tournaments to the staging tables."""
    loading.append_new_tournaments(run.files(), run.output)


def merge_cards(run: Run) -> None:
    """Add newly collected printings to the stored catalog."""
    warehouse.refresh_catalog(
        run.fetches(run.options.card_pages), run.cards(), run.output, run.sites()
    )


def derive_warehouse(run: Run) -> None:
    """Derive the warehouse from staging tables."""
    warehouse.derive_warehouse(run.staged_game(), run.output)


def repair_warehouse(run: Run) -> None:
    """Derive the warehouse with duplicate loads removed and player ids corrected."""
    metagame = run.staged_game()
    log_path = run.options.load_log
    external_log = log_path and run.spark.read.schema(
        schemas.INPUT_SCHEMAS["match_loads"]
    ).parquet(log_path)
    repair.repair_warehouse(
        metagame,
        external_log if log_path else metagame.table("match_loads"),
        run.output,
    )


def sync_warehouse(run: Run) -> None:
    """Incrementally sync the staging tables and warehouse to match the given files and cards exactly."""
    use_mtimes = run.options.trust_times and run.options.files_layout == "folder"
    refresh.sync_warehouse(
        run.options.files if use_mtimes else run.files(), run.cards(), run.output
    )


def upsert_files(run: Run) -> None:
    """Upsert new or modified files into the staging tables and warehouse, preserving all other loaded files."""
    refresh.upsert_files(run.files(), run.cards(), run.output)


def refresh_warehouse(run: Run) -> None:
    """Add new files and cards to the staging tables and the warehouse in the output folder."""
    refresh.refresh_warehouse(
        run.files(), run.fetches(run.options.card_pages), run.output, run.sites()
    )


def build_warehouse(run: Run) -> None:
    """Rebuild the staging tables and warehouse from tournament files and the card catalog."""
    warehouse.build_warehouse(run.files(), run.cards(), run.output)


def compact_warehouse(run: Run) -> None:
    """Rewrite all staging and warehouse tables with shard and bucket counts based on their size."""
    warehouse.compact_warehouse(run.output)


def merge_segments(run: Run) -> None:
    """Merge the small segments created by incremental updates, leaving large segments unchanged."""
    upkeep.merge_segments(run.versions().folder)


def audit_warehouse(run: Run) -> None:
    """Verify a version's files and reconcile its warehouse against a full rebuild; fail on any discrepancy."""
    audit = upkeep.audit_warehouse(run.version())
    run.output.replace_all(
        {
            "reports/storage_audit": audit.storage,
            "reports/warehouse_audit": audit.content,
        }
    )
    if not audit.is_clean:
        raise SystemExit(
            f"The warehouse is damaged; see {run.output.location('reports')}."
        )


def mend_warehouse(run: Run) -> None:
    """Recompute missing and incorrect warehouse rows from the staging tables."""
    run.output.replace("reports/mended_rows", upkeep.mend_warehouse(run.output))


def export_warehouse(run: Run) -> None:
    """Export a version's warehouse and reports to new, plain Parquet folders for tools that cannot read its marker."""
    version = run.version()
    for name, df in (
        warehouse.warehouse_tables(version) | reports.read_report_tables(version)
    ).items():
        df.write.parquet(run.output.location(name))


def list_versions(run: Run) -> None:
    """Show the tables of every published version."""
    tables = history.version_history(run.versions().folder)
    tables.show(tables.count(), truncate=False)


def report_rejects(run: Run) -> None:
    """Report a version's rejected files and their rejection reasons."""
    run.output.replace("reports/rejected_files", rejected_files(run.version()))


def compare_versions(run: Run) -> None:
    """Report the warehouse rows that were added and removed between two versions."""
    after = run.version()
    before = run.versions().open(
        after.number - 1 if run.options.since is None else run.options.since
    )
    run.output.replace(
        "reports/warehouse_changes", history.warehouse_changes(before, after)
    )


def restore_version(run: Run) -> None:
    """Restore an earlier version as the current version."""
    run.versions().restore(run.options.version)


def list_superseded(run: Run) -> None:
    """Print the folders that can be deleted because no retained version references them."""
    for path in run.versions().superseded(run.options.keep):
        print(path)


def trace_tournaments(run: Run) -> None:
    """List the tournaments missing from the staging tables and the pipeline stage where each one stopped."""
    fetches = run.fetches(run.options.pages)
    tracing.trace_tournaments(
        fetches,
        run.files(),
        run.staged_game(),
        run.output,
        run.sites(),
        run.options.prefix,
    )


def load_database(run: Run) -> None:
    """Rebuild the warehouse and publish it to a relational database."""
    warehouse.load_database(
        warehouse.build_warehouse(run.files(), run.cards(), run.output), run.database()
    ).show()


def sync_database(run: Run) -> None:
    """Sync a relational database to a published version, writing only the tournaments that differ."""
    mirror.sync_database(run.version(), run.database())


def run_all(run: Run) -> None:
    """Collect new data from both page stores and rebuild the warehouse."""
    pages = run.fetches(run.options.pages)
    card_pages = run.fetches(run.options.card_pages)
    warehouse.pages_to_warehouse(
        pages, card_pages, run.cards(), run.output, run.sites()
    )


def stream_tournaments(run: Run) -> None:
    """Ingest newly arrived tournament files and update the matchup and weekly totals."""
    cards = run.flagged_cards()
    totals = [
        tournaments.matchup_totals(run.output, cards),
        tournaments.weekly_archetypes(run.output, cards),
    ]
    files = json_files.stream_tournament_files(
        run.options.files, run.options.files_layout, run.output
    )
    tournaments.ingest_tournaments(files, run.output, totals)


def stream_warehouse(run: Run) -> None:
    """Publish a version of the staging tables and warehouse for each micro-batch of new or modified files."""
    files = json_files.stream_tournament_files(
        run.options.files, run.options.files_layout, run.output
    )
    stream_files_to_warehouse(files, run.cards(), run.output)


def stream_results(run: Run) -> None:
    """Update match outcomes from newly arrived results."""
    results = run.spark.readStream.schema(
        schemas.INPUT_SCHEMAS["match_results"]
    ).parquet(run.options.results)
    known_matches = run.spark.read.schema(
        schemas.INPUT_SCHEMAS["tournament_matches"]
    ).parquet(run.options.matches)
    matches.track_match_outcomes(results, known_matches, run.output)


def stream_decklists(run: Run) -> None:
    """Parse newly arrived decklist pages."""
    decklists.track_decklists(
        run.fetch_stream(run.options.pages), run.output, run.sites()
    )


def query(run: Run) -> None:
    """Run named queries over a folder of input tables, and write each result as a table."""
    for name in run.options.names:
        run.output.replace(
            name, discover_queries()[name](run.spark, run.options.tables)
        ).show()


def _required_path_option(description: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": description}


_PAGES_OPTIONS = {
    "--pages": _required_path_option(
        "page store or Parquet table of fetches from the tournament site"
    )
}
_CARD_PAGES_OPTIONS = {
    "--card-pages": _required_path_option(
        "page store or Parquet table of fetches from the card site"
    )
}
_COLLECTED_OPTIONS = {
    "--collected": {
        "metavar": "PATH",
        "help": "folder of <id>.json files that were collected elsewhere",
    }
}
_FILES_OPTIONS = {
    "--files": _required_path_option("tournament JSON"),
    "--files-layout": {"choices": json_files.TOURNAMENT_READERS, "default": "folder"},
}
_CARDS_OPTIONS = {
    "--cards": _required_path_option("card catalog"),
    "--cards-layout": {"choices": json_files.CARD_READERS, "default": "array"},
}
_SITES_OPTIONS = {
    "--first-list-url": {"default": DEFAULT_SITES.first_list_url},
    "--card-site": {"default": DEFAULT_SITES.card_site},
    "--sets": {
        "nargs": "+",
        "default": DEFAULT_SITES.collected_sets,
        "help": "codes of the sets to collect",
    },
    "--keep-nul": {
        "action": "store_true",
        "help": "do not rename a player called nul to _nul_",
    },
}
_CACHE_OPTIONS = {
    "--crawler-folder": _required_path_option(
        "the folder that holds the crawler's cache folder"
    )
}
_STAGING_OPTIONS = {
    "--staging": _required_path_option(
        "an output folder with a staging, or a folder of flat tables"
    )
}
_PUBLISHED_OPTIONS = {
    "--folder": _required_path_option(
        "an output folder or page store with published versions"
    )
}
_VERSION_OPTIONS = {"--version": {"type": int, "help": "by default the current one"}}
# JSON Lines is excluded because individual lines have no file name to identify them across runs.
_NAMED_FILES_OPTIONS = _FILES_OPTIONS | {
    "--files-layout": {"choices": ("folder", "table"), "default": "folder"}
}
_SYNCED_FILES_OPTIONS = _NAMED_FILES_OPTIONS | {
    "--trust-times": {
        "action": "store_true",
        "help": "in a folder, read only the files whose time has changed",
    },
}
_STRICT_OPTIONS = {
    "--strict": {
        "action": "store_true",
        "help": "on any bad input, publish nothing and fail",
    }
}
_DATABASE_OPTIONS = {
    "--jdbc-url": {"required": True},
    "--user": {"help": f"the password is read from ${PASSWORD_ENV_VAR}"},
    "--connections": {
        "type": int,
        "default": Database.connections_per_table,
        "help": "connections per table",
    },
}
_RESULTS_OPTIONS = {
    "--results": _required_path_option("Parquet folder of match results"),
    "--matches": _required_path_option("Parquet table of matches"),
}

_COMMAND_OPTIONS = {
    store_pages: _PAGES_OPTIONS,
    compact_pages: {},
    import_cache: _CACHE_OPTIONS,
    export_cache: _PAGES_OPTIONS,
    plan_crawl: _PAGES_OPTIONS | _COLLECTED_OPTIONS | _SITES_OPTIONS,
    plan_card_crawl: _CARD_PAGES_OPTIONS | _SITES_OPTIONS,
    collect_tournaments: _PAGES_OPTIONS
    | _COLLECTED_OPTIONS
    | _SITES_OPTIONS
    | _STRICT_OPTIONS,
    collect_from_cache: _CACHE_OPTIONS
    | _PAGES_OPTIONS
    | _COLLECTED_OPTIONS
    | _SITES_OPTIONS
    | _STRICT_OPTIONS,
    collect_rounds: _PAGES_OPTIONS | _CARDS_OPTIONS | _SITES_OPTIONS,
    collect_cards: _CARD_PAGES_OPTIONS | _SITES_OPTIONS | _STRICT_OPTIONS,
    collect_sets: _CARD_PAGES_OPTIONS,
    validate_files: _FILES_OPTIONS,
    compact_files: _FILES_OPTIONS,
    load_staging: _FILES_OPTIONS | _CARDS_OPTIONS | _STRICT_OPTIONS,
    import_staging: {
        "--tables": _required_path_option("folder of flat tables and card records")
    },
    write_reports: _FILES_OPTIONS | _CARDS_OPTIONS,
    append_tournaments: _FILES_OPTIONS,
    merge_cards: _CARD_PAGES_OPTIONS | _CARDS_OPTIONS | _SITES_OPTIONS,
    derive_warehouse: _STAGING_OPTIONS,
    repair_warehouse: _STAGING_OPTIONS
    | {"--load-log": {"metavar": "PATH", "help": "by default that of the staging"}},
    sync_warehouse: _SYNCED_FILES_OPTIONS | _CARDS_OPTIONS,
    upsert_files: _NAMED_FILES_OPTIONS | _CARDS_OPTIONS,
    refresh_warehouse: _FILES_OPTIONS | _CARD_PAGES_OPTIONS | _SITES_OPTIONS,
    build_warehouse: _FILES_OPTIONS | _CARDS_OPTIONS,
    compact_warehouse: {},
    merge_segments: _PUBLISHED_OPTIONS,
    audit_warehouse: _PUBLISHED_OPTIONS | _VERSION_OPTIONS,
    mend_warehouse: {},
    export_warehouse: _PUBLISHED_OPTIONS | _VERSION_OPTIONS,
    list_versions: _PUBLISHED_OPTIONS,
    report_rejects: _PUBLISHED_OPTIONS | _VERSION_OPTIONS,
    compare_versions: _PUBLISHED_OPTIONS
    | _VERSION_OPTIONS
    | {"--since": {"type": int, "help": "by default the version before"}},
    restore_version: _PUBLISHED_OPTIONS
    | {"--version": {"type": int, "required": True}},
    list_superseded: _PUBLISHED_OPTIONS
    | {"--keep": {"type": int, "default": 2, "help": "versions that stay readable"}},
    trace_tournaments: _PAGES_OPTIONS
    | _FILES_OPTIONS
    | _STAGING_OPTIONS
    | _SITES_OPTIONS
    | {"--prefix": {"default": "", "help": "before <id>.json"}},
    load_database: _FILES_OPTIONS | _CARDS_OPTIONS | _DATABASE_OPTIONS,
    sync_database: _PUBLISHED_OPTIONS | _VERSION_OPTIONS | _DATABASE_OPTIONS,
    run_all: _PAGES_OPTIONS | _CARD_PAGES_OPTIONS | _CARDS_OPTIONS | _SITES_OPTIONS,
    stream_tournaments: _FILES_OPTIONS | _CARDS_OPTIONS,
    stream_warehouse: _NAMED_FILES_OPTIONS | _CARDS_OPTIONS,
    stream_results: _RESULTS_OPTIONS,
    stream_decklists: _PAGES_OPTIONS | _SITES_OPTIONS,
    query: {
        "names": {
            "nargs": "+",
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--tables": _required_path_option(
            "folder of Parquet input tables, or an output folder with a staging"
        ),
    },
}
_COMMANDS_WITHOUT_OUTPUT = (
    list_versions,
    restore_version,
    list_superseded,
    merge_segments,
    sync_database,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="deckmeta", description="Spark jobs for trading-card tournament data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMAND_OPTIONS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        output_option = (
            {}
            if command in _COMMANDS_WITHOUT_OUTPUT
            else {"--output": _required_path_option("output folder")}
        )
        for flag, settings in (options | output_option).items():
            subparser.add_argument(flag, **settings)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deckmeta").setLevel(logging.INFO)
    options.command(Run(SparkSession.getActiveSession() or build_session(), options))
