"""Queries that run the collection jobs and maintain stored pages."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.extract.listings import extract_collected_ids
from deckmeta.operators.fetches import get_current_pages
from deckmeta.plans import collection, loading, strict
from deckmeta.sources import page_cache
from deckmeta.sources.folder import Folder, run_concurrently
from deckmeta.sources.page_store import PageStore
from deckmeta.sources.scratch import materialize, new_folder
from deckmeta.sources.tables import read_for_parsing, read_table


def collect_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Write one nested JSON document per complete tournament that has no file yet, and return the documents."""
    collected_ids = extract_collected_ids(read_table(spark, folder, "tournament_files"))
    fetches = read_for_parsing(spark, folder, "site_pages")
    return collection.collect_tournaments(
        fetches, new_folder(spark, "tournaments"), collected_ids
    )


def collect_from_page_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a crawler cache, collect from it, and return the documents with their shared keys."""
    fetches = read_for_parsing(spark, folder, "site_pages")
    output = new_folder(spark, "from-cache")
    page_cache.write_page_cache(get_current_pages(fetches), output.location("crawler"))
    collected_ids = extract_collected_ids(read_table(spark, folder, "tournament_files"))
    return collection.collect_from_cache(
        output.location("crawler"), fetches, output, collected_ids
    )


def collect_card_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON card catalog of the collected sets, and return its records."""
    return collection.collect_card_catalog(
        read_for_parsing(spark, folder, "catalog_pages"), new_folder(spark, "cards")
    )


def collect_set_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON list of card sets, and return each set's name, code, release date and size."""
    return collection.collect_set_index(
        read_table(spark, folder, "catalog_pages"), new_folder(spark, "sets")
    )


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Write the next crawl frontier, and return every required URL with whether it needs fetching."""
    collected_ids = extract_collected_ids(read_table(spark, folder, "tournament_files"))
    return collection.plan_crawl(
        read_table(spark, folder, "site_pages"),
        new_folder(spark, "frontier"),
        collected_ids,
    )


def card_crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Write the card site's crawl frontier, and return every required URL with its state and failed fetches."""
    return collection.plan_card_crawl(
        read_for_parsing(spark, folder, "catalog_pages"), new_folder(spark, "frontier")
    )


def strict_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run collection and loading in strict (all-or-nothing) mode, and return each job's publish status and blockers."""
    pages, card_pages, files = (
        read_for_parsing(spark, folder, name)
        for name in ("site_pages", "catalog_pages", "tournament_files")
    )
    output = new_folder(spark, "strict")

    def run_strict_job(job: Callable[..., object], *args: DataFrame | Folder) -> None:
        with suppress(strict.BlockedError):
            job(*args, strict=True)

    run_concurrently(
        spark,
        partial(
            run_strict_job,
            collection.collect_tournaments,
            pages,
            output,
            extract_collected_ids(files),
        ),
        partial(run_strict_job, collection.collect_card_catalog, card_pages, output),
        partial(
            run_strict_job,
            loading.load_staging_tables,
            files,
            read_table(spark, folder, "card_records"),
            output,
        ),
    )
    return strict.verdicts(output)


def upsert_page_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all fetches into a new page store in two batches, and return its current pages."""
    fetches = read_table(spark, folder, "site_pages")
    store = PageStore(new_folder(spark, "page-store"))
    in_first_batch = F.xxhash64("fetch_id") < 0
    store.merge(fetches.filter(in_first_batch))
    store.merge(fetches.filter(~in_first_batch))
    return store.current()


def compact_page_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store all fetches, compact the store, and report the retained and dropped fetches per URL."""
    store = PageStore(new_folder(spark, "page-store"))
    store.add(read_table(spark, folder, "site_pages"))
    return store.compact()


def import_page_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the current pages through a one-file-per-page cache, and report the URLs whose page is lost."""
    pages = materialize(get_current_pages(read_table(spark, folder, "site_pages")))
    output = new_folder(spark, "page-cache")
    page_cache.write_page_cache(pages, output.location("crawler"))
    imported = output.replace(
        "cached_pages", page_cache.read_page_cache(spark, output.location("crawler"))
    )
    return page_cache.audit_page_cache(pages, imported)
