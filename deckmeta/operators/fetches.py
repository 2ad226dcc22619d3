"""Filtering and deduplication of fetch records, in which a URL may appear many times and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.urls import is_list_url
from deckmeta.operators.relational import first_per_key, lookup_join

FETCH_COLUMNS = ("url", "fetch_id", "fetched_at")


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return fetches with non-null ``html``, including empty pages and error pages."""
    return fetches.filter(F.col("html").isNotNull())


def get_latest_per_url(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, breaking ties by the highest ``fetch_id``."""
    return first_per_key(fetches, ["url"], F.desc("fetched_at"), F.desc("fetch_id"))


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL."""
    return get_latest_per_url(filter_successful_fetches(fetches))


def apply_retention_policy(fetches: DataFrame) -> DataFrame:
    """Keep the current pages, plus every successful list page fetch to preserve each tournament's first listing."""
    versions = filter_successful_fetches(fetches).withColumn(
        "_copy", F.when(is_list_url(F.col("url")), F.col("fetch_id"))
    )
    return first_per_key(
        versions, ["url", "_copy"], F.desc("fetched_at"), F.desc("fetch_id")
    ).drop("_copy")


def drop_stale_list_pages(fetches: DataFrame) -> DataFrame:
    """Drop stale versions of list pages, the only pages that are refetched on every crawl."""
    is_list_page = is_list_url(F.col("url"))
    return fetches.filter(~is_list_page).unionByName(
        get_current_pages(fetches.filter(is_list_page))
    )


def with_is_stored(
    rows: DataFrame, pages: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``is_stored``: whether ``url_col`` exactly matches the URL of one of the successful fetches in ``pages``."""
    stored_urls = (
        pages.select(F.col("url").alias(url_col))
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    return lookup_join(rows, stored_urls, [url_col], "left").fillna(
        {"is_stored": False}
    )
