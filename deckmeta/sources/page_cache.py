"""Read and write a single-machine crawler's page cache, stored as one file per page in its ``cache`` subdirectory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.functions.urls import page_cache_key
from deckmeta.operators.relational import first_per_key, lookup_join
from deckmeta.sources.scratch import materialize
from deckmeta.sources.text_files import list_files, read_listed_files, write_text_files

_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 768
# A page stored under a hashed name keeps its original key in a sidecar file with this suffix appended.
_KEY_SIDECAR_SUFFIX = ".key"


def read_page_cache(spark: SparkSession, crawler_folder: str) -> DataFrame:
    """Return one row per cached page: ``cache_key``, ``modified_at`` and the raw ``html``."""
    listing = list_files(spark, crawler_folder)
    path = F.col("file_path")
    pages = read_listed_files(listing.filter(path.endswith(".html")), crawler_folder)
    sidecars = read_listed_files(
        listing.filter(path.endswith(_KEY_SIDECAR_SUFFIX)), crawler_folder
    )
    original_keys = materialize(
        sidecars.select(path.alias("note"), F.col("body").alias("real_key"))
    )
    joined = pages.join(
        original_keys,
        F.concat(path, F.lit(_KEY_SIDECAR_SUFFIX)) == F.col("note"),
        "left",
    )
    return joined.select(
        F.coalesce("real_key", path).alias("cache_key"),
        "modified_at",
        F.col("body").alias("html"),
    )


def write_page_cache(pages: DataFrame, crawler_folder: str) -> None:
    """Seed a crawler's cache with one page per URL. On a cache key collision, keep the earliest fetch."""
    key = F.col("cache_key")
    keyed_pages = pages.withColumn("cache_key", page_cache_key(F.col("url")))
    first_fetches = first_per_key(keyed_pages, ["cache_key"], "fetched_at", "fetch_id")
    page = F.struct(
        _cache_file_path(key).alias("file_path"), F.col("html").alias("body")
    )
    sidecar = F.struct(
        F.concat(_cache_file_path(key), F.lit(_KEY_SIDECAR_SUFFIX)).alias("file_path"),
        key.alias("body"),
    )
    files = F.when(_cache_file_path(key) == key, F.array(page)).otherwise(
        F.array(page, sidecar)
    )
    write_text_files(first_fetches.select(F.inline(files)), crawler_folder)


def fetch_from_cache(requested_urls: DataFrame, cache: DataFrame) -> DataFrame:
    """Look up each distinct ``url`` by its cache key, and return the cache hits as fetch records."""
    keyed_urls = requested_urls.select(
        "url", page_cache_key(F.col("url")).alias("cache_key")
    ).distinct()
    cache_hits = cache.withColumnRenamed("modified_at", "fetched_at").join(
        materialize(keyed_urls), "cache_key"
    )
    return cache_hits.select(
        F.lit(0).cast("long").alias("fetch_id"), "url", "fetched_at", "html"
    )


def shared_keys(required_urls: DataFrame) -> DataFrame:
    """Return the ``cache_key`` collisions within each ``tournament_id``, with the colliding ``urls``."""
    grouped = required_urls.groupBy(
        "tournament_id", page_cache_key(F.col("url")).alias("cache_key")
    )
    return grouped.agg(F.sort_array(F.collect_set("url")).alias("urls")).filter(
        F.size("urls") > 1
    )


def audit_page_cache(pages: DataFrame, cache: DataFrame) -> DataFrame:
    """For each URL in ``pages``, report how many URLs share its cache file and whether the cached content differs."""
    keyed_pages = pages.withColumn("cache_key", page_cache_key(F.col("url")))
    files = cache.select(
        "cache_key",
        F.length("html").cast("long").alias("html_chars"),
        F.sha2("html", 256).alias("file_digest"),
    )
    url_counts = keyed_pages.groupBy("cache_key").agg(
        F.count("*").alias("urls_sharing")
    )
    key_stats = url_counts.join(files, "cache_key", "left")
    joined = lookup_join(
        keyed_pages.select("url", "cache_key", F.sha2("html", 256).alias("digest")),
        key_stats,
        ["cache_key"],
    )
    is_shadowed = F.col("digest") != F.col("file_digest")
    return joined.select(
        "url",
        "cache_key",
        "urls_sharing",
        "html_chars",
        is_shadowed.alias("is_shadowed"),
    )


def _cache_file_path(cache_key: Column) -> Column:
    """Return the key as a file path, or a hashed path if the key is too long or has an empty segment."""
    segments = F.split(cache_key, "/")
    is_valid = (F.octet_length(cache_key) <= _MAX_PATH_BYTES) & F.forall(
        segments, lambda segment: F.octet_length(segment).between(1, _MAX_NAME_BYTES)
    )
    return F.when(is_valid, cache_key).otherwise(
        F.format_string("cache/_hashed_/%s.html", F.sha2(cache_key, 256))
    )
