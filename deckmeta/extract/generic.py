"""Scrapers for any DataFrame with an ``html`` column. Other columns pass through unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.extract.fields import (
    ATTRIBUTES,
    HREFS,
    TEXT,
    attribute,
    every,
    first,
    record,
)
from deckmeta.extract.scrape import scrape
from deckmeta.functions.arrays import after
from deckmeta.functions.text import one_line


def scrape_tables(pages_df: DataFrame, class_name: str) -> DataFrame:
    """Return one row per page, containing the HTML table rows under the first element with the given class."""
    return scrape(
        pages_df,
        first(f".{class_name}", every("tr", record(attrs=ATTRIBUTES, hrefs=HREFS))),
    )


def explode_table_rows(scraped_df: DataFrame) -> DataFrame:
    """Explode ``scrape_tables`` output into ``attrs`` and ``hrefs`` per table row, skipping the first (header) row."""
    rows_df = scraped_df.select(
        "*", F.posexplode(after(F.col("page"), 0)).alias("row_pos", "row")
    )
    attrs = F.sort_array(F.map_entries("row.attrs")).cast(
        "ARRAY<STRUCT<name STRING, value STRING>>"
    )
    return rows_df.withColumns(
        {"attrs": attrs, "hrefs": F.array_compact("row.hrefs")}
    ).drop("page", "row")


def extract_links(pages_df: DataFrame, pattern: str) -> DataFrame:
    """Extract ``href`` and ``link_text`` for each link whose URL contains a match for the regex."""
    scraped_df = scrape(
        pages_df, every("a", record(href=attribute("href"), link_text=TEXT))
    )
    matching_links = F.filter("page", lambda link: link["href"].rlike(pattern))
    links_df = scraped_df.select(
        "*", F.posexplode(matching_links).alias("link_pos", "link")
    )
    return links_df.select("*", "link.*").drop("page", "link")


def extract_element_text(pages_df: DataFrame, tag: str, class_name: str) -> DataFrame:
    """Extract the single-line text of the first element with the given tag and class, plus a ``found`` flag."""
    scraped_df = scrape(pages_df, first(f"{tag}.{class_name}", TEXT))
    text = F.col("page")
    return scraped_df.withColumns(
        {"found": text.isNotNull(), "element_text": one_line(text)}
    ).drop("page")
