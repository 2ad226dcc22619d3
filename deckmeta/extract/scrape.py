"""Apply field extractors to DataFrames of HTML pages.

Pages are scraped in the scan task, before deduplicating to the latest fetch per URL. As a result, only the
extracted strings are shuffled, never the raw HTML.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from deckmeta.extract.fields import POSITION, Field
from deckmeta.extract.markup import Page
from deckmeta.functions.arrays import any_of
from deckmeta.operators.fetches import FETCH_COLUMNS, filter_successful_fetches
from deckmeta.sources.scratch import materialize

# Extracted values use far more memory as Python objects, so convert them back to Arrow in small batches.
_PAGE_BATCH_SIZE = 256


class PageKind(NamedTuple):
    """A page type, defined by a URL predicate and the content to extract."""

    has_url: Callable[[Column], Column]
    content: Field


# Matches every page but extracts no content. Used to list stored URLs without scanning the HTML a second time.
STORED_URLS = PageKind(lambda url: F.lit(True), POSITION)


def scrape(pages_df: DataFrame, field: Field) -> DataFrame:
    """Replace the ``html`` column with a ``page`` column of extracted content; null HTML yields null."""
    return _parse_pages(
        pages_df.withColumn("page", F.col("html").isNotNull()), {"page": field}
    )


def scrape_kind(fetches: DataFrame, kind: PageKind) -> DataFrame:
    """Scrape every successful fetch of one page kind."""
    matching_df = filter_successful_fetches(fetches).where(kind.has_url(F.col("url")))
    return scrape(matching_df.select(*FETCH_COLUMNS, "html"), kind.content)


def scrape_kinds(fetches: DataFrame, *kinds: PageKind) -> list[DataFrame]:
    """Like ``scrape_kind``, but scrape several kinds in one page store scan and materialize the result for reuse."""
    kinds_by_col = {f"kind_{index}": kind for index, kind in enumerate(kinds)}
    flagged_df = filter_successful_fetches(fetches).withColumns(
        {name: kind.has_url(F.col("url")) for name, kind in kinds_by_col.items()}
    )
    html = F.when(
        any_of(name for name, kind in kinds_by_col.items() if kind is not STORED_URLS),
        F.col("html"),
    )
    pages_df = flagged_df.where(any_of(kinds_by_col)).select(
        *FETCH_COLUMNS, html.alias("html"), *kinds_by_col
    )
    scraped_df = materialize(
        _parse_pages(
            pages_df, {name: kind.content for name, kind in kinds_by_col.items()}
        )
    )
    return [
        scraped_df.where(kind.has_url(F.col("url"))).select(
            *FETCH_COLUMNS, F.col(name).alias("page")
        )
        for name, kind in kinds_by_col.items()
    ]


def _parse_pages(pages_df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Drop ``html`` and replace each flag column named in ``fields`` with extracted content if true, else null."""
    passthrough_fields = [
        column
        for column in pages_df.schema
        if column.name != "html" and column.name not in fields
    ]
    schema = StructType(
        [
            *passthrough_fields,
            *(StructField(name, field.data_type) for name, field in fields.items()),
        ]
    )
    readers = {
        name: (field.read, to_arrow_type(field.data_type))
        for name, field in fields.items()
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _PAGE_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        for chunk in chunks:
            columns = {name: chunk[name].to_pylist() for name in readers}
            for row, html in enumerate(chunk["html"]):
                page = Page(html.as_py() or "")
                for name, (read, _) in readers.items():
                    columns[name][row] = read(page, 0) if columns[name][row] else None
            passthrough = chunk.drop_columns(["html", *readers])
            arrays = [
                pa.array(columns[name], arrow_type)
                for name, (_, arrow_type) in readers.items()
            ]
            yield pa.record_batch(
                [*passthrough.columns, *arrays],
                names=[*passthrough.column_names, *readers],
            )

    return pages_df.mapInArrow(parse_batches, schema)
