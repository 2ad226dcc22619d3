"""Test page store compaction and lookups."""

from collections import defaultdict
from datetime import timedelta

import pytest

from deckmeta import schemas
from deckmeta.queries.collection import compact_page_store
from deckmeta.sources.tables import read_table
from tests.oddities import START_TIME
from tests.plain import pages
from tests.support import assert_same_rows

LIST_URL = "/tournaments/completed?time=all"


def fetches(spark, *rows):
    timestamped_rows = [
        (fetch_id, url, START_TIME + timedelta(day), html)
        for fetch_id, url, day, html in rows
    ]
    return spark.createDataFrame(timestamped_rows, schemas.FETCHES_SCHEMA)


def test_compaction_reports_retained_and_dropped_fetches_per_url(spark, tables):
    fetches_by_url, expected = defaultdict(list), []
    for fetch_id, url, fetched_at, html in tables.rows("site_pages"):
        fetches_by_url[url].append((fetched_at, fetch_id, html))
    for url, rows in fetches_by_url.items():
        successful = sorted(row for row in rows if row[2] is not None)
        retained = (
            successful if url.startswith("/tournaments/completed?") else successful[-1:]
        )
        retained_chars, total_chars = (
            sum(len(html) for _, _, html in subset) for subset in (retained, successful)
        )
        dropped_counts = (
            len(successful) - len(retained),
            len(rows) - len(successful),
            total_chars - retained_chars,
        )
        expected.append(
            (
                url,
                successful[-1][1] if successful else None,
                len(retained),
                retained_chars,
                *dropped_counts,
            )
        )
    assert_same_rows(compact_page_store(spark, tables.folder), expected)
