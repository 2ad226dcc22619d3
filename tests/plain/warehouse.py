"""Helpers for the reference warehouse, built by parsing files and cards sequentially and passing the rows to SQL."""

from tests.plain import files, pages
from tests.support import collect_rows


def merge_card_records(tables):
    """Append the scraped card records to the stored ones and renumber their positions."""
    records = [
        *sorted(tables.rows("card_records")),
        *pages.card_records(tables.card_site),
    ]
    return [(position, *record[1:]) for position, record in enumerate(records)]


def summarize_content(rows):
    """Return the row count, null count and total string length."""
    cells = [cell for row in collect_rows(rows) for cell in row]
    return (
        len(rows),
        cells.count(None),
        sum(len(cell) for cell in cells if isinstance(cell, str)),
    )
