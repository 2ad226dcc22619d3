"""Tests that each query with a SQL equivalent returns the same columns and rows as the SQL."""

import pytest

from deckmeta.queries import discover_queries, sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", sorted(set(discover_queries()) & set(sql.names())))
def test_query_matches_sql_equivalent(spark, tables, name):
    actual_df = discover_queries()[name](spark, tables.folder)
    expected = tables.sql(name)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
    assert len(expected) or not tables.rows(
        "deck_lines"
    ), "agreeing on no rows proves nothing"
