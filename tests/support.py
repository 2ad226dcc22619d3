"""Test helpers for input tables, fault injection and order-insensitive result comparison."""

import math
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from deckmeta.queries import sql
from deckmeta.schemas import INPUT_SCHEMAS
from tests.plain import files, pages

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


class InputTables:
    """A folder of Parquet input tables, with DuckDB and plain Python accessors."""

    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **tables):
        """Write the given row tuples to Parquet, and write every other input table empty."""
        Path(folder).mkdir(parents=True, exist_ok=True)
        for name, columns in INPUT_SCHEMAS.items():
            schema = pa.schema(
                (column, _ARROW_TYPES[data_type])
                for column, data_type in map(str.split, columns.split(","))
            )
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.pop(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
            )
        assert not tables, f"unknown tables: {list(tables)}"
        return cls(folder)

    @classmethod
    def combine(cls, folder, datasets):
        """Write the union of datasets, offsetting integer keys to avoid collisions. Later datasets sort first."""
        tables = {name: [] for name in INPUT_SCHEMAS}
        for index, dataset in enumerate(datasets):
            for name, rows in tables.items():
                for key, *rest in dataset.rows(name):
                    rows.append(
                        (key - index * 10**9 if isinstance(key, int) else key, *rest)
                    )
        return cls.write(folder, **tables)

    def records(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def rows(self, name):
        return [tuple(record.values()) for record in self.records(name)]

    def sql(self, name):
        """Run one of the library's SQL statements in DuckDB and return an Arrow table."""
        with duckdb.connect() as connection:
            for table in INPUT_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(sql.build_statement(name)).to_arrow_table()

    @cached_property
    def site(self):
        return pages.PageStore(self.records("site_pages"))

    @cached_property
    def card_site(self):
        return pages.PageStore(self.records("catalog_pages"))

    @cached_property
    def documents(self):
        return files.documents(self.records("tournament_files"))

    @cached_property
    def file_paths(self):
        return {file["file_path"] for file in self.records("tournament_files")}

    @cached_property
    def lists(self):
        """Card counts for each decklist, keyed and sorted by (tournament_id, player_id)."""
        decklists = {}
        for tournament_id, player_id, card, copies, _ in sorted(
            collect_rows(self.sql("deck_contents"))
        ):
            decklists.setdefault((tournament_id, player_id), {})[card] = copies
        return decklists

    @cached_property
    def held_out(self):
        """The ids of the holdout tournaments, which must be excluded from model training."""
        facts = self.sql("tournament_facts").to_pylist()
        return {row["tournament_id"] for row in facts if row["played_at"].day % 5 == 0}


@contextmanager
def configured(spark, settings):
    """Apply session settings for the duration of a block."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def stopped_at(owner, method, when=lambda *args: True, error=InterruptedError):
    """Patch the method to raise ``error`` on calls matching ``when``, and assert that the block fails with it."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if when(*args):
            raise error("stopped by the test")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Exception, error), match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def killed_at(owner, method, call_number=1):
    """Like ``stopped_at``, but raise SystemExit from the given call onward to bypass the job's cleanup."""
    call_counter = count(1)
    return stopped_at(
        owner, method, lambda *args: next(call_counter) >= call_number, SystemExit
    )


def get_file_mtimes(folder):
    """Return the modification time of each Parquet file in an output folder."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder.path).rglob("*.parquet")
    }


def get_final_plan(df, settings=None):
    """Execute the DataFrame and return its final adaptive execution plan, one operator per line."""
    with configured(
        df.sparkSession,
        {"spark.sql.maxMetadataStringLength": "1000", **(settings or {})},
    ):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
            .splitlines()
        )


def collect_plan_metrics(df, metric, settings=None):
    """Execute the DataFrame and return the metric's value for each operator that reports it."""

    def walk(node):
        if node.metrics().contains(metric) and node.nodeName() != "ReusedExchange":
            yield node.metrics().apply(metric).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for position in range(node.children().size()):
            yield from walk(node.children().apply(position))

    get_final_plan(df, settings)
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def collect_rows(result):
    """Convert a DataFrame, an Arrow table or a list of rows to a list of nested tuples."""

    def to_nested_tuple(value):
        if isinstance(value, dict):
            value = list(value.values())
        return (
            tuple(map(to_nested_tuple, value))
            if isinstance(value, (list, tuple))
            else value
        )

    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        to_nested_tuple(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within the tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        are_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            if are_floats
            else left == right
        )

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
