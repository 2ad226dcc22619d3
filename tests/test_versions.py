"""Tests for atomic publishing of table versions and segment-level updates."""

import json
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from deckmeta.sources import versions as versions_module
from deckmeta.sources.folder import Folder
from deckmeta.sources.segments import TableLayout, Selection, compute_shard_count
from deckmeta.sources.versions import ConflictError, Versions
from tests.support import (
    assert_same_rows,
    configured,
    killed_at,
    collect_rows,
    stopped_at,
    get_file_mtimes,
)

SHARDED = TableLayout("key", ["key"])
BUCKETED = TableLayout("key", ["id"], buckets=2)


def numbers(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).withColumn(
        "key", F.nullif(F.col("id") % 50, F.lit(0))
    )


def publish_two_tables(store, start):
    with store.publish("pair") as draft:
        draft.replace("one", numbers(draft.folder.spark, start, start + 2))
        draft.replace("other", numbers(draft.folder.spark, start, start + 2), SHARDED)


def read_ids_per_table(version):
    return [
        sorted(row_id for row_id, _ in collect_rows(version.read(name)))
        for name in sorted(version.tables)
    ]


@pytest.mark.parametrize(
    "step", [(versions_module, "write_table", 2), (Folder, "create_text", 1)]
)
def test_killed_publish_is_not_visible_and_does_not_consume_version_number(
    output, step
):
    publish_two_tables(Versions(output), 10)
    with killed_at(*step):
        publish_two_tables(Versions(output), 20)
    assert read_ids_per_table(Versions(output).open()) == [[10, 11]] * 2
    assert Versions(output).superseded() == []

    publish_two_tables(Versions(output), 30)
    assert (
        Versions(output).numbers(),
        read_ids_per_table(Versions(output).open()),
    ) == ([1, 2], [[30, 31]] * 2)
    orphaned_paths = Versions(output).superseded(keep=2)
    assert orphaned_paths and all("/v000002-" in path for path in orphaned_paths)
    assert not {
        output.location(path.split("/shard=")[0])
        for path in Versions(output).open().paths()
    } & set(orphaned_paths)


def test_failed_publish_cleans_up_its_files(output):
    publish_two_tables(Versions(output), 10)
    mtimes_before = get_file_mtimes(output)
    with stopped_at(
        versions_module,
        "write_table",
        lambda df, folder, path, *_: path.startswith("other"),
    ):
        publish_two_tables(Versions(output), 20)
    assert get_file_mtimes(output) == mtimes_before


def test_concurrent_publish_raises_conflict_on_second_commit(spark, output):
    with pytest.raises(ConflictError), Versions(output).publish("slow") as draft:
        draft.replace("one", numbers(spark, 0, 5))
        publish_two_tables(Versions(output), 10)
    assert read_ids_per_table(Versions(output).open()) == [[10, 11]] * 2


@pytest.mark.parametrize("layout", [SHARDED, BUCKETED])
def test_update_rewrites_only_segments_with_deleted_rows(spark, tmp_path, layout):
    store = Versions(Folder(spark, str(tmp_path / "it's a folder")))

    def select_keys(*keys):
        return Selection.of(
            spark.createDataFrame([(key,) for key in keys], "key BIGINT"), "key"
        )

    with store.publish("load") as draft:
        draft.replace("table", numbers(spark, 0, 200), layout, shards=16)
    with store.publish("add") as draft:
        draft.update("table", numbers(spark, 201, 203))
    assert draft.base.paths() < draft.paths()
    with store.publish("revise") as draft:
        draft.update(
            "table", numbers(spark, 307, 308), leaving=select_keys(None, 1, 999)
        )
    assert len(draft.base.paths() - draft.paths()) <= 3

    expected = [
        (row_id, row_id % 50) for row_id in [*range(200), 202, 307] if row_id % 50 > 1
    ]
    assert_same_rows(store.open().read("table"), expected)
    assert store.open().tables["table"].rows == len(expected)
    filtered_df = store.open().read("table", select_keys(7))
    assert_same_rows(filtered_df, [row for row in expected if row[1] == 7])
    assert (
        len(
            {
                Path(file).parent
                for file in filtered_df.inputFiles()
                if "/table/" in file
            }
        )
        <= 2
    )

    with store.publish("nothing") as draft:
        draft.update("table", numbers(spark, 0, 0), leaving=select_keys(1))
    assert (draft.number, store.numbers(), spark.catalog.listTables()) == (
        3,
        [1, 2, 3],
        [],
    )
    assert len(store.superseded()) == len(store.open(2).paths() - draft.paths())


def test_skewed_shard_is_written_by_multiple_tasks(spark, output):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        with Versions(output).publish("load") as draft:
            draft.replace("table", skewed_df, SHARDED)
    assert (
        draft.read("table")
        .filter("key = 0")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 2
    )


def test_shard_counts_are_bounded_powers_of_two():
    assert [compute_shard_count(size, 10) for size in (0, 80, 81, 1000, 10**12)] == [
        8,
        8,
        16,
        128,
        4096,
    ]


def test_duckdb_reads_version_from_commit_marker(output):
    for start in (10, 20):
        publish_two_tables(Versions(output), start)
    marker = json.loads(
        max(Path(output.location("_versions")).glob("*.json")).read_text()
    )
    paths = [
        output.location(f"{segment['path']}/*.parquet")
        for segment in marker["tables"]["other"]["segments"]
    ]
    assert sorted(duckdb.read_parquet(paths).select("id").fetchall()) == [(20,), (21,)]
