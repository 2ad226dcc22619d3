"""Test shuffle volume and per-task memory usage. All test data is synthetic."""

import json
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deckmeta import schemas
from deckmeta.analytics import variants
from deckmeta.extract import fields, scrape
from deckmeta.models import features
from deckmeta.operators import graph, matchups, outcomes, relational, repairs
from deckmeta.plans import loading, repair
from deckmeta.plans.metagame import Metagame
from deckmeta.sources import parcels, segments, staging_area
from deckmeta.sources.versions import Versions
from tests import oddities
from tests.support import (
    InputTables,
    assert_same_rows,
    configured,
    collect_plan_metrics,
    collect_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_deduplication_compares_only_tournaments_with_multiple_loads(
    spark, tmp_path, output, monkeypatch
):
    compared_dfs = []
    original_match_contents = repairs._match_contents
    monkeypatch.setattr(
        repairs,
        "_match_contents",
        lambda df: compared_dfs.append(df) or original_match_contents(df),
    )
    tables = InputTables.write(
        tmp_path,
        tournament_matches=[(0, "once"), (1, "twice"), (2, "twice")],
        match_results=[(match_id, 0, "ann", 1) for match_id in range(3)],
        match_loads=[
            (match_id, match_id, oddities.START_TIME) for match_id in range(3)
        ],
    )
    metagame = Metagame.from_tables(spark, tables.folder)
    _, loads_df = repair.remove_duplicate_loads(
        metagame, metagame.table("match_loads"), output
    )
    assert_same_rows(compared_dfs[0].select("match_id"), [(1,), (2,)])
    metrics_df = loads_df.select("load_id", "result_rows", "differing_matches")
    assert_same_rows(metrics_df, [(0, 1, None), (1, 1, None), (2, 1, 0)])


def make_league(spark, folder):
    """Build a Metagame with three tournaments of one two-player match each, plus one orphan match."""
    tables = InputTables.write(
        folder,
        card_records=oddities.to_card_records([oddities.card(1, "Eel")]),
        deck_lines=[
            (tournament_id, player_id, None, None, f"{oddities.CARD_BASE_URL}/A1/1", 2)
            for tournament_id in "xyz"
            for player_id in "ab"
        ],
        tournament_matches=list(enumerate("xyz")),
        match_results=[
            (match_id, seat, player_id, seat)
            for match_id in range(4)
            for seat, player_id in enumerate("ab")
        ],
    )
    return Metagame.from_tables(spark, tables.folder)


def read_staging_area(metagame, output):
    flat_tables = {
        name: metagame.table(name)
        for name in ("deck_lines", "tournament_matches", "match_results")
    }
    loading.import_flat_tables(flat_tables, output, metagame.table("cards"))
    return staging_area.StagingArea.current(output)


def test_pack_and_unpack_round_trip_all_values(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_BYTES_AT_ONCE", 1)
    rows = [
        (-(2**63), "", None, oddities.START_TIME),
        (2**63 - 1, "é 🂡", -1, None),
        (None, None, 0, None),
    ] * 9
    df = spark.createDataFrame(
        rows, "id BIGINT, name STRING, score INT, at TIMESTAMP_NTZ"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_same_rows(
            parcels.unpack_rows(parcels.pack_rows(df, F.isnull("id")), df.schema), rows
        )


def test_selecting_most_tournaments_avoids_shuffle(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(staging_area, "_LONG_SELECTION", 1)
    staging = read_staging_area(make_league(spark, tmp_path), output)
    inclusion = staging_area.select_tournaments(
        spark.createDataFrame([("x",), ("y",)], "tournament_id STRING")
    )
    exclusion = staging.simplify(inclusion)
    assert_same_rows(exclusion.others, [("z",), (None,)])
    results_df = staging.stored("wrk_match_results")
    table = Versions(output).open().tables["staging/wrk_match_results"]
    assert table.locate(output, exclusion) == table.locate(output, inclusion) != {}
    for selection in (inclusion, exclusion):
        assert not collect_plan_metrics(
            selection.filter(results_df), "shuffleRecordsWritten", NO_BROADCAST
        )
        assert_same_rows(
            selection.filter(results_df).select("match_id"), [(0,), (1,)] * 2
        )
        assert_same_rows(
            selection.filter(results_df, keep=False).select("match_id"),
            [(2,), (3,)] * 2,
        )


def test_nearest_decklists_shuffles_about_one_candidate_per_set_and_ordering(spark):
    rows = [
        ("t", str(unique_card), list(zip([*range(-9, 0), unique_card])))
        for unique_card in range(300)
    ]
    decklists_df = spark.createDataFrame(
        rows, "tournament_id STRING, player_id STRING, cards ARRAY<STRUCT<card INT>>"
    )
    nearest_df = variants.find_nearest_decklists(decklists_df, orderings=1)
    assert sum(collect_plan_metrics(nearest_df, "shuffleRecordsWritten")) <= 4 * 300
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(
            variants.find_nearest_decklists(decklists_df, orderings=1), nearest_df
        )
    assert_same_rows(nearest_df.select("similarity"), [(9 / 11,)] * 300)


def test_edge_chunks_respect_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "BYTES_PER_CHUNK", 20_000)
    endpoints = [F.format_string("%0100d", F.col("id") + offset) for offset in (0, 1)]
    edges_df = spark.range(400, numPartitions=1).select(*endpoints).toDF("a", "b")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert (
            graph._label_chunks(edges_df, graph.EDGES_PER_CHUNK, seed=0).count() > 401
        )
        component_sizes = Counter(
            component
            for _, component in collect_rows(graph.connected_components(edges_df))
        )
    assert list(component_sizes.values()) == [401]


@pytest.mark.parametrize("rows_per_group", [1, 20_000])
def test_player_id_repair_is_independent_of_group_size(
    spark, odd_tables, output, monkeypatch, rows_per_group
):
    monkeypatch.setattr(relational, "ROWS_PER_GROUP", rows_per_group)
    repaired, results_df = repair.repair_player_ids(
        Metagame.from_tables(spark, odd_tables.folder), output
    )
    assert_same_rows(
        outcomes.with_outcome(results_df, repaired.matches),
        odd_tables.sql("repair_player_ids"),
    )


def test_player_id_repair_shuffles_each_result_and_entry_once(spark, tmp_path):
    metagame = make_league(spark, tmp_path)
    repaired_df = repairs.mend_player_ids(
        *map(metagame.table, ("match_results", "tournament_matches", "deck_lines"))
    )
    assert [
        count
        for count in collect_plan_metrics(repaired_df, "shuffleRecordsWritten")
        if count
    ] == [8 + 6]


def test_scrape_emits_results_in_small_batches(spark):
    class InstanceCounter(int):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def count_live_instances(page, position):
        InstanceCounter.alive += 1
        return InstanceCounter(InstanceCounter.alive)

    pages_df = spark.range(3000, numPartitions=1).withColumn("html", F.lit("<p>"))
    live_counts = collect_rows(
        scrape.scrape(
            pages_df, fields.POSITION._replace(read=count_live_instances)
        ).select("page")
    )
    assert len(live_counts) == 3000 and max(live_counts) < (600,)


def deck_lines(spark):
    return spark.range(120_000, numPartitions=2).select(
        F.md5((F.col("id") / 600).cast("int").cast("string")).alias("tournament_id"),
        F.hex(F.hash((F.col("id") / 12).cast("int"))).alias("player_id"),
        F.md5(F.pmod(F.hash("id"), F.lit(200)).cast("string")).alias("card_url"),
    )


def test_staging_deck_lines_shuffles_few_bytes_per_row(spark, output, monkeypatch):
    shuffle_bytes = []
    original_measure = segments.measure

    def measure_spy(df, write):
        shuffle_bytes.extend(collect_plan_metrics(df, "shuffleBytesWritten"))
        return original_measure(df, write)

    monkeypatch.setattr(segments, "measure", measure_spy)
    with Versions(output).publish("load") as draft:
        staging_area.StagingArea(draft).replace_tournaments(
            {"wrk_decklists": deck_lines(spark)}, entries=10_000
        )
    assert 0 < sum(shuffle_bytes) < 5 * 120_000
    assert len(list(Path(output.path).rglob("*.parquet"))) == 8 * 3
    assert Counter(collect_rows(draft.read("staging/wrk_decklists"))) == Counter(
        collect_rows(deck_lines(spark))
    )


def test_long_repeated_strings_do_not_split_packed_batches(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_BYTES_AT_ONCE", 2 << 20)
    lines_df = deck_lines(spark).withColumn(
        "card_type", F.when(F.col("player_id") < "2", "Support")
    )
    packed_df = parcels.pack_rows(lines_df, F.pmod(F.hash("player_id"), F.lit(50)))
    assert packed_df.count() == 2 * 50
    assert Counter(
        collect_rows(parcels.unpack_rows(packed_df, lines_df.schema))
    ) == Counter(collect_rows(lines_df))


def test_packing_preserves_strings_across_batches_with_different_or_all_null_values(
    spark,
):
    names = [None, None, "ann", "", "é 🂡", "ann", None, "bo", None, None]
    df = spark.createDataFrame(
        list(enumerate(names)), "seat INT, name STRING"
    ).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        for input_df in (df, df.select("name"), df.filter("name IS NULL")):
            assert_same_rows(
                parcels.unpack_rows(
                    parcels.pack_rows(input_df, F.isnull("name")), input_df.schema
                ),
                input_df,
            )


def test_bucket_count_scales_to_avoid_sort_spill(spark, output):
    with Versions(output).publish("load") as draft:
        staging_tables = {"wrk_decklists": deck_lines(spark).limit(1)}
        staging_area.StagingArea(draft).replace_tournaments(
            staging_tables, entries=3_000_000
        )
    assert draft.tables["staging/wrk_decklists"].layout.buckets == 8


def test_lookup_join_by_id_matches_left_join_for_null_duplicate_and_missing_keys(spark):
    ids = [None, None, -(2**63), -1, 0, 1, 1, 4095, 4096, 2**63 - 1]
    df = spark.createDataFrame(
        [(key, name) for key in ids for name in ("ann", None)],
        "id BIGINT, player STRING",
    )
    lookup_rows = [
        (None, "n"),
        (-1, None),
        (1, "a"),
        (1, "a"),
        (1, None),
        (7, "unused"),
        (4096, "b"),
        (2**63 - 1, "c"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "id BIGINT, cup STRING")
    for right_df in (lookup_df, lookup_df.limit(0)):
        actual_df = relational.lookup_join_by_id(df, right_df, "id", 3)
        expected_df = relational.lookup_join(df, right_df, ["id"], "left")
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_import_shuffle_size_does_not_grow_with_task_count(spark, output, monkeypatch):
    match_id = F.floor(F.col("id") / 2)
    tournament_index = F.floor(match_id / 50)
    results_df = spark.range(100_000, numPartitions=2).select(
        match_id.alias("match_id"),
        (F.col("id") % 2).cast("int").alias("seat"),
        F.hex(F.xxhash64(tournament_index, F.pmod(F.hash("id"), F.lit(12)))).alias(
            "player_id"
        ),
        F.lit(1).alias("score"),
        F.md5(tournament_index.cast("string")).alias("tournament_id"),
    )
    matches_df = results_df.filter("seat = 0").select("match_id", "tournament_id")
    flat_tables = {
        "tournament_matches": matches_df,
        "match_results": results_df.drop("tournament_id"),
    }
    shuffle_bytes = []
    original_replace = staging_area.StagingArea.replace_tournaments

    def replace_spy(staging, tables, entries):
        shuffle_bytes.append(
            sum(
                collect_plan_metrics(tables["wrk_match_results"], "shuffleBytesWritten")
            )
        )
        original_replace(staging, tables, entries)

    monkeypatch.setattr(staging_area.StagingArea, "replace_tournaments", replace_spy)
    for num_tasks in (4, 100):
        monkeypatch.setattr(relational, "ROWS_PER_TASK", 50_000 // num_tasks)
        with configured(
            spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": str(num_tasks)}
        ):
            loading.import_flat_tables(flat_tables, output)
    assert 0 < shuffle_bytes[1] < 1.05 * shuffle_bytes[0]
    stored_df = (
        staging_area.StagingArea.current(output)
        .stored("wrk_match_results")
        .select(*results_df.columns)
    )
    assert Counter(collect_rows(stored_df)) == Counter(collect_rows(results_df))


def test_import_shuffles_results_once_and_writes_without_repartitioning(
    spark, output, monkeypatch
):
    match_id = F.floor(F.col("id") / 2)
    results_df = spark.range(60_000, numPartitions=2).select(
        match_id.alias("match_id"),
        (F.col("id") % 2).cast("int").alias("seat"),
        F.hex(F.xxhash64(F.pmod(F.hash("id"), F.lit(200)))).alias("player_id"),
        F.lit(1).alias("score"),
        F.when(match_id % 7 > 0, F.md5(F.floor(match_id / 50).cast("string"))).alias(
            "tournament_id"
        ),
    )
    matches_df = (
        results_df.filter("seat = 0").select("match_id", "tournament_id").dropna()
    )
    shuffle_bytes = []
    original_measure = segments.measure

    def measure_spy(df, write):
        if "seat" in df.columns:
            shuffle_bytes.extend(collect_plan_metrics(df, "shuffleBytesWritten"))
        return original_measure(df, write)

    monkeypatch.setattr(segments, "measure", measure_spy)
    flat_tables = {
        "tournament_matches": matches_df,
        "match_results": results_df.drop("tournament_id"),
    }
    loading.import_flat_tables({**flat_tables, "deck_lines": deck_lines(spark)}, output)
    assert len(shuffle_bytes) == 1 and 0 < shuffle_bytes[0] < 5 * 60_000
    files = list(Path(output.location("staging/wrk_match_results")).rglob("*.parquet"))
    assert len(files) == 8 * 3
    assert not any(
        pq.read_metadata(file).row_group(0).column(0).has_dictionary_page
        for file in files
    )
    stored_df = staging_area.StagingArea.current(output).stored("wrk_match_results")
    assert stored_df.columns == [*results_df.columns, "load_id"]
    assert Counter(collect_rows(stored_df.drop("load_id"))) == Counter(
        collect_rows(results_df)
    )


def test_lookup_join_by_id_outputs_one_bucket_per_partition(spark):
    rng = random.Random(1)
    ids = [None, *range(-20_000, 20_000, 250)]
    df = spark.createDataFrame(
        [(rng.choice(ids), seat) for seat in range(900)], "id BIGINT, seat INT"
    )
    lookup_df = spark.createDataFrame(
        [(str(tournament_index), rng.choice(ids)) for tournament_index in range(300)],
        "cup STRING, id INT",
    )
    joined_df = relational.lookup_join_by_id(df, lookup_df, "id", tasks=5, buckets=3)
    assert_same_rows(joined_df, relational.lookup_join(df, lookup_df, ["id"], "left"))
    partition_buckets = set(
        collect_rows(
            joined_df.select(F.spark_partition_id(), F.pmod(F.hash("id"), F.lit(3)))
        )
    )
    assert partition_buckets == {
        (partition_id, partition_id // 2) for partition_id in range(6)
    }


@pytest.mark.parametrize(
    ("few_keys", "stay_in_place"), [(3, True), (2, True), (1, False)]
)
def test_append_avoids_shuffle_when_few_documents_are_added_or_skipped(
    spark, output, monkeypatch, few_keys, stay_in_place
):
    bodies = [
        json.dumps(oddities.make_document(tournament_id, [("ann", [2])]))
        for tournament_id in "xyzxy"
    ]
    files_df = spark.createDataFrame(
        [(path, oddities.START_TIME, body) for path, body in zip("abcde", bodies)],
        schemas.FILES_SCHEMA,
    )
    captured_dfs = []
    original_loads_of = loading.Loads.of
    monkeypatch.setattr(
        loading.Loads,
        "of",
        lambda documents_df: captured_dfs.append(documents_df)
        or original_loads_of(documents_df),
    )
    monkeypatch.setattr(segments, "_FEW_KEYS", few_keys)
    report_df = loading.append_new_tournaments(files_df, output).select(
        "file_path", "action", "lines_added"
    )
    assert_same_rows(
        report_df,
        [(path, "appended", 1) for path in "abc"]
        + [(path, "repeat", 0) for path in "de"],
    )
    assert (
        not collect_plan_metrics(
            captured_dfs[-1], "shuffleRecordsWritten", NO_BROADCAST
        )
    ) == stay_in_place
