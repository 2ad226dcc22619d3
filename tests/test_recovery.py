"""Tests for quarantined records and job output after failures, restarts and reruns."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deckmeta import schemas
from deckmeta.plans import collection, loading
from deckmeta.plans.metagame import Metagame
from deckmeta.sources import versions
from deckmeta.sources.batch_table import KeyedTable
from deckmeta.sources.folder import Folder
from deckmeta.sources.scratch import materialize, get_checkpoint_dir
from deckmeta.sources.staging_area import StagingArea
from deckmeta.sources.tables import read_table
from deckmeta.streaming import matches, tournaments
from tests import oddities
from tests.support import assert_same_rows, collect_rows, stopped_at


@pytest.fixture
def odd(spark, odd_tables):
    return lambda name: read_table(spark, odd_tables.folder, name)


def make_tournament_files(spark, *tournament_ids):
    """Build one tournament file row per ID, each with a single match in which Oak beats Ember."""
    documents = [
        oddities.make_document(key, [("a", [2]), ("b", [4])], [[("a", 2), ("b", 0)]])
        for key in tournament_ids
    ]
    return spark.createDataFrame(
        [(doc["id"], oddities.START_TIME, json.dumps(doc)) for doc in documents],
        schemas.FILES_SCHEMA,
    )


def test_quarantined_tournament_is_collected_once_missing_page_arrives(
    spark, odd, output
):
    missing_url = "/tournament/gap/pairings?round=1"
    collection.collect_tournaments(odd("site_pages"), output)
    quarantined_df = spark.read.parquet(
        output.location("quarantine/held_back_tournaments")
    )
    quarantined_by_id = {
        key: (url, reason) for key, url, reason in collect_rows(quarantined_df)
    }
    assert quarantined_by_id["gap"] == (missing_url, "round_page_absent")
    assert {
        key: reason for key, (_, reason) in quarantined_by_id.items() if key != "gap"
    } == {
        "bad-list": "no_section_heading",
        "bad-score": "bad_score",
        "bad-seat": "bad_score",
        "bad-standings": "no_player_link",
        "error": "unknown_layout",
        "no-href": "link_without_address",
        "no-landing": "landing_page_absent",
        "no-links": "empty_navigation",
        "no-list": "decklist_page_absent",
        "no-standings": "standings_page_absent",
        "no-table": "no_standings_table",
    }

    late_page_df = spark.createDataFrame(
        [(5000, missing_url, oddities.START_TIME, oddities.make_swiss_page())],
        schemas.FETCHES_SCHEMA,
    )
    assert collect_rows(
        collection.collect_tournaments(
            odd("site_pages").union(late_page_df), output
        ).select("id")
    ) == [("gap",)]
    documents = [
        json.loads(line)
        for line, _ in collect_rows(spark.read.text(output.location("tournaments")))
    ]
    assert sorted(doc["id"] for doc in documents) == [
        "borrowed",
        "done",
        "gap",
        "single",
        "whole",
    ]
    assert documents[0]["players"][0]["country"] is None


def test_append_ignores_uncommitted_output_of_killed_job(spark, output):
    df = spark.range(3, numPartitions=1)
    output.append("numbers", df)
    # Move the file back to its location after the task commit but before the job commit.
    [part_file] = Path(output.path).rglob("part-*.parquet")
    task_dir = part_file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    task_dir.mkdir(parents=True)
    part_file.rename(task_dir / part_file.name)
    assert output.read("numbers", df.schema).isEmpty()

    output.append("numbers", df)
    assert_same_rows(output.read("numbers", df.schema), df)


def test_set_list_is_preserved_when_index_page_is_missing(spark, odd, output, caplog):
    collection.collect_set_index(odd("catalog_pages"), output)
    assert collection.collect_set_index(
        odd("catalog_pages").filter("url != '/cards'"), output
    ).isEmpty()
    assert "No set index page" in caplog.text
    [(text,)] = collect_rows(spark.read.text(output.location("sets")))
    first_set = {
        "Nom": "A First",
        "Code": "A1",
        "Date de sortie": "01.02.2024",
        "Nombre de cartes": "9cards",
    }
    assert json.loads(text)[0] == first_set


def test_card_merge_is_idempotent(spark, odd, output):
    initial_rows = collect_rows(
        loading.merge_cards(odd("card_records"), output, "stored")
    )
    assert_same_rows(
        loading.merge_cards(
            odd("card_records").withColumn("name", F.lit("New")), output, "added"
        ),
        initial_rows,
    )
    rejected_df = spark.read.parquet(
        output.location("quarantine/stored_card_records")
    ).select("name", "reason")
    assert_same_rows(
        rejected_df,
        [("Broken", "bad_hp"), ("Giant", "bad_hp"), ("Lost", "missing_url")],
    )


def test_interrupted_append_is_not_visible_and_full_refresh_drops_increments(
    spark, odd, output
):
    def get_row_counts():
        return [
            df.count() for df in StagingArea.current(output).read_tournaments().values()
        ]

    loading.load_staging_tables(
        make_tournament_files(spark, "old"), odd("card_records"), output
    )
    with stopped_at(
        versions, "write_table", lambda df, *_: "tournament_name" in df.columns
    ):
        loading.append_new_tournaments(
            make_tournament_files(spark, "new", "withdrawn"), output
        )
    assert get_row_counts() == [1, 2, 1, 2, 2]

    for expected in ({"old": None, "new": 2}, {"old": None, "new": None}):
        report_df = loading.append_new_tournaments(
            make_tournament_files(spark, "old", "new"), output
        )
        assert (
            dict(collect_rows(report_df.select("tournament_id", "first_match_id")))
            == expected
        )
        assert get_row_counts() == [2, 4, 2, 4, 4]

    loading.load_staging_tables(
        make_tournament_files(spark, "other"), odd("card_records"), output
    )
    assert get_row_counts() == [1, 2, 1, 2, 2]


def test_interrupted_staging_refresh_preserves_previous_load(spark, odd, output):
    loading.load_staging_tables(
        make_tournament_files(spark, "old"), odd("card_records"), output
    )
    with stopped_at(versions, "write_table", lambda df, *_: "card_url" in df.columns):
        loading.load_staging_tables(
            make_tournament_files(spark, "new"), odd("card_records"), output
        )
    report_df = loading.append_new_tournaments(
        make_tournament_files(spark, "old", "new"), output
    )
    assert dict(collect_rows(report_df.select("tournament_id", "action"))) == {
        "old": "known",
        "new": "appended",
    }
    assert StagingArea.current(output).input_table("deck_lines").count() == 4


def test_stream_interrupted_between_sinks_does_not_double_count(
    spark, odd_tables, output
):
    cards_df = materialize(Metagame.from_tables(spark, odd_tables.folder).flagged_cards)
    matchup_sink = tournaments.matchup_totals(output, cards_df)
    weekly_sink = tournaments.weekly_archetypes(output, cards_df)

    def append_and_run_stream(*tournament_ids):
        if tournament_ids:
            output.append("inbox", make_tournament_files(spark, *tournament_ids))
        stream_df = spark.readStream.schema(schemas.FILES_SCHEMA).parquet(
            output.location("inbox")
        )
        tournaments.ingest_tournaments(stream_df, output, [matchup_sink, weekly_sink])

    append_and_run_stream("first")
    with stopped_at(
        KeyedTable, "upsert", lambda table, df, batch: table is weekly_sink.table
    ):
        append_and_run_stream("first", "second")
    append_and_run_stream()
    append_and_run_stream()
    assert_same_rows(
        tournaments.read_ingest_log(output).select("tournament_id"),
        [("first",), ("second",)],
    )
    assert_same_rows(
        matchup_sink.table.read(),
        [("Oak", "Ember", 2, 2, 0), ("Ember", "Oak", 2, 0, 2)],
    )
    assert_same_rows(
        weekly_sink.table.read().drop("week_start"), [("Oak", 2, 2), ("Ember", 2, 2)]
    )


def test_late_arriving_first_seat_reverses_outcome_after_restart(spark, output):
    schema = schemas.INPUT_SCHEMAS["match_results"]
    matches_df = spark.createDataFrame(
        [(1, "cup")], schemas.INPUT_SCHEMAS["tournament_matches"]
    )

    def append_and_run_stream(*result_rows):
        output.append("inbox", spark.createDataFrame(list(result_rows), schema))
        matches.track_match_outcomes(
            spark.readStream.schema(schema).parquet(output.location("inbox")),
            matches_df,
            output,
        )
        return collect_rows(matches.match_outcomes(output).read())

    assert append_and_run_stream((1, 2, "a", 2), (1, 1, "b", 1)) == [
        (1, "cup", 2, ("a",), ("b",), False)
    ]
    with stopped_at(Folder, "touch"):
        append_and_run_stream((1, 0, "a", 0))
    assert append_and_run_stream((1, 2, "a", 2)) == [
        (1, "cup", 2, ("b",), ("a",), False)
    ]


def test_keyed_table_reads_from_latest_snapshot(spark, output):
    schema = "key STRING, total BIGINT"
    table = KeyedTable(output, "totals", schema, ["key"], snapshot_every=2)
    for batch_id, keys in [
        (0, ["a", None]),
        (1, ["b"]),
        (2, [None]),
        (2, [None]),
        (3, ["a", "a"]),
    ]:
        table.add(spark.createDataFrame([(key, 1) for key in keys], schema), batch_id)
    assert_same_rows(table.read(), [("a", 3), ("b", 1), (None, 2)])
    assert_same_rows(table.read(before=2), [("a", 1), ("b", 1), (None, 1)])
    assert [
        output.read(f"totals/batch={batch_id}", schema).count() for batch_id in range(4)
    ] == [2, 1, 3, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
