"""Test tournament file queries against a reference that parses each file in Python and queries the result in SQL."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from deckmeta.queries import loading, streams
from tests.plain import files as plain
from tests.plain import pages
from tests.plain.warehouse import summarize_content, merge_card_records
from tests.support import InputTables, assert_same_rows, collect_rows


@pytest.fixture
def staged(tables, tmp_path):
    """Flatten all valid tournament files into tables."""
    flattened = plain.flatten_documents(tables.documents) | {
        "entrants": plain.entrants(tables.documents)
    }
    return InputTables.write(
        tmp_path, card_records=tables.rows("card_records"), **flattened
    )


@pytest.fixture
def ingested(tables, tmp_path):
    """Flatten the first valid file of each tournament into tables."""
    flattened = plain.flatten_documents(plain.deduplicate_documents(tables.documents))
    return InputTables.write(
        tmp_path, card_records=tables.rows("card_records"), **flattened
    )


def test_validate_tournament_files(spark, tables):
    errors = {
        file["file_path"]: plain.fault(file["body"])
        for file in tables.records("tournament_files")
    }
    expected = [(path, error is None, error) for path, error in errors.items()]
    assert_same_rows(loading.validate_tournament_files(spark, tables.folder), expected)


def test_compact_tournament_files(spark, tables):
    expected = [(path, *fields) for path, _, *fields in collect_rows(tables.documents)]
    assert_same_rows(loading.compact_tournament_files(spark, tables.folder), expected)


def test_tournament_ingest_counts(spark, tables):
    def get_counts(doc):
        n_decks = sum(bool(player["decklist"]) for player in doc["players"])
        return (
            doc["file_path"],
            doc["id"],
            int(doc["nb_players"]),
            len(doc["players"]),
            n_decks,
            len(doc["matches"]),
        )

    assert_same_rows(
        loading.tournament_ingest_counts(spark, tables.folder),
        map(get_counts, tables.documents),
    )


def test_stage_tournaments(spark, tables, staged):
    assert_same_rows(
        loading.stage_tournaments(spark, tables.folder), staged.rows("tournaments")
    )


def test_stage_decklists(spark, tables, staged):
    assert_same_rows(
        loading.stage_decklists(spark, tables.folder), staged.rows("deck_lines")
    )


def test_stage_entrants(spark, tables):
    assert_same_rows(
        loading.stage_entrants(spark, tables.folder), plain.entrants(tables.documents)
    )


def test_stage_matches(spark, tables):
    matches = [
        (doc["id"], doc["file_path"], idx)
        for doc in tables.documents
        for idx in range(len(doc["matches"]))
    ]
    expected = [(match_id, *match) for match_id, match in enumerate(matches, 1)]
    assert_same_rows(loading.stage_matches(spark, tables.folder), expected)


def test_stage_match_results(spark, tables, staged):
    expected = [
        (match_id, player, score)
        for match_id, _, player, score in staged.rows("match_results")
    ]
    assert_same_rows(loading.stage_match_results(spark, tables.folder), expected)


def test_staging_manifest(spark, tables, staged):
    tournament_by_match = dict(staged.rows("tournament_matches"))
    counts = Counter(("wrk_tournaments", row[0]) for row in staged.rows("tournaments"))
    counts.update(("wrk_decklists", row[0]) for row in staged.rows("deck_lines"))
    counts.update(
        ("wrk_matches", tournament_id) for tournament_id in tournament_by_match.values()
    )
    counts.update(
        ("wrk_match_results", tournament_by_match[row[0]])
        for row in staged.rows("match_results")
    )
    counts.update([("tcg_cards", None)] * len(staged.sql("stage_cards")))
    assert_same_rows(
        loading.load_staging_tables(spark, tables.folder),
        [(*key, n) for key, n in counts.items()],
    )


def test_load_totals(spark, tables):
    players = [player for doc in tables.documents for player in doc["players"]]
    decks = [player["decklist"] for player in players if player["decklist"]]
    n_files = len(tables.file_paths)
    n_matches = sum(len(doc["matches"]) for doc in tables.documents)
    expected = (
        n_files,
        n_files - len(tables.documents),
        len(players),
        len(decks),
        sum(map(len, decks)),
        n_matches,
    )
    assert_same_rows(loading.load_totals(spark, tables.folder), [expected])


def test_append_new_tournaments(spark, tables):
    existing_ids = {row[0] for row in tables.rows("tournaments")}
    first_paths = {
        doc["file_path"] for doc in plain.deduplicate_documents(tables.documents)
    }
    next_id = 1 + max(
        (
            row[0]
            for row in tables.rows("tournament_matches") + tables.rows("match_results")
        ),
        default=0,
    )
    expected = []
    for doc in tables.documents:
        action = (
            "known"
            if doc["id"] in existing_ids
            else "appended" if doc["file_path"] in first_paths else "repeat"
        )
        _, lines, matches, results = map(
            len, plain.flatten_documents([doc] if action == "appended" else []).values()
        )
        expected.append(
            (
                doc["file_path"],
                doc["id"],
                action,
                lines,
                matches,
                results,
                next_id if matches else None,
            )
        )
        next_id += matches
    assert_same_rows(loading.append_new_tournaments(spark, tables.folder), expected)


def test_files_to_reports(spark, tables, staged):
    decks = {
        row["deck"]: (row["conversion"], row["lift"])
        for row in staged.sql("top_cut_conversion").to_pylist()
    }
    stats = staged.sql("player_careers").select(
        ["player_id", "tournament_count", "titles", "wins", "main_deck"]
    )
    careers = {player: rest for player, *rest in collect_rows(stats)}
    entries = collect_rows(staged.sql("entry_records"))
    expected = [
        (*row, *decks.get(row[2], (None, None)), *careers[row[1]]) for row in entries
    ]
    actual_df = loading.files_to_reports(spark, tables.folder)
    assert actual_df.columns[:3] == ["tournament_id", "player_id", "deck"]
    assert_same_rows(actual_df, expected)


def test_stream_ingest_tournaments(spark, tables):
    def to_log_row(doc):
        counts = (
            len(doc["players"]),
            sum(len(player["decklist"]) for player in doc["players"]),
            len(doc["matches"]),
        )
        return (
            doc["id"],
            doc["file_path"],
            doc["modified_at"],
            plain.parse_event_time(doc["date"]),
            *counts,
        )

    expected = map(to_log_row, plain.deduplicate_documents(tables.documents))
    assert_same_rows(streams.stream_ingest_tournaments(spark, tables.folder), expected)


def test_stream_weekly_archetypes(spark, tables, ingested):
    arrival_times = {
        doc["id"]: doc["modified_at"]
        for doc in plain.deduplicate_documents(tables.documents)
    }
    entry_counts, late_counts = Counter(), Counter()
    for entry in ingested.sql("dated_entries").to_pylist():
        key = entry["week_start"], entry["deck"]
        entry_counts[key] += 1
        late_counts[key] += arrival_times[entry["tournament_id"]] - entry[
            "played_at"
        ] > timedelta(hours=168)
    expected = [(*key, entry_counts[key], late_counts[key]) for key in entry_counts]
    assert_same_rows(streams.stream_weekly_archetypes(spark, tables.folder), expected)
