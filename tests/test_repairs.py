"""Tests for duplicate load removal and player ID repair, with hand-computed expected results."""

from datetime import timedelta

from deckmeta.plans import repair
from deckmeta.plans.metagame import Metagame
from deckmeta.queries import quality
from tests.oddities import START_TIME
from tests.support import InputTables, assert_same_rows


def make_match_tables(**matches_by_tournament):
    """Build match tables from player/score specs such as ``a2 b0``, assigning match IDs from 0."""
    matches = [
        (tournament_id, spec)
        for tournament_id, specs in matches_by_tournament.items()
        for spec in specs
    ]
    return {
        "tournament_matches": [
            (match_id, tournament_id)
            for match_id, (tournament_id, _) in enumerate(matches)
        ],
        "match_results": [
            (match_id, seat, result[:-1], int(result[-1]))
            for match_id, (_, spec) in enumerate(matches)
            for seat, result in enumerate(spec.split())
        ],
    }


def test_deduplication_keeps_earliest_load_and_is_idempotent(spark, tmp_path, output):
    first_load = ["a2 b0", "a2 b0", ""]
    second_load = ["b0 a2", "a2 b1", "", ""]
    unlogged = ["c1 d1"]
    later = START_TIME + timedelta(seconds=1)
    load_log = [
        (0, 9, later),
        (1, 9, START_TIME),
        (2, 9, later),
        *((match_id, 4, later) for match_id in range(3, 7)),
        (99, 1, START_TIME),
    ]
    tables = InputTables.write(
        tmp_path,
        **make_match_tables(cup=first_load + second_load + unlogged),
        match_loads=load_log
    )
    metagame = Metagame.from_tables(spark, tables.folder)
    deduplicated, loads_df = repair.remove_duplicate_loads(
        metagame, metagame.table("match_loads"), output
    )
    retained_loads = [
        ("cup", 9, START_TIME, "kept", 3, 4, None),
        ("cup", None, None, "unlogged", 1, 2, None),
    ]
    assert_same_rows(loads_df, [*retained_loads, ("cup", 4, later, "removed", 4, 4, 2)])
    removed_df = spark.read.parquet(
        output.location("quarantine/reloaded_match_results")
    )
    assert_same_rows(
        removed_df.select("match_id", "kept_load_id"), [(3, 9), (3, 9), (4, 9), (4, 9)]
    )
    assert_same_rows(
        repair.remove_duplicate_loads(
            deduplicated, metagame.table("match_loads"), output / "again"
        )[1],
        retained_loads,
    )


def test_player_id_is_repaired_only_with_single_candidate(spark, tmp_path, output):
    entrants = [
        ("cup", player_id, "", "1", None)
        for player_id in ("bo", "ann", "Ann", "a_b", "é")
    ]
    match_tables = make_match_tables(cup=["BO2 NUL0 bo0", "ANN1 Ann1", "ab2 É0"])
    tables = InputTables.write(
        tmp_path,
        **match_tables,
        entrants=entrants,
        deck_lines=[("cup", "_nul_", None, None, None, 1)]
    )
    repaired, results_df = repair.repair_player_ids(
        Metagame.from_tables(spark, tables.folder), output
    )
    unresolved = [("ANN", "ambiguous"), ("ab", "unknown"), ("É", "unknown")]
    resolved = [("bo", "repaired"), ("_nul_", "repaired"), ("Ann", "exact")]
    assert_same_rows(results_df.select("player_id", "status"), resolved + unresolved)
    report_df = spark.read.parquet(output.location("reports/unresolved_player_ids"))
    assert_same_rows(report_df.select("player_id", "status"), unresolved)
    assert (
        repair.repair_player_ids(repaired, output / "again")[1]
        .filter("player_id != original_id")
        .isEmpty()
    )


def test_rematch_is_not_flagged_as_duplicate_load(spark, tmp_path):
    partly_duplicated = ["a2 b0", "a2 b0", "a2 c0"]
    match_tables = make_match_tables(
        rematch=partly_duplicated,
        damaged=partly_duplicated,
        whole=["a2 b0", "b0 a2"],
        close=["a2 b0", "a2 b1"],
    )
    headers = [
        (tournament_id, "", START_TIME, None, None, 3)
        for tournament_id in ("rematch", "damaged", "damaged", "close")
    ]
    actual_df = quality.double_loads(
        spark, InputTables.write(tmp_path, **match_tables, tournaments=headers).folder
    )
    assert_same_rows(actual_df, [("damaged", 3, 2, 2), ("whole", 2, 1, 2)])
