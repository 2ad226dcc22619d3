"""Tests for data quality checks and card reports on small synthetic inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from deckmeta.queries import archetypes, cards, collection, quality
from tests.oddities import to_card_records, card
from tests.support import InputTables, assert_same_rows

MONDAY = datetime(2024, 1, 8)
CATALOG = [
    card(0, "Sprout", full_url="sprout", hp="60", extension="First (A1)"),
    card(
        0,
        "Oak",
        full_url="oak",
        evolves_from="Sprout",
        hp="120",
        element_type="Leaf",
        weakness="Fire",
    ),
    card(
        0,
        "Oak",
        full_url="oak3",
        evolves_from="Nobody",
        hp="70",
        element_type="Leaf",
        extension="Third (A3)",
    ),
    card(
        0,
        "Ember",
        full_url="ember",
        hp="70",
        element_type="Fire",
        extension="Also (A3)",
    ),
    card(0, "Wisp", full_url="wisp", hp=None, element_type=None, extension=None),
    card(0, "Coach", "Support", full_url="coach", extension="First (A1)"),
    card(0, "Coach", "Support", full_url="coach2", extension="Both (A3) (A1a)"),
    card(0, "", "Support", full_url="blank", extension="Promo"),
]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, catalog=CATALOG, **tables):
        return query(
            spark,
            InputTables.write(
                tmp_path, card_records=to_card_records(catalog), **tables
            ).folder,
        )

    return run_query


def header(tournament_id, played_at=MONDAY):
    return tournament_id, "", played_at, None, None, 8


def lines(tournament_id, player_id, *urls, count=1, name=None):
    return [(tournament_id, player_id, None, name, url, count) for url in urls]


def make_match_tables(*player_pairs):
    """Build match tables for tournament ``t`` from ``(winner, loser)`` pairs."""
    results = [
        (match_id, seat, pair[seat], 1 - seat)
        for match_id, pair in enumerate(player_pairs)
        for seat in (0, 1)
    ]
    return {
        "match_results": results,
        "tournament_matches": [
            (match_id, "t") for match_id in range(len(player_pairs))
        ],
    }


def test_integrity_violations(ask):
    actual_df = ask(
        quality.integrity_violations,
        catalog=[
            *CATALOG,
            CATALOG[0],
            card(0, "Lost", full_url=None),
            card(0, "Lost", full_url=None),
        ],
        tournaments=[header("t"), header("t"), header("u")],
        deck_lines=lines("t", "a", "oak", "Oak", None, None)
        + lines("T", "a", "oak", "oak", "oak"),
        tournament_matches=[(1, "t"), (2, "nowhere")],
        match_results=[
            (1, 0, "a", 1),
            (1, 1, "A", 1),
            (1, 2, "a", None),
            (9, 0, "a", 1),
            (9, 1, "b", 1),
        ],
    )
    expected = [
        ("orphan_result", None, 9, None, None, 2),
        ("repeated_result", None, 1, "a", None, 2),
        ("repeated_tournament", "t", None, None, None, 2),
        ("missing_tournament", "T", None, None, None, 3),
        ("repeated_card", None, None, None, "sprout", 2),
        ("unknown_card", None, None, None, "Oak", 1),
        ("unknown_card", None, None, None, None, 2),
    ]
    assert_same_rows(actual_df, expected)


def test_set_order(ask):
    actual_df = ask(
        cards.set_order,
        deck_lines=lines("t", "a", "coach", "coach", "oak3", "wisp", None),
    )
    ranked_sets = [
        ("First (A1)", 2, 2, 1),
        ("Both (A3) (A1a)", 3, 1, 0),
        ("Third (A3)", 7, 1, 1),
        ("Also (A3)", 7, 1, 0),
    ]
    assert_same_rows(actual_df, [*ranked_sets, ("Promo", 1, 1, 0), ("", 1, 1, 0)])


def test_set_adoption(ask):
    deck_lines = (
        lines("t", "a", "coach", "sprout", "oak3")
        + lines("t", "b", "coach")
        + lines("t", "b", "ember", count=0)
    )
    deck_lines += (
        lines("t", "c", "wisp")
        + lines("u", "a", "blank")
        + lines("headless", "a", "ember")
    )
    headers = [
        header("t"),
        header("t", datetime(2024, 3, 1)),
        header("u", datetime(2024, 2, 29, 23)),
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    expected = [
        (january, "First (A1)", 2, 1.0),
        (january, "Third (A3)", 1, 0.5),
        (february, "Promo", 1, 1.0),
    ]
    assert_same_rows(
        ask(cards.set_adoption, deck_lines=deck_lines, tournaments=headers), expected
    )


def test_element_matchups(ask):
    deck_lines = lines("t", "leaf", "ember", "oak") + lines(
        "t", "fire", "oak3", "ember", "wisp"
    )
    deck_lines += lines("t", "void", "wisp") + lines("t", "none", "sprout")
    match_tables = make_match_tables(
        ("fire", "leaf"),
        ("fire", "leaf"),
        ("leaf", "fire"),
        ("void", "fire"),
        ("none", "fire"),
    )
    expected = [
        ("Fire", "Leaf", 3, 2, 2 / 3, 3, 2),
        ("Leaf", "Fire", 3, 1, 1 / 3, 0, 0),
        (None, "Fire", 1, 1, 1.0, 0, 0),
        ("Fire", None, 1, 0, 0.0, 0, 0),
    ]
    assert_same_rows(
        ask(archetypes.element_matchups, deck_lines=deck_lines, **match_tables),
        expected,
    )


def test_weekly_meta_shift(ask):
    deck_lines = (
        lines("sunday", "a", "oak")
        + lines("sunday", "b", "ember")
        + lines("headless", "a", "wisp")
    )
    deck_lines += (
        lines("t", "a", "oak")
        + lines("t", "b", "oak3")
        + lines("t", "c", "oak")
        + lines("t", "d", "wisp")
    )
    headers = [
        header("sunday", datetime(2024, 1, 7, 23, 59)),
        header("t", datetime(2024, 1, 22)),
    ]
    expected = [
        (date(2024, 1, 1), 2, 2, 2, "Ember", 2.0, None),
        (date(2024, 1, 22), 4, 2, 1, "Oak", 1.6, 0.5),
    ]
    assert_same_rows(
        ask(archetypes.weekly_meta_shift, deck_lines=deck_lines, tournaments=headers),
        expected,
    )


def test_deck_contents(ask):
    deck_lines = lines(
        "t", "a", "oak", "oak", "oak3", "blank", "unknown", None
    ) + lines("t", "a", "oak", count=2)
    deck_lines += lines("t", "a", "coach", count=0) + lines("t", "A", "coach")
    assert_same_rows(
        ask(cards.deck_contents, deck_lines=deck_lines),
        [("t", "a", "Oak", 3, 2), ("t", "A", "Coach", 1, 1)],
    )


def test_copied_decklists(ask):
    deck_lines = lines("headless", "a", "oak", "coach") + lines(
        "u", "a", "coach2", "oak3"
    )
    deck_lines += (
        lines("t", "b", "oak", "coach")
        + lines("t", "loyal", "ember")
        + lines("u", "loyal", "ember")
    )
    deck_lines += lines("t", "c", "oak", "coach") + lines(
        "t", "greedy", "oak", "oak3", "coach"
    )
    actual_df = ask(
        cards.copied_decklists,
        deck_lines=deck_lines,
        tournaments=[header("t"), header("u")],
    )
    assert_same_rows(
        actual_df, [("t", "b", MONDAY, [("Coach", 1), ("Oak", 1)], 4, 3, 3)]
    )


def test_evolution_chains(ask):
    parents = {
        "Yin": "Yang",
        "Yang": "Yin",
        "Tail": "Yin",
        "Self": "Self",
        "Elder": "Oak",
    }
    catalog = CATALOG[:4] + [
        card(name, name, evolves_from=parent) for name, parent in parents.items()
    ]
    deck_lines = lines("t", "a", "sprout", "oak") + lines("t", "b", "oak3")
    expected = [
        ("Sprout", None, "Sprout", 0, 2),
        ("Oak", "Sprout", "Sprout", 1, 2),
        ("Elder", "Oak", "Sprout", 2, 2),
    ]
    expected += [
        (name, parents[name], None, None, None)
        for name in ("Yin", "Yang", "Tail", "Self")
    ]
    expected.append(("Ember", None, "Ember", 0, 0))
    assert_same_rows(
        ask(cards.evolution_chains, catalog, deck_lines=deck_lines), expected
    )


def test_unmatched_players(ask):
    entrants = [
        ("t", player_id, "", "1", None)
        for player_id in ("ann", "_nul_", "bo", "Bo", "émile")
    ]
    actual_df = ask(
        quality.unmatched_players,
        entrants=entrants,
        **make_match_tables(("ANN ", "nul"), ("ANN ", "BO"), ("Émile", "bo"))
    )
    expected = [
        ("t", "ANN ", 2, "ann"),
        ("t", "nul", 1, "_nul_"),
        ("t", "BO", 1, None),
        ("t", "Émile", 1, None),
    ]
    assert_same_rows(actual_df, expected)


def test_import_page_cache(ask):
    pages = [
        ("/a_b", "first\r\n"),
        ("/ab", "é"),
        ("/a-b", "first\r\n"),
        ("/x/nul/y?z=1", ""),
        ("/failed", None),
    ]
    fetches = [
        (fetch_id, url, MONDAY, html) for fetch_id, (url, html) in enumerate(pages)
    ]
    expected = [
        (url, "cache/ab.html", 3, 7, url == "/ab") for url in ("/a_b", "/ab", "/a-b")
    ]
    expected.append(("/x/nul/y?z=1", "cache/x/_nul_/yz1.html", 1, 0, False))
    assert_same_rows(ask(collection.import_page_cache, site_pages=fetches), expected)
