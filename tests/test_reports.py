"""Tests for reports on small, hand-computed seasons, covering ties and threshold boundaries."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from deckmeta.queries import archetypes, cards, players
from tests import oddities
from tests.support import InputTables, assert_same_rows

ERA = "First (A1)"
CREATURES = ("Ash", "Elm", "Fir", "Oak", "Yew", "Bay", "Box")
CATALOG = [
    *(oddities.card(name, name, extension=ERA) for name in CREATURES),
    *(
        oddities.card(name, name, "Support", extension=ERA)
        for name in ("Axe", "Net", "Rod", "Saw")
    ),
]
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


class SeasonBuilder:
    """Builder for flat input tables. Entrants and matches belong to the most recently added tournament."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._rows = defaultdict(list)
        self.event("cup")

    def event(self, name, month=1, size=16, organizer="Den"):
        self._event = name
        self._rows["tournaments"].append(
            (name, name, datetime(2024, month, 8), organizer, None, size)
        )

    def enter(self, player_id, decklist, placing=-1, country=None):
        self._rows["entrants"].append(
            (self._event, player_id, player_id, str(placing), country)
        )
        for name in set(decklist.split()):
            url = f"{oddities.CARD_BASE_URL}/A1/{name}"
            copies = decklist.split().count(name)
            self._rows["deck_lines"].append(
                (self._event, player_id, None, name, url, copies)
            )

    def play(self, player_id, opponent_id, wins=0, losses=0, draws=0):
        for scores in [(2, 0)] * wins + [(0, 2)] * losses + [(1, 1)] * draws:
            match_id = len(self._rows["tournament_matches"])
            self._rows["tournament_matches"].append((match_id, self._event))
            self._rows["match_results"] += [
                (match_id, 0, player_id, scores[0]),
                (match_id, 1, opponent_id, scores[1]),
            ]

    def ask(self, query):
        tables = InputTables.write(
            self._folder, card_records=oddities.to_card_records(CATALOG), **self._rows
        )
        return query(self._spark, tables.folder)


@pytest.fixture
def season(spark, tmp_path):
    return SeasonBuilder(spark, tmp_path)


def test_counters_require_ten_matches_and_winning_record(season):
    for name in CREATURES:
        season.enter(name, name)
    for name, record in {
        "Ash": (9, 0),
        "Elm": (6, 4),
        "Fir": (12, 8),
        "Bay": (6, 4),
        "Yew": (6, 4),
    }.items():
        season.play(name, "Oak", *record)
    season.play("Ash", "Box", 5, 5)
    expected = [(1, "Fir", 20, 12), (2, "Bay", 10, 6), (3, "Elm", 10, 6)]
    assert_same_rows(
        season.ask(archetypes.best_counters),
        [(ERA, "Oak", *row, 0.6) for row in expected],
    )


def test_card_impact_requires_twenty_matches_with_and_without_card(season):
    for player_id, support_cards, record in [
        ("a", "Axe Net", (14, 5)),
        ("b", "Axe Rod", (1, 0, 9)),
        ("c", "Rod", (5, 15)),
    ]:
        season.enter(player_id, f"Oak {support_cards}")
        season.play(player_id, "guest", *record)
    assert_same_rows(
        season.ask(cards.card_win_impact), [("Oak", "Axe", 20, 15, 20, 5, 0.75, 0.25)]
    )


def test_card_pairs_and_packages_require_five_decklists(season):
    for index, decklist in enumerate(
        ["Axe Oak Saw"] * 5 + ["Elm Net Rod"] * 4 + ["Axe"]
    ):
        season.enter(f"p{index}", decklist)
    expected_pairs = [
        ("Axe", "Oak", 5, 6, 5, 10 / 6),
        ("Axe", "Saw", 5, 6, 5, 10 / 6),
        ("Oak", "Saw", 5, 5, 5, 2.0),
    ]
    assert_same_rows(season.ask(cards.card_pair_lift), expected_pairs)
    assert_same_rows(
        season.ask(cards.frequent_card_packages), [(["Axe", "Oak", "Saw"], 3, 5, 0.5)]
    )


def test_top_cut_requires_sixteen_players_and_top_eight_placing(season):
    for player_id, decklist, placing in [
        ("a", "Oak", 1),
        ("b", "Oak", 8),
        ("c", "Oak", 9),
        ("d", "Elm", -1),
    ]:
        season.enter(player_id, decklist, placing)
    season.event("small", size=15)
    season.enter("d", "Elm", 1)
    expected = [("Oak", 3, 2, 1, 2 / 3, 4 / 3), ("Elm", 1, 0, 0, 0.0, 0.0)]
    assert_same_rows(season.ask(archetypes.top_cut_conversion), expected)


def test_core_cards_require_ninety_percent_inclusion_and_ties_prefer_fewer_copies(
    season,
):
    for index, support_cards in enumerate(
        ["Axe Net"] * 4 + ["Axe Net Net"] * 4 + ["Axe Axe", ""]
    ):
        season.enter(f"p{index}", f"Oak Oak {support_cards}")
    expected = [
        ("Oak", "Oak", 10, 1.0, 2, True),
        ("Oak", "Axe", 9, 0.9, 1, True),
        ("Oak", "Net", 8, 0.8, 1, False),
    ]
    assert_same_rows(season.ask(cards.archetype_core_cards), expected)


def test_deck_switches_and_retention_use_chronological_player_history(season):
    # Tournaments on the same day are ordered by ID.
    for tournament_id, month, decks in [
        ("z", 1, "Oak Oak"),
        ("y", 3, "Oak"),
        ("x", 3, "Elm Oak Fir"),
    ]:
        season.event(tournament_id, month)
        for player_id, deck in zip("abc", decks.split()):
            season.enter(player_id, deck)
    expected_switches = [
        ("Oak", "Elm", 1, 1, 0.5),
        ("Oak", "Oak", 1, 1, 0.5),
        ("Elm", "Oak", 1, 1, 1.0),
    ]
    assert_same_rows(season.ask(players.deck_switches), expected_switches)
    expected_cohorts = [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 2, 2, 2, 1.0),
        (MARCH, 0, 1, 1, 1.0),
    ]
    assert_same_rows(season.ask(players.player_retention), expected_cohorts)


def test_cube_distinguishes_subtotals_from_null_countries(season):
    season.enter("a", "", country="FR")
    season.enter("b", "")
    season.event("later", month=2)
    season.enter("a", "", country="FR")
    by_month_and_country = [
        (0, JANUARY, "FR", 1, 1, 1),
        (0, JANUARY, None, 1, 1, 1),
        (0, FEBRUARY, "FR", 1, 1, 1),
    ]
    subtotals = [
        (1, JANUARY, None, 2, 2, 1),
        (1, FEBRUARY, None, 1, 1, 1),
        (4, None, "FR", 2, 1, 2),
    ]
    subtotals += [(4, None, None, 1, 1, 1), (5, None, None, 3, 2, 2)]
    expected = [
        (grouping_id + organizer_bit, month, organizer, *rest)
        for grouping_id, month, *rest in by_month_and_country + subtotals
        for organizer_bit, organizer in ((0, "Den"), (2, None))
    ]
    assert_same_rows(season.ask(players.participation_cube), expected)


def test_standings_break_ties_by_opponent_points_then_share_rank(season):
    season.play("a", "b", wins=1)
    season.play("b", "c", wins=1)
    season.play("d", "e", draws=1)
    standings_df = season.ask(players.recomputed_standings).select(
        "player_id", "points", "opponent_points", "standing"
    )
    assert_same_rows(
        standings_df,
        [
            ("a", 3, 3, 1),
            ("b", 3, 3, 1),
            ("d", 1, 1, 3),
            ("e", 1, 1, 3),
            ("c", 0, 3, 5),
        ],
    )


def test_archetype_shares_and_win_rates(season):
    for player_id, deck in zip("abcd", ["Oak", "Oak", "Elm", "Fir"]):
        season.enter(player_id, deck)
    season.play("a", "c", wins=3, losses=1, draws=2)
    expected_shares = [
        (ERA, "Oak", 2, 2, 0.5, 1),
        (ERA, "Elm", 1, 1, 0.25, 2),
        (ERA, "Fir", 1, 1, 0.25, 2),
    ]
    assert_same_rows(season.ask(archetypes.archetype_share_by_set), expected_shares)
    expected_rates = [
        ("Oak", 2, 3, 1, 2, 0.75, 0.30064),
        ("Elm", 1, 1, 3, 2, 0.25, 0.04559),
        ("Fir", 1, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        season.ask(archetypes.archetype_win_rates), expected_rates, tolerance=1e-5
    )
    # With Laplace smoothing (one extra win and loss), Oak's win rate against Elm is 2/3.
    rates_against_field = [
        ("Oak", 0.5, 0.5 + 0.25 / 6),
        ("Elm", 0.25, 0.5 - 0.5 / 6),
        ("Fir", 0.25, 0.5),
    ]
    assert_same_rows(
        season.ask(archetypes.expected_win_rate),
        [(JANUARY, *row) for row in rates_against_field],
    )
