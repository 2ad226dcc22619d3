"""Test ratings against reference implementations and evaluate trained models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from statistics import mean

import numpy as np
import pytest

from deckmeta.models.equilibrium import solve_zero_sum_game
from deckmeta.models.forecast import forecast_shares
from deckmeta.models.strength import estimate_archetype_strength
from deckmeta.models.substitutes import SUBSTITUTE_BASES
from deckmeta.queries import models
from tests import oddities
from tests.support import InputTables, assert_same_rows, collect_rows


def reference_strengths(matrix):
    """Fit Bradley-Terry strengths to matchup matrix rows using Newton's method with the full Hessian."""
    pairs = [row for row in matrix if row[0] != row[1]]
    index = {deck: position for position, deck in enumerate({row[0] for row in pairs})}
    games = np.zeros((len(index), len(index)))
    wins = np.zeros(len(index))
    for deck1, deck2, _, total, won, *_ in pairs:
        games[index[deck1], index[deck2]] = total
        wins[index[deck1]] += won
    strength = np.ones(len(index))
    for _ in range(30):
        win_prob = strength[:, None] / np.add.outer(strength, strength)
        prior_prob = strength / (strength + 1)
        variance = games * win_prob * win_prob.T
        hessian = (
            np.diag(variance.sum(axis=1) + 2 * prior_prob * (1 - prior_prob)) - variance
        )
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step = eigvecs @ (
            eigvecs.T
            @ (wins + 1 - 2 * prior_prob - (games * win_prob).sum(axis=1))
            / eigvals
        )
        strength *= np.exp(step / max(1, np.abs(step).max(initial=0)))
        if np.abs(step).max(initial=0) < 1e-10:
            break
    return [
        (deck, int(games[row].sum()), int(wins[row]), float(strength[row]))
        for deck, row in index.items()
    ]


def test_archetype_strength(spark, tables):
    expected = reference_strengths(collect_rows(tables.sql("matchup_matrix")))
    assert_same_rows(
        models.archetype_strength(spark, tables.folder), expected, tolerance=1e-7
    )


def assert_strengths_match_reference(spark, records, within):
    symmetric_records = [*records, *((b, a, lost, won) for a, b, won, lost in records)]
    matrix = [(a, b, 1, won + lost, won, lost) for a, b, won, lost in symmetric_records]
    schema = "deck1 STRING, deck2 STRING, tournament_count LONG, total_match LONG, match_win LONG, match_loose LONG"
    actual_df = estimate_archetype_strength(spark.createDataFrame(matrix, schema))
    assert_same_rows(actual_df, reference_strengths(matrix), tolerance=within)


def test_strength_with_unbeaten_decks_and_disconnected_components(spark):
    records = [
        ("a", "b", 5000, 0),
        ("b", "c", 3, 4),
        ("x", "y", 90_000, 10_000),
        ("y", "z", 50_000, 50_001),
    ]
    assert_strengths_match_reference(spark, records, within=1e-7)


def test_strength_with_isolated_and_sparsely_connected_pairs_in_large_graph(
    spark, tables_named
):
    matrix = collect_rows(tables_named("sf0.01").sql("matchup_matrix"))
    records = [(a, b, won, lost) for a, b, _, _, won, lost, _ in matrix if a < b]
    records += [
        ("closed 1", "closed 2", 300, 200),
        ("far 1", "far 2", 3000, 200),
        ("far 1", records[0][0], 1, 0),
    ]
    assert_strengths_match_reference(spark, records, within=1e-7)


def test_player_ratings(spark, tables):
    months = {
        row["tournament_id"]: row["month_start"]
        for row in tables.sql("tournament_facts").to_pylist()
    }
    games = defaultdict(lambda: defaultdict(list))
    for _, tournament_id, player, opponent, outcome, opponent_outcome in collect_rows(
        tables.sql("player_views")
    ):
        if tournament_id in months and (outcome, opponent_outcome) != (
            "Looser",
            "Looser",
        ):
            games[months[tournament_id]][player].append(
                (opponent, {"Winner": 1, "Draw": 0.5, "Looser": 0}[outcome])
            )
    ratings = defaultdict(lambda: 1500.0)
    history = defaultdict(list)
    game_counts = Counter()
    for month in sorted(games):
        previous = ratings.copy()
        for player, results in games[month].items():
            residual = sum(
                score - 1 / (1 + 10 ** ((previous[opp] - previous[player]) / 400))
                for opp, score in results
            )
            ratings[player] += 400 * residual / (len(results) + 10)
            history[player].append(ratings[player])
            game_counts[player] += len(results)
    expected = [
        (player, game_counts[player], len(elos), elos[-1], max(elos))
        for player, elos in history.items()
    ]
    assert_same_rows(models.player_ratings(spark, tables.folder), expected)


def test_equilibrium_is_not_exploitable(spark, tables):
    matrix = collect_rows(tables.sql("matchup_matrix"))
    payoff = {
        (a, b): (won - lost) / (total + 2) for a, b, _, total, won, lost, _ in matrix
    }
    eligible_decks = [
        row[:3]
        for row in collect_rows(tables.sql("monthly_shares"))
        if 100 * row[2] >= row[3]
    ]
    rows = collect_rows(models.meta_equilibrium(spark, tables.folder))
    assert_same_rows([row[:3] for row in rows], eligible_decks)
    for month in {row[0] for row in rows}:
        strategy = {
            deck: weight
            for month_start, deck, _, weight in rows
            if month_start == month
        }
        assert min(strategy.values()) >= 0 and sum(strategy.values()) == pytest.approx(
            1, abs=1e-9
        )
        assert (
            max(
                sum(weight * payoff.get((a, b), 0) for b, weight in strategy.items())
                for a in strategy
            )
            <= 0.001
        )


def test_equilibrium_of_weighted_rock_paper_scissors():
    payoff = np.array([[0, -0.1, 0.2], [0.1, 0, -0.1], [-0.2, 0.1, 0]])
    assert solve_zero_sum_game(payoff, 1e-5) == pytest.approx(
        [0.25, 0.5, 0.25], abs=1e-3
    )


def test_forecast_archetype_share(spark, tables):
    shares = {
        (week, deck): share
        for week, deck, _, share in collect_rows(tables.sql("weekly_shares"))
    }
    weeks = sorted({week for week, _ in shares})
    next_week = dict(zip(weeks, weeks[1:]))
    rows = collect_rows(models.forecast_archetype_share(spark, tables.folder))
    expected = [
        (
            week,
            deck,
            share,
            shares.get((next_week[week], deck), 0.0) if week in next_week else None,
        )
        for (week, deck), share in shares.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row[4] >= 0 for row in rows)
    assert all(
        sum(row[4] for row in rows if row[0] == week) <= 1 + 1e-9 for week in weeks
    )


def test_forecast_beats_naive_baseline(spark, tables_named):
    rows = collect_rows(
        models.forecast_archetype_share(spark, tables_named("sf0.01").folder)
    )
    labelled = [row[2:] for row in rows if row[3] is not None]
    assert sum((y_pred - y) ** 2 for _, y, y_pred in labelled) < sum(
        (y_naive - y) ** 2 for y_naive, y, _ in labelled
    )


def test_forecast_does_not_leak_future_data(spark):
    rng = np.random.default_rng(3)
    weeks = [date(2024, 1, 1) + timedelta(weeks=offset) for offset in range(10)]
    rows = [
        (week, deck, *(rng.random(2) / 3).tolist()) for week in weeks for deck in "abc"
    ]
    trend_df = spark.createDataFrame(
        rows, "week_start DATE, deck STRING, share DOUBLE, share_4w DOUBLE"
    )
    cutoff = f"week_start <= '{weeks[5]}'"
    full_history_df = forecast_shares(trend_df).filter(cutoff)
    truncated_df = forecast_shares(trend_df.filter(cutoff))
    assert_same_rows(
        full_history_df.drop("next_share"), truncated_df.drop("next_share")
    )


def assert_tight_clusters(spark, tables):
    rows = collect_rows(models.cluster_decklists(spark, tables.folder))
    assert sorted(row[:2] for row in rows) == list(tables.lists)
    card_names = sorted(set().union(*tables.lists.values()))
    vectors = np.array(
        [[tables.lists[row[:2]].get(name, 0) for name in card_names] for row in rows],
        float,
    )
    labels = np.array([row[2] for row in rows])
    dists = np.array([row[3] for row in rows])
    assert len(set(zip(map(bytes, vectors), labels))) == len(set(map(bytes, vectors)))
    for label in set(labels):
        points = vectors[labels == label]
        assert 0 <= label < 40
        assert dists[labels == label] == pytest.approx(
            np.linalg.norm(points - points.mean(axis=0), axis=1), abs=1e-5
        )
    if rows:
        assert (dists**2).sum() <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_cluster_decklists(spark, tables):
    assert_tight_clusters(spark, tables)


def test_cluster_decklists_on_typical_data(spark, tables_named):
    assert_tight_clusters(spark, tables_named("sf0.001"))


def test_win_predictions_cover_decisive_matches_with_decklists(spark, tables):
    expected = [
        (match_id, a, b, tournament_id in tables.held_out, result_a == "Winner")
        for match_id, tournament_id, a, b, result_a, result_b in collect_rows(
            tables.sql("player_views")
        )
        if a < b
        and result_a != result_b
        and (tournament_id, a) in tables.lists
        and (tournament_id, b) in tables.lists
    ]
    rows = collect_rows(models.predict_match_winner(spark, tables.folder))
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 < row[5] < 1 for row in rows)


def test_win_predictions_ignore_held_out_scores(spark, odd_tables, tmp_path):
    inputs = oddities.make_all_tables()
    held_out = {
        match_id
        for match_id, tournament in inputs["tournament_matches"]
        if tournament in odd_tables.held_out
    }
    inputs["match_results"] = [
        (match_id, seat, player, -score if score and match_id in held_out else score)
        for match_id, seat, player, score in inputs["match_results"]
    ]
    original_df = models.predict_match_winner(spark, odd_tables.folder)
    flipped_df = models.predict_match_winner(
        spark, InputTables.write(tmp_path, **inputs).folder
    )
    assert held_out
    assert_same_rows(original_df.drop("a_won"), flipped_df.drop("a_won"))


def test_win_prediction_log_loss_beats_random_baseline(spark, tables_named):
    rows = collect_rows(
        models.predict_match_winner(spark, tables_named("sf0.01").folder)
    )
    assert (
        mean(
            -math.log(p if won else 1 - p) for *_, held_out, won, p in rows if held_out
        )
        < 0.675
    )


def test_infer_archetype_accuracy_on_held_out_data(spark, tables_named):
    rows = collect_rows(models.infer_archetype(spark, tables_named("sf0.01").folder))
    assert (
        mean(
            deck == predicted
            for *_, held_out, deck, predicted in rows
            if held_out and deck
        )
        > 0.75
    )


def write_decklist_tables(folder, decklists, creatures=()):
    """Write input tables with one entry per list of card names. Cards not in `creatures` are Support cards."""
    names = sorted({name for cards in decklists for name in cards})
    catalog = [
        oddities.card(name, name, "Pokrél" if name in creatures else "Support")
        for name in names
    ]
    lines = [
        ("t", f"p{idx}", None, None, f"{oddities.CARD_BASE_URL}/A1/{name}", 2)
        for idx, cards in enumerate(decklists)
        for name in cards
    ]
    return InputTables.write(
        folder, card_records=oddities.to_card_records(catalog), deck_lines=lines
    ).folder


def test_infers_archetype_from_single_training_example(spark, tmp_path):
    decks = [["Staple", "Net", "Rod"], ["Eel", "Staple", "Net", "Rod"]]
    decks += [["Oak", "Staple", "Axe"], ["Ember", "Staple", "Coal"]] * 2500
    result_df = models.infer_archetype(
        spark, write_decklist_tables(tmp_path, decks, creatures={"Eel", "Oak", "Ember"})
    )
    actual_df = result_df.select("deck", "predicted_deck").distinct()
    assert_same_rows(
        actual_df, [(None, "Eel"), ("Eel", "Eel"), ("Oak", "Oak"), ("Ember", "Ember")]
    )


def test_recommends_rare_cooccurring_card_from_large_catalog(spark, tmp_path):
    decks = [["zebra", "zoo"]] * 2 + [
        [f"card {idx}", f"mate {idx}"] for idx in range(2500)
    ] * 3
    row = (
        models.recommend_cards(spark, write_decklist_tables(tmp_path, decks))
        .filter("player_id = 'p0'")
        .first()
    )
    assert (row.hidden_card, row.suggestions) == (
        "zebra",
        ["zebra", "card 0", "card 1"],
    )


def test_recommends_three_distinct_training_cards_not_already_in_deck(spark, tables):
    vocabulary = set().union(
        *(
            decklist
            for entry, decklist in tables.lists.items()
            if entry[0] not in tables.held_out
        )
    )
    rows = collect_rows(models.recommend_cards(spark, tables.folder))
    expected = [
        (
            tournament_id,
            player,
            tournament_id in tables.held_out,
            sorted(decklist)[len(player) % len(decklist)],
        )
        for (tournament_id, player), decklist in tables.lists.items()
        if len(decklist) > 1
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for tournament_id, player, _, hidden_card, suggestions in rows:
        candidates = vocabulary - (
            set(tables.lists[tournament_id, player]) - {hidden_card}
        )
        assert set(suggestions) <= candidates and len(set(suggestions)) == len(
            suggestions
        ) == min(3, len(candidates))


def test_recommendation_hit_rate_on_held_out_data(spark, tables_named):
    rows = collect_rows(models.recommend_cards(spark, tables_named("sf0.01").folder))
    assert (
        mean(
            hidden_card in suggestions
            for *_, held_out, hidden_card, suggestions in rows
            if held_out
        )
        > 0.75
    )


def test_substitutes_prefer_swaps_and_fall_back_to_cooccurrence(spark, tmp_path):
    decks = [["Staple", "Sun", "Ray", card] for card in ("Axe", "Saw")]
    decks += [["Staple", "Moon", "Tide", card] for card in ("Net", "Rod")]
    rows = collect_rows(
        models.card_substitutes(
            spark, write_decklist_tables(tmp_path, decks * 5 + [["Sun", "Ray", "Adze"]])
        )
    )
    swaps = [("Axe", "Saw"), ("Saw", "Axe"), ("Net", "Rod"), ("Rod", "Net")]
    assert_same_rows(
        [row for row in rows if row[3] == "swap"],
        [(old, 1, new, "swap", 1.0) for old, new in swaps],
    )
    assert sorted(row[1:4] for row in rows if row[0] == "Adze")[:2] == [
        (1, "Axe", "company"),
        (2, "Saw", "company"),
    ]


def test_finds_swaps_among_many_equally_frequent_alternatives(spark, tmp_path):
    folder = write_decklist_tables(
        tmp_path, [["Sun", "Ray", f"tool {idx}"] for idx in range(60)]
    )
    assert (
        models.card_substitutes(spark, folder).filter("basis = 'swap'").count()
        == 60 * 5
    )


def test_every_played_card_has_ranked_substitutes(spark, tables):
    played_cards = set().union(*tables.lists.values())
    by_card = defaultdict(list)
    for card, rank, substitute, basis, score in sorted(
        collect_rows(models.card_substitutes(spark, tables.folder))
    ):
        assert card != substitute and 0 < score <= 1 and rank == len(by_card[card]) + 1
        by_card[card].append((SUBSTITUTE_BASES.index(basis), -score, substitute))
    assert set(by_card) == played_cards
    assert all(
        ranked == sorted(ranked) and len(ranked) == min(5, len(played_cards) - 1)
        for ranked in by_card.values()
    )


def test_substitutes_beat_popularity_baseline_on_held_out_swaps(
    spark, tables_named, tmp_path
):
    tables = tables_named("sf0.01")
    training_lines = [
        line for line in tables.rows("deck_lines") if line[0] not in tables.held_out
    ]
    folder = InputTables.write(
        tmp_path, card_records=tables.rows("card_records"), deck_lines=training_lines
    ).folder
    predicted = {
        (card, substitute)
        for card, _, substitute, *_ in collect_rows(
            models.card_substitutes(spark, folder)
        )
    }
    cards_by_slot = defaultdict(list)
    for (tournament_id, _), decklist in tables.lists.items():
        for card in decklist if tournament_id in tables.held_out else []:
            cards_by_slot[frozenset(decklist) - {card}].append(card)
    swaps = [
        (old, new)
        for cards in cards_by_slot.values()
        for old, new in permutations(cards, 2)
        if old != new
    ]
    card_counts = Counter(
        card for decklist in tables.lists.values() for card in decklist
    )
    baseline = {
        card: [other for other, _ in card_counts.most_common(6) if other != card][:5]
        for card in card_counts
    }
    assert mean(swap in predicted for swap in swaps) > 1.5 * mean(
        new in baseline[old] for old, new in swaps
    )
