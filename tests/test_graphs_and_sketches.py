"""Test connected components, nearest neighbours and approximate aggregates against brute-force results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from deckmeta.analytics.variants import find_nearest_decklists
from deckmeta.operators.graph import connected_components
from deckmeta.queries import archetypes, cards, players
from tests.support import assert_same_rows, configured, collect_rows


def components(groups):
    """Merge overlapping groups of nodes and return the connected components as a list of sets."""
    by_node = {}
    for group in groups:
        largest, *others = sorted(
            (by_node.setdefault(node, {node}) for node in group), key=len, reverse=True
        )
        for other in others:
            if other is not largest:
                largest |= other
                by_node.update(dict.fromkeys(other, largest))
    return list({id(members): members for members in by_node.values()}.values())


@pytest.mark.parametrize("shape", ["chain", "star", "sparse"])
def test_connected_components_when_graph_exceeds_chunk_size(spark, shape):
    rng = random.Random(1)
    edges = {
        "chain": [(node, node + 1) for node in range(1500)],
        "star": [(750, node) for node in range(1500)],
        "sparse": [(rng.randrange(2000), rng.randrange(2000)) for _ in range(1500)],
    }[shape]
    edges_df = spark.createDataFrame(edges, "a LONG, b LONG").repartition(3)
    actual = defaultdict(set)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        for node, component in collect_rows(
            connected_components(edges_df, chunk_size=300)
        ):
            actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, components(edges))
    )


def test_player_components(spark, tables):
    players_by_match = defaultdict(set)
    matches = defaultdict(list)
    for match_id, _, player, _ in tables.rows("match_results"):
        players_by_match[match_id].add(player)
        matches[player].append(players_by_match[match_id])
    expected = []
    for component in components(players_by_match.values()):
        label = min(component)
        expected += [
            (player, label, len(component), len(set().union(*matches[player])) - 1)
            for player in component
        ]
    assert_same_rows(players.player_circles(spark, tables.folder), expected)


def test_variant_families(spark, tables):
    entries_by_subset = defaultdict(list)
    for entry, decklist in tables.lists.items():
        for card in decklist:
            entries_by_subset[
                frozenset((Counter(decklist) - Counter([card])).items())
            ].append(entry)
    expected = []
    for family in components(entries_by_subset.values()):
        summary = (
            *min(family),
            len(family),
            len({frozenset(tables.lists[entry].items()) for entry in family}),
        )
        expected += [(*entry, *summary) for entry in family]
    assert_same_rows(cards.deck_variant_families(spark, tables.folder), expected)


def test_nearest_decklists(spark, tables):
    first_entries = {
        frozenset(decklist): entry for entry, decklist in reversed(tables.lists.items())
    }
    index_by_entry = {entry: idx for idx, entry in enumerate(first_entries.values())}
    card_names = sorted(set().union(*first_entries))
    incidence = np.array(
        [[name in card_set for card_set in first_entries] for name in card_names]
    )
    sizes = incidence.sum(axis=0)
    rows = collect_rows(cards.nearest_decklists(spark, tables.folder))
    actual = {row[:2]: (row[2:4], row[4]) for row in rows}
    assert len(actual) == len(rows) and set(actual) <= set(index_by_entry)
    for entry, idx in index_by_entry.items():
        overlap = incidence[incidence[:, idx]].sum(axis=0)
        similarities = overlap / (sizes + sizes[idx] - overlap)
        similarities[idx] = 0
        if entry in actual:
            neighbour, similarity = actual[entry]
            assert similarity == similarities[index_by_entry[neighbour]] >= 0.7
        if similarities.max() >= 0.8:
            assert actual[entry][1] == similarities.max()


@pytest.mark.parametrize(("n_sets", "common", "own"), [(20_000, 15, 5), (3_000, 40, 8)])
def test_nearest_decklists_recall_with_high_card_overlap(spark, n_sets, common, own):
    rng = np.random.default_rng(1)
    samples = np.unique(
        np.sort(rng.random((n_sets, 185)).argsort(axis=1)[:, :own]), axis=0
    )
    rows = [
        ("t", str(idx), list(zip([*range(-common, 0), *sample])))
        for idx, sample in enumerate(samples.tolist())
    ]
    decks_df = spark.createDataFrame(
        rows, "tournament_id STRING, player_id STRING, cards ARRAY<STRUCT<card INT>>"
    )
    actual = {
        int(row[1]): row[4] for row in collect_rows(find_nearest_decklists(decks_df))
    }
    incidence = (samples[:, :, None] == np.arange(185)).any(axis=1).T.copy()
    hits = []
    for idx, sample in enumerate(samples[::7]):
        overlap = common + np.partition(incidence[sample].sum(axis=0), -2)[-2]
        if (max_similarity := overlap / (2 * (common + own) - overlap)) >= 0.8:
            hits.append(actual.get(7 * idx, 0) >= max_similarity - 0.05)
    assert len(hits) > 100 and np.mean(hits) >= 0.97


def test_approx_card_reach(spark, tables):
    months = {
        row["tournament_id"]: row["month_start"]
        for row in tables.sql("tournament_facts").to_pylist()
    }
    card_players = defaultdict(list)
    for tournament_id, player, _, _, url, _ in tables.rows("deck_lines"):
        if url is not None and tournament_id in months:
            card_players[url, months[tournament_id]].append(player)
            card_players[url, None].append(player)
    rows = collect_rows(cards.approx_card_reach(spark, tables.folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(player_ids)) for key, player_ids in card_players.items()],
    )
    for url, month, _, estimate in rows:
        assert estimate == pytest.approx(len(set(card_players[url, month])), rel=0.05)


def test_approx_finish_quantiles(spark, tables):
    field_sizes = {
        row["tournament_id"]: row["field_size"]
        for row in tables.sql("tournament_facts").to_pylist()
    }
    finishes = defaultdict(list)
    for tournament_id, _, deck, _, placing, *_ in collect_rows(
        tables.sql("entry_records")
    ):
        if placing is not None and placing <= field_sizes.get(tournament_id, 0):
            finishes[deck].append(placing / field_sizes[tournament_id])
    rows = collect_rows(archetypes.approx_finish_quantiles(spark, tables.folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(deck, len(values)) for deck, values in finishes.items()],
    )
    for deck, count, *quartiles in rows:
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in finishes[deck]
            assert (
                sum(finish < value for finish in finishes[deck])
                <= (probability + 0.01) * count
            )
            assert (
                sum(finish <= value for finish in finishes[deck])
                >= (probability - 0.01) * count
            )
