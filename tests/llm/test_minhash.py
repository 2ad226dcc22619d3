"""Test sketches against exact set similarity, and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deckmeta.llm import hyperminhash, minhash, queries
from deckmeta.llm.minhash import group_similar_documents
from deckmeta.llm.tiles import deal_tiles, map_tiles
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, generate_text, table
from tests.support import assert_same_rows, configured


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_near_duplicates(rows, width, threshold_percent):
    shingle_sets, groups = [shingle_set(text, width) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            merged = groups[left] | groups[right]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        component_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), component_id, component_id == doc_id


def replace_words(text, count, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), count):
        words[position] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def make_overlapping_sketches(rng, n_shared, n_exclusive):
    hashes = rng.integers(2**64, size=n_shared + 2 * n_exclusive, dtype=np.uint64)
    return np.array(
        [
            hyperminhash.sketch(np.sort(subset))
            for subset in (hashes[: n_shared + n_exclusive], hashes[n_exclusive:])
        ]
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 0b000_1_0110 << 47
    larger_hash = 1 << 54
    zero_suffix_hash = 3 << 55
    registers = hyperminhash.sketch(
        np.array([min_hash, larger_hash, zero_suffix_hash], np.uint64)
    )
    assert registers[:4].tolist() == [4 << 4 | 0b0110, 0, 0, 15 << 4]
    assert not registers[4:].any()


@pytest.mark.parametrize(
    "shared, own", [(0, 20_000), (0, 300), (8, 1), (800, 100), (10_000, 10_000)]
)
def test_corrected_estimate_is_unbiased(shared, own):
    rng = np.random.default_rng(1)
    probabilities = hyperminhash.compute_level_probabilities(np.array([shared + own]))
    pairs = [make_overlapping_sketches(rng, shared, own) for _ in range(300)]
    estimates = [
        hyperminhash.estimate_similarity(
            pair[0], probabilities[0], pair[1:], probabilities
        )[0]
        for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(shared / (shared + 2 * own), abs=0.004)


@pytest.mark.parametrize("scale", [1, 3, 20, 500])
def test_sets_at_threshold_share_a_band_and_disjoint_sets_do_not(scale):
    rng = np.random.default_rng(scale)
    band_width = hyperminhash.choose_band_width(0.8, 1e-7)
    for n_shared, expected in ((8 * scale, True), (0, False)):
        sketches = np.vstack(
            [make_overlapping_sketches(rng, n_shared, scale) for _ in range(1000)]
        )
        band_keys = hyperminhash.compute_band_keys(sketches, band_width)
        assert ((band_keys[::2] == band_keys[1::2]).any(axis=1) == expected).all()


def test_bounded_tiles_cover_each_query_candidate_pair_exactly_once(spark):
    def generate_pairs(tile):
        query_ids, candidate_ids = (
            tile.filter(tile[role])["member"].to_pylist() for role in ("ask", "answer")
        )
        pairs = [
            (query_id, candidate_id, len(tile))
            for query_id in query_ids
            for candidate_id in candidate_ids
        ]
        return pa.record_batch(
            list(np.array(pairs, np.int64).reshape(-1, 3).T), ["one", "other", "size"]
        )

    rows = [(None, i, i % 3 == 0) for i in range(200)]
    rows += [(1, 200, True), (1, 201, False), (2, 202, False)]
    tiles = deal_tiles(
        table(spark, rows, "group long, member long, asker boolean"),
        F.lit(1),
        block_weight=20,
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_tiles(
            tiles, generate_pairs, "one long, other long, size long"
        ).collect()
    expected = [
        (query_id, candidate_id)
        for query_group, query_id, is_query in rows
        for candidate_group, candidate_id, _ in rows
        if is_query and query_group == candidate_group
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert max(row.size for row in actual) < 70


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(2, 80, 1 << 13), (5, 60, 1 << 18)]
)
def test_groups_match_brute_force(spark, width, percent, block_shingles):
    """Cover transitive chains, a cluster near the similarity threshold, pairs exactly at it, and edge-case rows."""
    chain_texts = [generate_text(1, 100)]
    for step in range(25):
        chain_texts.append(replace_words(chain_texts[-1], 3, step))
    cluster_texts = [
        replace_words(generate_text(2, 120), 1 + seed % 9, seed) for seed in range(150)
    ]
    shared_passage_texts = [
        f"{generate_text(seed, 40)} {generate_text(3, 80)}" for seed in range(100, 160)
    ]
    long_texts = [
        generate_text(4, 60_000),
        replace_words(generate_text(4, 60_000), 500, 0),
    ]
    short_texts = [
        "a b c d e",
        "A B\tC d  e f",
        "a b c d e f g h",
        "one",
        "ONE",
        "É",
        "é",
        "x " * 500,
        "x x",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            chain_texts
            + cluster_texts
            + shared_passage_texts
            + long_texts
            + short_texts
            + [cluster_texts[8]] * 5
        ),
    ]
    random.Random(0).shuffle(rows)

    grouped_df = group_similar_documents(
        table(spark, rows), width, percent, block_shingles=block_shingles
    )
    actual = grouped_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sort_rows(actual) == sort_rows(
        reference_near_duplicates(rows, width, percent)
    )


def test_near_duplicates_produce_few_edges_per_document(spark, monkeypatch):
    """A third of the pairs are below the similarity threshold, so most documents do not match all the others."""
    edge_counts = []
    original_connected_components = minhash.connected_components
    monkeypatch.setattr(
        minhash,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_connected_components(edges_df),
    )
    rows = [
        (seed, replace_words(generate_text(5, 300), 4 + seed % 8, seed))
        for seed in range(2000)
    ]
    assert (
        group_similar_documents(table(spark, rows), shingle_words=2)
        .filter("kept")
        .count()
        == 1
    )
    assert edge_counts[0] == edge_counts[1] < 2 * len(rows)


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.SIMILAR_DOCUMENT_GROUPS_SQL).to_arrow_table()
    assert_same_rows(queries.similar_document_groups(spark, corpus), expected)
