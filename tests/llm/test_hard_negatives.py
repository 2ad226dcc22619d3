"""Test score bounds and mined triplets against brute-force pairwise scoring."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deckmeta.llm.angle_bounds import (
    InnerProductScorer,
    compute_angles,
    fit_directions,
    compute_score_bounds,
)
from deckmeta.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpora import sort_rows, table
from tests.support import get_final_plan

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_hard_negatives(rows, is_anchor):
    vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
    }
    for anchor in filter(is_anchor, vectors):
        label, anchor_vector = vectors[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (_, vector) in vectors.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked if vectors[vec_id][0] == label][
            :5
        ]:
            positive_score, negatives = scores[positive], [
                vec_id for vec_id in ranked if vectors[vec_id][0] != label
            ]
            hard_negatives = [
                vec_id
                for vec_id in negatives
                if 80 * positive_score <= 100 * scores[vec_id] <= 100 * positive_score
            ]
            for rank, negative in enumerate(hard_negatives[:5], 1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def generate_clustered_vectors(count, dimensions, spread, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, dimensions))
    return centroids[rng.integers(8, size=count)] + spread * rng.normal(
        size=(count, dimensions)
    )


def pairwise_score_bounds(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    angles = compute_angles(
        fit_directions(vectors[:200], 16), pa.array(vectors.tolist()), norms
    )
    return np.array(
        [
            compute_score_bounds(anchor_angles, norm, angles.T, norms)
            for anchor_angles, norm in zip(angles, norms)
        ]
    ).swapaxes(0, 1)


@pytest.mark.parametrize(
    "dimensions, size", [(1, 5), (2, 3), (2, 10**8), (3, 1000), (64, 256)]
)
def test_bounds_hold_for_parallel_opposite_and_zero_vectors(dimensions, size):
    base_vectors = np.floor(
        size * generate_clustered_vectors(150, dimensions, 0.001)
    ).astype(np.int64)
    vectors = np.vstack(
        [base_vectors, -base_vectors, 2 * base_vectors, 0 * base_vectors[:1]]
    )
    lower_bounds, upper_bounds = pairwise_score_bounds(vectors)
    assert (
        (lower_bounds <= vectors @ vectors.T) & (vectors @ vectors.T <= upper_bounds)
    ).all()


def test_bounds_prune_other_clusters():
    vectors = np.floor(256 * generate_clustered_vectors(800, 32, 0.1)).astype(np.int64)
    _, upper_bounds = pairwise_score_bounds(vectors)
    assert (upper_bounds >= 0.8 * (vectors**2).sum(axis=1)[:, None]).mean() < 0.2


@pytest.mark.parametrize(
    "dimensions, spread, block_components",
    [(2, 0.3, 1 << 22), (16, 0.2, 3000), (64, 9, 1 << 22)],
)
def test_triplets_match_brute_force(spark, dimensions, spread, block_components):
    """A third of the rows share one vector and over a third share one label, which produces many ties."""
    vectors = generate_clustered_vectors(1200, dimensions, spread).round(1)
    vectors[::3] = vectors[0]
    rows = [
        (i - 100, vector, max(i % 7, 2)) for i, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    actual = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 25 == 0, block_components=block_components
    ).collect()
    assert actual and sort_rows(actual) == sort_rows(
        reference_hard_negatives(rows, lambda vec_id: vec_id % 25 == 0)
    )


@pytest.mark.parametrize("size", [1, 2**13, 2**15, 2**28])
def test_scores_are_exact_for_any_vector_length_and_magnitude(size):
    rng = np.random.default_rng(0)
    vectors = [
        (size * rng.choice([-1, 1], length)).tolist()
        for length in [0, 1, 2, 3, 3, 3, 3, 6, 7, 12, 15]
    ]
    scorer = InnerProductScorer(pa.array(vectors, pa.list_(pa.int64())))
    for i, anchor_vector in enumerate(vectors):
        expected = [
            sum(a * b for a, b in zip(anchor_vector, vector)) for vector in vectors
        ]
        assert scorer.scores(i, np.arange(len(vectors))).tolist() == expected


@pytest.mark.parametrize(
    "size", [11, 12, 127, 128, 181, 182, 2**15 - 1, 2**15, 46340, 46341, 2**31 - 1]
)
def test_scores_do_not_overflow_at_integer_type_boundaries(size):
    scorer = InnerProductScorer(pa.array([[size], [-size], [1]]))
    assert scorer.scores(1, np.arange(3)).tolist() == [-size * size, size * size, -size]
    assert scorer.scores(0, np.arange(0)).tolist() == []


def test_vectors_are_not_padded_to_max_length():
    vectors = pa.array([[1] * 8] * 2000 + [[1] * 100_000])
    tracemalloc.start()
    scores = InnerProductScorer(vectors).scores(2000, np.arange(2001))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.tolist() == [8] * 2000 + [100_000] and peak_bytes < 4 * vectors.nbytes


def test_handles_edge_case_rows(spark):
    boundary_rows = [
        (1, [1, 0], 0),
        (2, [1.25, 0], 0),
        (3, [1, 9], 1),
        (4, [255 / 256, 0], 1),
        (5, [1.25, -2], 1),
    ]
    edge_case_rows = [
        (6, [], 0),
        (7, [0, 0], 1),
        (8, [-1], 0),
        (9, [1.1, 0] + [1] * 5000, 2),
        (10, [5e6, 0], 2),
    ]
    valid_rows = [
        (vec_id, list(map(float, vector)), label)
        for vec_id, vector, label in boundary_rows + edge_case_rows
    ]
    invalid_vectors = [
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 0.0],
        [1e300, 0.0],
        [7e6, 7e6],
        None,
    ]
    excluded_rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    excluded_rows += [
        (None, [1.1, 0.0], 1),
        (30, [1.1, 0.0], None),
        valid_rows[1],
        (2, [1.1, 0.0], 1),
    ]
    conflicting_columns = [
        F.lit(0).alias(name) for name in ("label", "vector", "norm", "member", "rank")
    ]
    embeddings_df = table(spark, valid_rows + excluded_rows, EMBEDDINGS_SCHEMA).select(
        "*", *conflicting_columns
    )
    actual = mine_hard_negatives(embeddings_df, F.lit(True)).collect()
    assert sort_rows(actual) == sort_rows(
        reference_hard_negatives(valid_rows, lambda vec_id: True)
    )
    assert [row.negative_id for row in sorted(actual) if row[:2] == (1, 2)] == [5, 9, 3]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 0)]], ids=["no rows", "one label"]
)
def test_input_without_negatives_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(
            table(spark, rows, EMBEDDINGS_SCHEMA), F.lit(True)
        ).collect()
        == []
    )


def test_plan_uses_only_equi_joins(spark):
    embeddings_df = table(
        spark, [(vec_id, [1.0], vec_id % 2) for vec_id in range(4)], EMBEDDINGS_SCHEMA
    )
    plan = "".join(get_final_plan(mine_hard_negatives(embeddings_df, F.lit(True))))
    assert "HashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
