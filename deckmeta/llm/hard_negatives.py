"""Hard negative mining: triplets of an anchor, a same-label positive and a different-label negative scoring just below.

Both searches are top-k queries within a *window* of scores. Anchors are compared with rows in tiles, where precomputed
angles bound each score. Only rows whose bounds overlap a window are scored, and its lower bound rises as it fills.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.llm.angle_bounds import (
    InnerProductScorer,
    compute_angles,
    fit_directions,
    to_padded_matrix,
    compute_score_bounds,
    choose_matrix_width,
)
from deckmeta.llm.batches import apply_per_chunk
from deckmeta.llm.frames import select_and_cast, settle, with_non_inlined_columns
from deckmeta.llm.tiles import columns_to_numpy, deal_tiles, map_tiles
from deckmeta.operators.relational import first_per_key

# Upper bound on any score, because no valid vector has a larger squared norm.
_MAX_SCORE = 2**62
_BATCH_COMPONENTS = 1 << 20
_MIN_BLOCK_SIZE = 1 << 16
_INITIAL_SLICE_SIZE = 256
_RESULT_COLUMNS = ("anchor_id", "window_id", "ceiling", "vec_id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return rows of ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``, and ``is_anchor`` is a predicate on id and label. A
    score is the inner product of two vectors from ``index_vectors``, which also defines which rows are valid. Rows are
    ranked by descending score, then ascending id. An anchor's positives are the top ``n_positives`` other rows with the
    same label. Each positive is paired with the top ``n_negatives`` rows of other labels that score between
    ``min_percent`` and 100 percent of its score, so a positive that scores below zero has no negatives.

    The search is exact. ``block_components`` controls the tile size and does not affect the result. The result is empty
    if there are no anchors or fewer than two labels.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent < 100:
        raise ValueError(
            "Ask for at least one positive and one negative, from a percentage between 0 and 99."
        )
    indexed = index_vectors(embeddings, scale)
    vectors = indexed.withColumn(
        "asker", F.coalesce(is_anchor, F.lit(False))
    ).withColumnRenamed("vec_id", "member")
    weight = F.size("vector") + F.size("angles")
    weight_per_core = (
        vectors.agg(F.sum(weight)).first()[0] or 0
    ) // embeddings.sparkSession.sparkContext.defaultParallelism
    assign_tiles = partial(
        deal_tiles,
        weight=weight,
        block_weight=min(block_components, max(weight_per_core, _MIN_BLOCK_SIZE)),
    )

    unbounded_windows = F.when(
        F.col("asker"),
        F.array(_score_window(F.lit(0), F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE))),
    )
    tiles_by_label = assign_tiles(
        vectors.withColumns({"group": F.col("label"), "windows": unbounded_windows})
    )
    positives = _top_k_per_window(tiles_by_label, n_positives, same_label=True).filter(
        F.col("score") >= 0
    )

    min_score = F.ceil(F.col("score").cast("decimal(20, 0)") * min_percent / 100)
    negative_windows = F.collect_list(
        _score_window(F.col("vec_id"), min_score, F.col("score"))
    ).alias("windows")
    anchor_windows = settle(
        positives.groupBy(F.col("anchor_id").alias("member")).agg(negative_windows)
    )
    # A plain literal would be constant-folded out of the join on the group, resulting in a nested loop join.
    single_group = with_non_inlined_columns(
        vectors.join(anchor_windows, "member", "left"), group=F.lit(0)
    )
    single_group = single_group.withColumn("asker", F.isnotnull("windows"))
    return _top_k_per_window(
        assign_tiles(single_group), n_negatives, same_label=False
    ).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("ceiling").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def index_vectors(
    embeddings: DataFrame,
    scale: int = 256,
    n_directions: int = 16,
    sample_rows: int = 2048,
) -> DataFrame:
    """Materialize ``vec_id``, ``label``, the quantized ``vector``, its ``norm`` and ``angles`` to reference directions.

    A component ``x`` is quantized to ``floor(scale * x)``. The directions are fitted on at most ``sample_rows`` rows;
    they only affect how many candidates a search can prune.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if its norm reaches
    2**31, beyond which scores would overflow. Short or empty vectors are treated as zero-padded, and a very long vector
    is scored in full without padding the others to its length. Rows are deduplicated by id, keeping the first when
    ordered by label and vector. Other columns are ignored.
    """
    rows = select_and_cast(
        embeddings, vec_id="long", embedding="array<double>", label="long"
    ).dropna()
    in_range = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x * scale) < 2**31)
    )
    quantized = with_non_inlined_columns(
        rows.filter(in_range),
        vector=F.transform("embedding", lambda x: F.floor(x * scale)),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    with_norms = with_non_inlined_columns(
        quantized.drop("embedding"), norm=F.sqrt(squared_norm)
    ).filter(F.col("norm") < 2**31)
    deduplicated = settle(first_per_key(with_norms, ["vec_id"], "label", "vector"))

    sample = (
        deduplicated.orderBy(F.xxhash64("vec_id"))
        .limit(sample_rows)
        .select("vector")
        .toArrow()
    )
    vectors = sample["vector"].combine_chunks()
    directions = fit_directions(
        to_padded_matrix(vectors, choose_matrix_width(vectors)), n_directions
    )
    angles = apply_per_chunk(
        partial(_compute_chunk_angles, directions),
        "array<float>",
        "vector",
        "norm",
        limit=_BATCH_COMPONENTS,
    )
    return settle(deduplicated.withColumn("angles", angles))


def _compute_chunk_angles(directions: np.ndarray, chunk: pa.RecordBatch) -> pa.Array:
    angles = compute_angles(directions, chunk["vector"], chunk["norm"].to_numpy())
    return pa.ListArray.from_arrays(
        np.arange(0, angles.size + 1, len(directions)), angles.ravel()
    )


def _score_window(window_id: Column, min_score: Column, max_score: Column) -> Column:
    return F.array(*(value.cast("long") for value in (window_id, min_score, max_score)))


def _top_k_per_window(tiles: DataFrame, count: int, same_label: bool) -> DataFrame:
    """Return the top ``count`` rows per anchor and score window across all tiles, with their ``rank``."""
    tile_results = map_tiles(
        tiles,
        partial(_search_tile, count, same_label),
        ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.withColumn("rank", rank).filter(F.col("rank") <= count)


def _search_tile(count: int, same_label: bool, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the top ``count`` rows per anchor and score window within one tile.

    Rows are scanned in id order, in slices that double in size. Once a window is full, a row can therefore only enter
    it by scoring strictly higher than its lowest-ranked row.
    """
    ids, labels, norms, is_anchor, is_candidate = columns_to_numpy(
        tile, "member", "label", "norm", "ask", "answer"
    )
    angles = tile["angles"].flatten().to_numpy().reshape(len(tile), -1).T.copy()
    scorer = InnerProductScorer(tile["vector"])
    results = []
    for anchor in np.flatnonzero(is_anchor):
        window_ids, min_scores, max_scores = np.array(tile["windows"][anchor].as_py()).T
        eligible = (
            is_candidate
            & ((labels == labels[anchor]) == same_label)
            & (ids != ids[anchor])
        )
        top_k_by_window = [[] for _ in window_ids]
        start = 0
        while start < len(tile):
            row_slice = slice(start, 2 * start + _INITIAL_SLICE_SIZE)
            lower_bounds, upper_bounds = compute_score_bounds(
                angles[:, anchor], norms[anchor], angles[:, row_slice], norms[row_slice]
            )
            overlaps = (
                (upper_bounds >= min_scores[:, None])
                & (lower_bounds <= max_scores[:, None])
            ).any(axis=0)
            candidates = start + np.flatnonzero(overlaps & eligible[row_slice])
            scores = scorer.scores(anchor, candidates)
            for window_idx, top_k in enumerate(top_k_by_window):
                in_window = np.flatnonzero(
                    (scores >= min_scores[window_idx])
                    & (scores <= max_scores[window_idx])
                )
                in_window = in_window[
                    np.argsort(-scores[in_window], kind="stable")[:count]
                ]
                top_k[:] = sorted(
                    [*top_k, *zip(-scores[in_window], ids[candidates[in_window]])]
                )[:count]
                if len(top_k) == count:
                    min_scores[window_idx] = 1 - top_k[-1][0]
            start = row_slice.stop
        for window_id, max_score, top_k in zip(window_ids, max_scores, top_k_by_window):
            results += [
                (ids[anchor], window_id, max_score, vec_id, -negated_score)
                for negated_score, vec_id in top_k
            ]
    return pa.record_batch(
        list(np.array(results, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T),
        list(_RESULT_COLUMNS),
    )
