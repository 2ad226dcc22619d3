"""Edit-distance self-join of lines, based on the segment partitioning scheme of Pass-Join (Li et al. 2011).

If a line is split into k + 1 segments, any line within k edits of it contains at least one segment unchanged. Each line
is therefore *indexed* by its segments, and *probes* the index with the substrings that could be a segment of a line of
equal or slightly shorter length. A join key encodes the line length, the segment index and the segment text.

Lines generated from one template share the segments of its fixed text, which creates hot keys. These are refined before
pairing: their lines are re-segmented so that the positions where they differ are spread evenly across segments.
"""

from functools import partial
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.llm.batches import apply_per_chunk, apply_per_row
from deckmeta.llm.edit_distance import banded_distances, to_code_points
from deckmeta.llm.frames import settle, with_struct_fields
from deckmeta.llm.rolling_hash import RollingHash
from deckmeta.llm.shared_keys import shared_keys
from deckmeta.operators.relational import first_per_key, lookup_join, union_all

# Arbitrary weights for 16 character classes, small enough that their sum over any line fits in a long.
_CLASS_WEIGHTS = np.random.default_rng(0).integers(1, 2**31, 16)
_BATCH_CHARACTERS = 1 << 20
# A key with more than _CROWD lines is hot. Its new split points are chosen from a sample of about _SAMPLE lines.
_CROWD, _SAMPLE = 24, 128


class EditBudget(NamedTuple):
    """Edit-distance threshold: one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``."""

    max_edits: int = 2
    chars_per_edit: int = 10

    def at(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length // self.chars_per_edit, self.max_edits)


def find_near_duplicate_lines(
    lines: DataFrame,
    budget: EditBudget,
    max_key_lines: int = 4096,
    growth_factor: int = 16,
) -> DataFrame:
    """Return the first ``place`` of each ``line`` that is within the edit budget of a different, earlier line.

    One match is sufficient, so pairs are not enumerated. Each key's lines are sampled in passes that grow by
    ``growth_factor``, and are compared only with lines that are still unmatched. Lines with many near-duplicates are
    therefore resolved in a few comparisons each. The last pass covers all remaining lines, so neither ``growth_factor``
    nor ``max_key_lines`` affects the result.
    """
    if growth_factor < 2:
        raise ValueError(
            "Each pass must draw at least twice as many lines as the one before."
        )
    suspects, entries = _build_segment_index(lines.select("line", "place"), budget)
    entries = _refine_hot_keys(entries, suspects, budget)
    largest_key_size = entries.agg(F.max("key_lines")).first()[0] or 0
    unmatched, matches_by_pass, rank_start = entries, [], 0
    while True:
        rank_end = max(rank_start, 1) * growth_factor
        sampled_entries = entries.filter(
            _sampling_rank().between(rank_start, rank_end - 1)
        )
        if rank_end <= max_key_lines:
            join_sides = _salt_join_sides(
                unmatched,
                sampled_entries,
                rank_end,
                max(max_key_lines // 32, growth_factor),
            )
        else:
            join_sides = [
                _split_by_character_multisets(side, budget.max_edits, max_key_lines)
                for side in (unmatched, sampled_entries)
            ]
        pairs = _verified(_candidates(*join_sides, budget.max_edits), suspects, budget)
        matches_by_pass.append(settle(pairs.select("line_hash", "place").distinct()))
        if rank_end >= largest_key_size:
            return union_all(matches_by_pass).select("place")
        unmatched, rank_start = (
            unmatched.filter(F.col("key_lines") > rank_end).join(
                matches_by_pass[-1], "line_hash", "left_anti"
            ),
            rank_end,
        )


def _sampling_rank() -> Column:
    """Return a deterministic pseudo-random rank in ``[0, key_lines)`` for each entry."""
    return F.pmod(F.xxhash64("key", "line_hash"), F.col("key_lines"))


def _build_segment_index(
    lines: DataFrame, budget: EditBudget
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines that share a key with another, with their first ``place``, and their index entries."""
    if not 1 <= budget.max_edits <= 4 or budget.chars_per_edit < 1:
        raise ValueError(
            "Between 1 and 4 edits are supported, and at most one per character."
        )
    hashed_lines = lines.dropna(subset="line").withColumn(
        "line_hash", F.xxhash64("line")
    )
    compute_keys = partial(_keys, RollingHash(), budget)
    schema = "key long, line_hash long, indexed boolean"
    shared_entries = _with_key_line_counts(
        shared_keys(
            hashed_lines.select("line", "line_hash"), compute_keys, schema, "line_hash"
        )
    )

    # Most lines share no key with another, so their text can be dropped. The number of remaining lines grows with the
    # corpus, so their hashes are never broadcast. A shuffle hash join still avoids sorting the text.
    candidate_hashes = shared_entries.select("line_hash").hint("shuffle_hash")
    grouped_lines = lookup_join(
        hashed_lines, candidate_hashes, ["line_hash"], "left_semi"
    ).groupBy("line", "line_hash")
    sketch = apply_per_chunk(
        partial(_sketch_lines, RollingHash()), "parity long, bag long", "line"
    )
    suspects = settle(
        with_struct_fields(grouped_lines.agg(F.min("place").alias("place")), sketch)
    )
    return suspects, settle(shared_entries.join(suspects.drop("line"), "line_hash"))


def _with_key_line_counts(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and add the ``key_lines`` count, keeping keys with multiple entries and at least one indexed."""
    entries = settle(entries.distinct())
    key_stats = entries.groupBy("key").agg(
        F.count("*").alias("key_lines"), F.bool_or("indexed").alias("hit")
    )
    return settle(
        lookup_join(
            entries,
            key_stats.filter(F.col("hit") & (F.col("key_lines") > 1)).drop("hit"),
            ["key"],
        )
    )


def _enumerate_probes(max_edits: int) -> list[tuple[int, int, int, int]]:
    """Return the edit count, length difference, segment index and shift for every probe of a line.

    At least one unchanged segment has no more edits than segments on either side of it. This bounds its shift relative
    to both ends of the line, regardless of the split points, and gives 12 keys per line for two edits.
    """
    return [
        (edits, length_diff, segment, shift)
        for edits in range(1, max_edits + 1)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= edits - segment
    ]


def _keys(
    rolling: RollingHash, budget: EditBudget, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the join keys of a chunk's distinct lines, using equal-length segments."""
    _, unique_indices = np.unique(
        chunk["line"].dictionary_encode().indices, return_index=True
    )
    chunk = chunk.take(unique_indices)
    probes = np.transpose(_enumerate_probes(budget.max_edits))
    lengths = pc.utf8_length(chunk["line"]).to_numpy().astype(np.int64)
    line_idx, probe_idx = np.nonzero(
        budget.at(lengths[:, None] - probes[1]) == probes[0]
    )
    edits, length_diff, segment, shift = probes[:, probe_idx]
    indexed_length = lengths[line_idx] - length_diff
    start, end = (
        indexed_length * boundary // (edits + 1) + shift
        for boundary in (segment, segment + 1)
    )
    in_bounds = (start >= 0) & (end <= lengths[line_idx])

    line_offsets = (np.cumsum(lengths) - lengths)[line_idx]
    code_points = to_code_points("".join(chunk["line"].to_pylist()))
    hashes = rolling.stretches(
        code_points, (line_offsets + start)[in_bounds], (line_offsets + end)[in_bounds]
    )
    segment_ids = (indexed_length * (budget.max_edits + 1) + segment)[in_bounds].astype(
        np.uint64
    )
    return pa.record_batch(
        {
            "key": (hashes + segment_ids).view(np.int64),
            "line_hash": chunk["line_hash"].take(line_idx[in_bounds]),
            "indexed": ((length_diff == 0) & (shift == 0))[in_bounds],
        }
    )


def _refine_hot_keys(
    entries: DataFrame, suspects: DataFrame, budget: EditBudget
) -> DataFrame:
    """Split hot keys into more selective ones for as long as that reduces skew. Near-duplicates still share a key."""
    finished = []
    is_hot_key = F.col("key_lines") > _CROWD
    while not entries.filter(is_hot_key).isEmpty():
        hot_entries = entries.filter(is_hot_key).join(
            suspects.select("line_hash", "line"), "line_hash"
        )
        sampled_line = F.when(
            F.col("indexed") & (_sampling_rank() < _SAMPLE),
            F.struct("line_hash", "line"),
        )
        hot_keys = hot_entries.groupBy("key").agg(
            F.bit_xor(F.xxhash64("line_hash", "indexed")).alias("members"),
            F.sort_array(F.collect_list(sampled_line))["line"].alias("sample"),
        )
        # Keys with identical members would produce the same pairs, so keep only one of them.
        split_points = apply_per_row(
            partial(_choose_split_points, budget), "cuts array<int>", "sample"
        )
        split_plans = settle(
            with_struct_fields(
                first_per_key(hot_keys, ["members"], "key"), split_points
            ).select("key", "cuts")
        )
        finished += [
            entries.filter(~is_hot_key),
            lookup_join(
                entries, split_plans.filter(F.isnull("cuts")), ["key"], "left_semi"
            ),
        ]
        if split_plans.dropna().isEmpty():
            return settle(union_all(finished))
        refined_entries = _resegment_entries(
            lookup_join(hot_entries, split_plans.dropna(), ["key"]), budget.max_edits
        )
        entries = _with_key_line_counts(
            refined_entries.select(entries.drop("key_lines").columns)
        )
    return settle(union_all([*finished, entries])) if finished else entries


def _choose_split_points(
    budget: EditBudget, sample: list[str]
) -> tuple[list[int] | None]:
    """Choose split points that spread equal-length lines' differences evenly, or None if half the pairs still collide."""
    sample = [line for line in sample if len(line) == len(sample[0])]
    if len(sample) < 2:
        return (None,)
    code_points = to_code_points("".join(sample)).reshape(len(sample), -1)
    mismatches = code_points[1:] != code_points[:-1]
    length = len(sample[0])
    information = -np.log(1 - mismatches.sum(axis=0) / len(sample))
    thresholds = np.linspace(0, information.sum(), budget.at(length) + 2)[1:-1]
    split_points = [
        0,
        *np.searchsorted(np.cumsum(information) - information / 2, thresholds).tolist(),
        length,
    ]
    collision_rate = sum(
        1 - mismatches[:, start:end].any(axis=1).mean()
        for start, end in pairwise(split_points)
    )
    return (split_points if collision_rate < 0.5 else None,)


def _resegment_entries(entries: DataFrame, max_edits: int) -> DataFrame:
    """Re-key the entries by segmenting each ``line`` at its key's split points (``cuts``)."""
    field_names = ("edits", "surplus", "segment", "shift")
    probes = [
        F.struct(*(F.lit(value).alias(name) for name, value in zip(field_names, probe)))
        for probe in _enumerate_probes(max_edits)
    ]
    edits, length_diff, segment, shift = map(F.col, field_names)
    start, end = (
        F.get("cuts", boundary) + shift for boundary in (segment, segment + 1)
    )
    is_applicable = (edits == F.size("cuts") - 2) & (
        length_diff == F.length("line") - F.element_at("cuts", -1)
    )
    probe_entries = entries.select("*", F.inline(F.array(*probes))).filter(
        is_applicable & (start >= 0) & (end <= F.length("line"))
    )
    key = F.xxhash64("key", segment, F.substring("line", start + 1, end - start))
    return probe_entries.withColumns(
        {"key": key, "indexed": F.col("indexed") & (shift == 0)}
    )


def _sketch_lines(rolling: RollingHash, chunk: pa.RecordBatch) -> pa.Array:
    """Compute two sketches of each line on which a single edit has a bounded effect.

    Every character bigram flips one bit of ``parity``, so an edit flips at most four. ``bag`` is the sum of the
    characters' class weights.
    """
    ends = np.cumsum(pc.utf8_length(chunk["line"]).to_numpy().astype(np.int64))
    starts = np.append(0, ends[:-1])
    code_points = to_code_points("".join(chunk["line"].to_pylist()) + "\n")
    prefix_xors = np.bitwise_xor.accumulate(
        np.append(np.uint64(0), np.uint64(1) << (rolling.windows(code_points, 2) >> 58))
    )
    prefix_sums = np.cumsum(
        np.append(0, _CLASS_WEIGHTS[code_points % len(_CLASS_WEIGHTS)])
    )
    parity = prefix_xors[np.maximum(ends - 1, starts)] ^ prefix_xors[starts]
    return pa.StructArray.from_arrays(
        [parity.view(np.int64), prefix_sums[ends] - prefix_sums[starts]],
        ["parity", "bag"],
    )


def _salt_join_sides(
    later: DataFrame, sampled_entries: DataFrame, rank_end: int, block_size: int
) -> list[DataFrame]:
    """Split both sides of each key into blocks of ``block_size`` lines, with one salt (``part``) per pair of blocks.

    The join output is far larger than its inputs, so the partition count is fixed to stop Spark from coalescing it.
    """
    num_partitions = int(later.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid_rows, grid_cols = (
        F.ceil(n_lines / block_size)
        for n_lines in (F.col("key_lines"), F.least("key_lines", F.lit(rank_end)))
    )
    row_start = F.pmod("line_hash", grid_rows) * grid_cols
    col_idx = F.pmod("line_hash", grid_cols)
    salted_later = later.withColumn(
        "part", F.explode(F.sequence(row_start, row_start + grid_cols - 1))
    )
    salted_sample = sampled_entries.withColumn(
        "part", F.explode(F.sequence(col_idx, grid_rows * grid_cols - 1, grid_cols))
    )
    return [salted_later.repartition(num_partitions, "key", "part"), salted_sample]


def _split_by_character_multisets(
    entries: DataFrame, max_edits: int, max_key_lines: int
) -> DataFrame:
    """Sub-partition each key by ``part``, such that near-duplicates share at least one value.

    Near-duplicates reduce to the same character multiset after at most ``max_edits`` deletions from each. For keys with
    more than ``max_key_lines`` lines, a line is emitted once per reachable multiset and only joins lines that share one.
    """
    deletion_weights = [
        sum(weights)
        for weights in combinations_with_replacement(
            [0, *_CLASS_WEIGHTS.tolist()], max_edits
        )
    ]
    multiset_hashes = F.transform(
        F.lit(np.array(deletion_weights)), lambda weight: F.col("bag") - weight
    )
    is_hot_key = F.col("key_lines") > max_key_lines
    return entries.withColumn(
        "part",
        F.explode(F.when(is_hot_key, multiset_hashes).otherwise(F.array(F.lit(0)))),
    )


def _candidates(later: DataFrame, earlier: DataFrame, max_edits: int) -> DataFrame:
    """Return candidate (``line_hash``, ``earlier_hash``) pairs that share a key and part, with at least one indexed."""
    left = later.alias("this")
    right = earlier.alias("that")
    either_indexed = F.col("this.indexed") | F.col("that.indexed")
    within_parity_bound = (
        F.bit_count(F.col("this.parity").bitwiseXOR(F.col("that.parity")))
        <= 4 * max_edits
    )
    pairs = left.join(right, ["key", "part"]).filter(
        either_indexed
        & within_parity_bound
        & (F.col("that.place") < F.col("this.place"))
    )
    return pairs.select(
        "this.line_hash", F.col("that.line_hash").alias("earlier_hash")
    ).distinct()


def _verified(
    candidates: DataFrame, suspects: DataFrame, budget: EditBudget
) -> DataFrame:
    """Keep candidates whose ``line`` and ``earlier_line`` are within the edit budget, adding the later ``place``."""
    earlier = suspects.select(
        F.col("line_hash").alias("earlier_hash"), F.col("line").alias("earlier_line")
    )
    pairs = candidates.join(earlier, "earlier_hash").join(suspects, "line_hash")
    within_budget = apply_per_chunk(
        partial(_verify_pairs, budget),
        "close boolean",
        "line",
        "earlier_line",
        limit=_BATCH_CHARACTERS,
    )
    return with_struct_fields(pairs, within_budget).filter("close")


def _verify_pairs(budget: EditBudget, chunk: pa.RecordBatch) -> pa.Array:
    distances = banded_distances(
        *(side.to_pylist() for side in chunk.columns), budget.max_edits
    )
    min_lengths = np.minimum(
        *(pc.utf8_length(side).to_numpy() for side in chunk.columns)
    )
    return pa.StructArray.from_arrays([distances <= budget.at(min_lengths)], ["close"])
