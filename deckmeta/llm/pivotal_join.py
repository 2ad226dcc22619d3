"""Similarity self-join of words at edit distance 1, using the pivotal prefix filter (Deng, Li and Feng 2014).

Bigrams are ranked by frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are two non-overlapping
bigrams from the prefix. A single edit leaves at least one pivot intact, so in any matching pair, the word whose prefix
ends at the lower rank has a pivot in the other's prefix.

For a single edit the position constraints are exact. If the edit follows the first pivot, that pivot and the *head* up
to it keep their offset from the start. Otherwise it precedes the second pivot, and that pivot and the *tail* keep their
offset from the end. A join key therefore encodes a word length and a head or tail bounded by the bigram.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import bind
from deckmeta.llm.batches import apply_per_row
from deckmeta.llm.frames import settle, with_struct_fields
from deckmeta.operators.relational import lookup_join, union_all

MIN_WORD_LENGTH = 4

_NUM_PREFIX_GRAMS = 3
_NUM_PIVOTS = 2
# Bigrams are counted in hash buckets, so the frequency table sent to every task has a fixed size for any alphabet.
_NUM_HASH_BUCKETS = 1 << 16
# Spark's levenshtein takes quadratic time, so words longer than this are verified with a linear-time check.
_LONG_WORD_LENGTH = 64


def find_one_edit_pairs(words: DataFrame, max_key_words: int = 32) -> DataFrame:
    """Return the pairs ``word`` < ``other`` that differ by one inserted, deleted or substituted code point.

    Input ``word`` values must be distinct and have at least ``MIN_WORD_LENGTH`` code points. Skewed keys, which index
    the pivots of more than ``max_key_words`` words, are split before the join without losing any pairs.
    """
    bigrams = words.select("word", _hash_bigrams(F.col("word")).alias("cells"))
    counts = np.zeros(_NUM_HASH_BUCKETS, np.int64)
    for bucket, count in (
        bigrams.select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    ):
        counts[bucket] = count
    signature_struct = apply_per_row(
        partial(_compute_signature, counts),
        "reach long, prefix array<int>, pivots array<int>",
        "cells",
    )
    signatures = settle(with_struct_fields(bigrams, signature_struct).drop("cells"))

    index, probes, pair_dfs = (
        _build_pivot_entries(signatures),
        _build_prefix_entries(signatures),
        [],
    )
    while True:
        key_counts = index.filter(_gap_length() > 1).groupBy("key").count()
        skewed_keys = settle(
            key_counts.filter(F.col("count") > max_key_words).select("key")
        )
        pair_dfs.append(
            settle(
                _verified(lookup_join(index, skewed_keys, ["key"], "left_anti"), probes)
            )
        )
        if skewed_keys.isEmpty():
            return (
                union_all(pair_dfs)
                .distinct()
                .filter((F.length("word") < _LONG_WORD_LENGTH) | _is_one_edit_apart())
            )
        index, probes = (
            _refine_join_keys(
                settle(lookup_join(side, skewed_keys, ["key"], "left_semi"))
            )
            for side in (index, probes)
        )


def choose_pivots(
    positions: list[int], weights: list[int], n_pivots: int = _NUM_PIVOTS
) -> tuple[int, ...]:
    """Select ``n_pivots`` non-overlapping bigrams of minimum total weight from the ascending ``positions``.

    Uses dynamic programming: ``best[i]`` is the minimum-weight selection from the first ``i`` bigrams, and each pass
    adds one pivot.
    """
    best = [(0, ())] * (len(positions) + 1)
    for _ in range(n_pivots):
        prev_best, best = best, [(np.inf, ())]
        for i, (position, weight) in enumerate(zip(positions, weights)):
            total_weight, pivots = prev_best[
                i - (i > 0 and positions[i - 1] == position - 1)
            ]
            best.append(min(best[-1], (total_weight + weight, (*pivots, position))))
    return best[-1][1]


def _hash_bigrams(word: Column) -> Column:
    def hash_to_buckets(chars: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(chars) - 2)
        return F.transform(
            positions,
            lambda i: F.pmod(
                F.hash(F.get(chars, i), F.get(chars, i + 1)), _NUM_HASH_BUCKETS
            ),
        )

    return bind(_split_characters(word), hash_to_buckets)


def _split_characters(word: Column) -> Column:
    return F.regexp_extract_all(word, F.lit("(?s)."), 0)


def _compute_signature(
    counts: np.ndarray, cells: list[int]
) -> tuple[int, list[int], tuple[int, ...]]:
    """Return the highest bigram frequency in a word's prefix, the prefix positions and the pivot positions.

    Frequency ties are broken by position, earliest first. An edit can introduce two new bigrams ahead of another word's
    pivot, so the prefix includes enough ties to cover that shift.
    """
    weights = counts[cells].tolist()
    ranked_positions = sorted(range(len(cells)), key=weights.__getitem__)
    max_frequency = weights[ranked_positions[_NUM_PREFIX_GRAMS - 1]]
    prefix_positions = sorted(ranked_positions[:_NUM_PREFIX_GRAMS])
    rarer_positions = [
        position for position in prefix_positions if weights[position] < max_frequency
    ]
    tied_positions = [
        position for position in ranked_positions if weights[position] == max_frequency
    ][: _NUM_PREFIX_GRAMS + 2]
    return (
        max_frequency,
        rarer_positions + tied_positions,
        choose_pivots(
            prefix_positions, [weights[position] for position in prefix_positions]
        ),
    )


def _build_pivot_entries(signatures: DataFrame) -> DataFrame:
    with_size = signatures.withColumn("size", F.length("word"))
    return _explode_join_keys(
        with_size,
        (F.col("pivots")[0] + 2, F.lit(0)),
        (F.lit(0), F.col("size") - F.col("pivots")[1]),
    )


def _build_prefix_entries(signatures: DataFrame) -> DataFrame:
    """Build probe entries, treating each prefix bigram as either pivot of a word whose length differs by at most 1."""
    length = F.length("word")
    position = F.col("position")
    with_size = signatures.withColumn(
        "size", F.explode(F.sequence(length - 1, length + 1))
    )
    bigrams = with_size.withColumn("position", F.explode("prefix"))
    # The rest of the matching word must be long enough to hold the other pivot.
    return _explode_join_keys(
        bigrams, (position + 2, F.lit(0)), (F.lit(0), length - position)
    ).filter(_gap_length() >= 2)


def _refine_join_keys(entries: DataFrame) -> DataFrame:
    """Split each join key in two by extending it with either half of the gap between head and tail.

    The edit falls in only one half, so the key that includes the other half still matches.
    """
    head = F.col("head")
    tail = F.col("tail")
    half_gap = F.shiftright(_gap_length(), 1)
    return _explode_join_keys(
        entries, (head + half_gap, tail), (head, tail + _gap_length() - half_gap)
    )


def _gap_length() -> Column:
    return F.col("size") - F.col("head") - F.col("tail")


def _explode_join_keys(
    df: DataFrame, *head_tail_lengths: tuple[Column, Column]
) -> DataFrame:
    """Explode each row into one keyed entry per (head length, tail length) pair."""
    length_structs = F.array(
        *(
            F.struct(head.alias("head"), tail.alias("tail"))
            for head, tail in head_tail_lengths
        )
    )
    entries = df.select("word", "reach", "size", F.inline(length_structs))
    return entries.withColumn(
        "key",
        F.xxhash64("size", "head", F.left("word", "head"), F.right("word", "tail")),
    )


def _verified(index: DataFrame, probes: DataFrame) -> DataFrame:
    pivots = index.select(
        "key", F.col("word").alias("other"), F.col("reach").alias("other_reach")
    )
    candidates = lookup_join(probes.select("key", "word", "reach"), pivots, ["key"])
    passes_distance_filter = (F.length("word") > _LONG_WORD_LENGTH) | (
        F.levenshtein("word", "other", 1) == 1
    )
    matches = candidates.filter(
        (F.col("other_reach") <= F.col("reach"))
        & (F.col("word") != F.col("other"))
        & passes_distance_filter
    )
    return matches.select(
        F.least("word", "other").alias("word"),
        F.greatest("word", "other").alias("other"),
    )


def _is_one_edit_apart() -> Column:
    """Check in linear time whether ``word`` and ``other`` are one edit apart. Assumes they are not equal."""
    word, other = F.col("word"), F.col("other")
    first_mismatch = F.array_position(
        F.zip_with(
            _split_characters(word),
            _split_characters(other),
            lambda a, b: a.eqNullSafe(b),
        ),
        False,
    )

    def get_suffix_after_edit(source: Column, target: Column) -> Column:
        return F.substr(
            source,
            (first_mismatch + (F.length(source) >= F.length(target)).cast("int")).cast(
                "int"
            ),
        )

    return get_suffix_after_edit(word, other) == get_suffix_after_edit(other, word)
