"""Decklist clustering and similarity search without all-pairs comparison.

Both algorithms group similar lists by sorting or hashing. Their cost is linear in the number of distinct
lists, even when the data is heavily skewed towards one popular build.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.operators.decks import deduplicate_decklists, join_results_to_entries
from deckmeta.operators.graph import connected_components
from deckmeta.operators.relational import (
    first_per_key,
    estimate_task_count,
    with_group_totals,
)
from deckmeta.schemas import ENTRY_KEYS
from deckmeta.sources.scratch import materialize


def cluster_deck_variants(builds: DataFrame) -> DataFrame:
    """Assign each entry to a family of builds connected by single-copy swaps, identified by its first entry."""
    builds = materialize(builds)
    distinct_builds = _with_ids(deduplicate_decklists(builds))
    # Builds with the same leave-one-out hash differ only in the removed card, so catalog size bounds this window.
    min_bucket_id = F.min("id").over(Window.partitionBy("reduced.high", "reduced.low"))
    edges = (
        _hash_leave_one_out(distinct_builds)
        .select(min_bucket_id.alias("a"), F.col("id").alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
    components = connected_components(edges)
    members = materialize(
        distinct_builds.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).select(
            "fingerprint",
            "lists",
            "first",
            F.coalesce("component", "id").alias("component"),
        )
    )
    families = with_group_totals(
        members,
        ["component"],
        F.min("first")["tournament_id"].alias("family_tournament_id"),
        F.min("first")["player_id"].alias("family_player_id"),
        F.sum("lists").alias("family_lists"),
        F.count("*").alias("family_builds"),
    )
    return join_results_to_entries(builds, families.drop("lists", "first", "component"))


def find_nearest_decklists(
    decklists: DataFrame,
    min_similarity: float = 0.7,
    orderings: int = 64,
    num_neighbours: int = 4,
) -> DataFrame:
    """Find each distinct card set's nearest neighbour by Jaccard similarity, identifying sets by their first entry.

    Sets are sorted lexicographically under a random permutation of the cards. Sets with the same first card form
    a MinHash bucket, and subsequent cards subdivide large buckets, so the ``num_neighbours`` sets on either side
    are those with the longest common prefix (Charikar 2002). This is repeated for ``orderings`` permutations.
    The search is approximate, but every similarity is computed exactly.
    """
    card_sets = _with_ids(
        deduplicate_decklists(decklists.withColumn("cards", F.col("cards.card")))
    )
    sort_key = F.sort_array(F.transform("cards", lambda card: F.hash("ordering", card)))
    exploded_sets = card_sets.select(
        "id",
        "cards",
        F.explode(F.sequence(F.lit(1), F.lit(orderings))).alias("ordering"),
    )
    # Range partitioning avoids the skew of MinHash buckets. The hashed sort key compresses poorly,
    # so recompute it after the shuffle.
    num_partitions = estimate_task_count(
        card_sets.sparkSession, card_sets.count() * orderings
    )
    partitioned_sets = exploded_sets.repartitionByRange(
        num_partitions, "ordering", sort_key, "id"
    )
    sorted_sets = partitioned_sets.withColumn(
        "spelling", sort_key
    ).sortWithinPartitions("ordering", "spelling", "id")
    candidates = _find_nearest_neighbours(
        sorted_sets.select("id", "cards"), num_neighbours, min_similarity
    )
    nearest = first_per_key(candidates, ["id"], F.desc("similarity"), "partner")
    set_keys = card_sets.select("id", "first.*")
    partner_keys = set_keys.toDF(
        "partner", *(f"near_{column}" for column in ENTRY_KEYS)
    )
    return (
        set_keys.join(nearest, "id")
        .join(partner_keys, "partner")
        .select(*ENTRY_KEYS, *partner_keys.columns[1:], "similarity")
    )


def _find_nearest_neighbours(
    sorted_sets: DataFrame, num_neighbours: int, min_similarity: float
) -> DataFrame:
    """Find each row's most similar ``partner`` among nearby rows in its partition, breaking ties by smallest id.

    A row near a batch boundary can be emitted more than once, with a candidate from each batch.
    """

    def find_best_matches(card_sets: pa.RecordBatch) -> pa.RecordBatch:
        ids = card_sets["id"].to_numpy()
        sizes = card_sets["cards"].value_lengths().to_numpy()
        cards = card_sets["cards"].flatten().dictionary_encode(null_encoding="encode")
        row_stride = max(len(cards.dictionary), 1)
        row_card_keys = np.sort(
            np.repeat(np.arange(len(ids)), sizes) * row_stride
            + cards.indices.to_numpy()
        )
        row_card_keys = row_card_keys[np.diff(row_card_keys, prepend=-1) > 0]
        best_scores = np.full(len(ids), -np.inf)
        partners = np.zeros_like(ids)
        for offset in range(1, min(num_neighbours + 1, len(ids))):
            shared_keys = row_card_keys[
                np.isin(
                    row_card_keys + offset * row_stride,
                    row_card_keys,
                    assume_unique=True,
                )
            ]
            intersection_sizes = np.bincount(
                shared_keys // row_stride, minlength=len(ids)
            )[:-offset]
            left = slice(None, -offset)
            right = slice(offset, None)
            similarity = intersection_sizes / np.maximum(
                sizes[left] + sizes[right] - intersection_sizes, 1
            )
            # Exclude self-matches, which can occur at the boundary between two orderings.
            similarity[ids[left] == ids[right]] = -np.inf
            for source, target in ((left, right), (right, left)):
                is_better = (similarity > best_scores[source]) | (
                    (similarity == best_scores[source])
                    & (ids[target] < partners[source])
                )
                best_scores[source][is_better], partners[source][is_better] = (
                    similarity[is_better],
                    ids[target][is_better],
                )
        return pa.record_batch(
            {"id": ids, "partner": partners, "similarity": best_scores}
        ).filter(best_scores >= min_similarity)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_tail = []
        for batch in batches:
            card_sets = pa.concat_batches([*previous_tail, batch])
            yield find_best_matches(card_sets)
            previous_tail = [card_sets.slice(max(len(card_sets) - num_neighbours, 0))]

    return sorted_sets.mapInArrow(
        process_partition, "id BIGINT, partner BIGINT, similarity DOUBLE"
    )


def _with_ids(distinct_lists: DataFrame) -> DataFrame:
    """Repartition ahead of a downstream explode and add an ``id``, materializing the result to keep ids stable."""
    repartitioned = distinct_lists.repartition(
        distinct_lists.sparkSession.sparkContext.defaultParallelism, "fingerprint.low"
    )
    return materialize(
        repartitioned.sortWithinPartitions("fingerprint").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )


def _xor_hashes(hashes: Column) -> Column:
    return F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, value: acc.bitwiseXOR(value)
    )


def _hash_leave_one_out(builds: DataFrame) -> DataFrame:
    """For each card in each build, compute ``reduced``, a 128-bit hash of the build minus one copy of that card."""

    def hash_card(seed: int, card: Column, copies: Column) -> Column:
        return F.when(copies > 0, F.xxhash64(F.lit(seed), card, copies)).otherwise(0)

    def hash_build(seed: int) -> Column:
        return _xor_hashes(
            F.transform(
                "cards", lambda item: hash_card(seed, item["card"], item["copies"])
            )
        ).alias(f"whole_{seed}")

    def hash_reduced_build(seed: int) -> Column:
        card, copies = F.col("card"), F.col("copies")
        return (
            F.col(f"whole_{seed}")
            .bitwiseXOR(hash_card(seed, card, copies))
            .bitwiseXOR(hash_card(seed, card, copies - 1))
        )

    cards = builds.select("id", "cards", hash_build(1), hash_build(2)).select(
        "*", F.inline("cards")
    )
    return cards.select(
        "id",
        F.struct(
            hash_reduced_build(1).alias("high"), hash_reduced_build(2).alias("low")
        ).alias("reduced"),
    )
