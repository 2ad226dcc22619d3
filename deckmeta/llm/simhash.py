"""Group near-duplicate documents by SimHash fingerprint, using bit planes to compare 64 fingerprints at a time."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deckmeta.llm.batches import split_batches, apply_per_row
from deckmeta.llm.bit_planes import find_hamming_pairs
from deckmeta.llm.frames import unpack_documents, pack_documents, settle
from deckmeta.llm.words import or_empty
from deckmeta.operators.graph import connected_components
from deckmeta.operators.relational import first_per_key, lookup_join, union_all

_SEED = 42
_BUCKET_KEYS = ["mask", "masked"]
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 16


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Shingles are ``shingle_words`` consecutive words with A-Z lowercased; a shorter text is a single shingle. A
    fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties resolve to zero.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``.

    Text that is null or has no words gets fingerprint zero and is compared normally. Duplicate rows share a
    component, and ``component_id`` is null if all ids in the component are null.
    """
    documents = pack_documents(docs)
    assignments = _assign_components(documents, shingle_words, max_distance)
    return unpack_documents(
        documents.join(assignments, "doc_key"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` component, choosing a row with the smallest id."""
    documents = pack_documents(docs)
    representatives = _assign_components(documents, shingle_words, max_distance).filter(
        F.col("doc_key") == F.col("leader")
    )
    # Match the join key types exactly so that the join reuses the deduplication shuffle.
    keyed = documents.withColumn(
        "doc_key", F.col("doc_key").cast(representatives.schema["doc_key"].dataType)
    )
    deduplicated = first_per_key(keyed, ["doc_key"], F.col("carried").cast("string"))
    return unpack_documents(
        deduplicated.join(representatives.select("doc_key"), "doc_key")
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1 << 14
) -> DataFrame:
    """Return all pairs ``a``, ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    When the bits are split into ``max_distance + 2`` bands, two similar fingerprints match on at least two bands.
    Fingerprints are therefore bucketed by each pair of bands and compared only within a bucket. Buckets larger than
    ``max_bucket_size`` are split recursively on their remaining bits. No pair is missed, but pairs may be duplicated.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be between 0 and 15 bits.")
    within_limit = F.col("count") <= max(max_bucket_size, 2**max_distance)
    candidates = _split_buckets(
        fingerprints.withColumn("mask", _signed_long_literal(0)), [0], max_distance
    )
    bucket_dfs = []
    while True:
        bucket_sizes = settle(
            candidates.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > 1)
        )
        small_buckets = candidates.join(
            bucket_sizes.filter(within_limit), _BUCKET_KEYS, "left_semi"
        )
        bucket_dfs.append(
            small_buckets.groupBy(*_BUCKET_KEYS)
            .agg(F.collect_list("fingerprint").alias("bucket"))
            .select("bucket")
        )
        masks = [
            row.mask % 2**64
            for row in bucket_sizes.filter(~within_limit)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            return union_all(bucket_dfs).mapInArrow(
                partial(_compare_within_buckets, max_distance), "a long, b long"
            )
        candidates = settle(
            _split_buckets(
                candidates.join(
                    bucket_sizes.filter(~within_limit), _BUCKET_KEYS, "left_semi"
                ),
                masks,
                max_distance,
            ).distinct()
        )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one row per ``doc_key`` with its ``fingerprint``, ``component_id`` and representative key (``leader``)."""
    simhash = apply_per_row(
        partial(_compute_simhash, shingle_words),
        "fingerprint long",
        or_empty("text").cast("binary"),
    )
    fingerprints = settle(
        documents.select(
            "doc_key", "doc_id", simhash["fingerprint"].alias("fingerprint")
        ).distinct()
    )
    edges = find_similar_fingerprint_pairs(
        settle(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = settle(connected_components(edges)).toDF("fingerprint", "component")
    assignments = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = assignments.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("doc_key").alias("leader")
    )
    return settle(
        lookup_join(assignments, representatives, ["component"]).select(
            "doc_key", "fingerprint", "component_id", "leader"
        )
    )


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)


def _split_buckets(df: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Split the bits outside each row's mask into bands and assign the row to one bucket per pair of bands."""
    map_entries = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        bands = [
            sum(free_bits[offset :: max_distance + 2])
            for offset in range(max_distance + 2)
        ]
        map_entries += [
            _signed_long_literal(mask),
            F.array(
                *(
                    _signed_long_literal(mask | band_a | band_b)
                    for band_a, band_b in combinations(bands, 2)
                )
            ),
        ]
    exploded = df.select(
        "fingerprint",
        F.explode(F.create_map(*map_entries)[F.col("mask")]).alias("mask"),
    )
    return exploded.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - 2**64 if bits >> 63 else bits).cast("long")


def _compare_within_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _FINGERPRINT_BATCH_SIZE):
        fingerprints = chunk["bucket"].flatten().to_numpy()
        for a, b in find_hamming_pairs(
            fingerprints, chunk["bucket"].value_lengths().to_numpy(), max_distance
        ):
            yield pa.record_batch({"a": fingerprints[a], "b": fingerprints[b]})
