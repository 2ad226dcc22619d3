"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch per document. Documents with identical shingle sets are deduplicated to one *member*.
2. Assign each member to one LSH *bucket* per band of its registers.
3. Group members by the smallest member in their buckets and compare them along a chain of overlapping tiles. This
   connects a cluster of near duplicates in linear time.
4. In buckets that still span several components, compare the members outside the largest component with all others.

Comparisons run per tile, first on sketches and then on the full shingle sets of the remaining candidates.
A tile emits only edges that merge two of its components, so no step materializes all pairs in a cluster.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from deckmeta.llm import hyperminhash
from deckmeta.llm.batches import apply_per_row, concat_ranges, run_start_mask
from deckmeta.llm.frames import (
    unpack_documents,
    pack_documents,
    settle,
    with_struct_fields,
)
from deckmeta.llm.shared_keys import shared_keys
from deckmeta.llm.tiles import columns_to_numpy, deal_chain, deal_tiles, map_tiles
from deckmeta.llm.words import or_empty
from deckmeta.operators.graph import connected_components
from deckmeta.operators.relational import first_per_key, lookup_join

# Pairs whose estimated similarity is up to this many standard deviations below the threshold are still verified.
_SCREENING_STDDEVS = 6
_TILE_MEMBER_SCHEMA = {
    "tile": "long",
    "member": "long",
    "component": "long",
} | dict.fromkeys(("asker", "ask", "answer"), "boolean")


def group_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    max_miss: float = 1e-7,
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept`` (true for that id).

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased; a shorter
    text is a single shingle. Two documents share an edge if their Jaccard similarity is at least ``min_percent``
    percent. Every edge is verified on the full sets of 64-bit shingle hashes. LSH banding misses an edge exactly at the
    threshold with a probability of about ``max_miss``, and more similar pairs far less often. ``block_shingles`` sets
    the tile size and does not affect the result.

    A null text or one without words has no shingles and matches nothing. Duplicate rows get identical results. A
    component whose ids are all null has a null id and is kept.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
        )
    documents = pack_documents(docs)
    texts = documents.select(
        "doc_key", "doc_id", or_empty("text").cast("binary").alias("text")
    )
    sketch_struct = apply_per_row(
        partial(_compute_digest_and_sketch, shingle_words),
        "digest binary, n_shingles long, registers binary",
        "text",
    )
    sketches = settle(with_struct_fields(texts, sketch_struct).drop("text"))
    distinct_sets = first_per_key(
        sketches.filter(F.col("n_shingles") > 0), ["digest"], "doc_key"
    )
    members = settle(
        distinct_sets.withColumn("member", F.monotonically_increasing_id())
    )

    build_entries = partial(
        _build_band_entries, hyperminhash.choose_band_width(min_percent / 100, max_miss)
    )
    entries = settle(
        shared_keys(
            members.select("registers", "member"),
            build_entries,
            "key long, member long",
        )
    )
    candidates = _load_candidates(entries, members, texts, shingle_words)
    find_edges = partial(
        _find_similarity_edges,
        suspects=candidates,
        min_percent=min_percent,
        block_shingles=block_shingles,
    )

    initial_edges = find_edges(_group_by_leader(entries), deal_chain)
    cross_component_edges = find_edges(
        _group_across_components(_with_component(entries, initial_edges)), deal_tiles
    )

    clustered = _with_component(
        members.select("member", "digest", "doc_id"),
        initial_edges.union(cross_component_edges),
    )
    min_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("smallest_id"))
    per_digest = lookup_join(clustered, min_ids, ["component"]).select(
        "digest", "smallest_id"
    )
    per_document = lookup_join(
        sketches.select("doc_key", "digest", "n_shingles").distinct(),
        per_digest,
        ["digest"],
        "left",
    )
    component_id = F.coalesce("smallest_id", "doc_id")
    result = documents.join(settle(per_document.drop("digest")), "doc_key")
    result = result.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )
    return unpack_documents(result, "n_shingles", "component_id", "kept")


def _hash_shingles(shingle_words: int, text: bytes) -> np.ndarray:
    """Return the distinct shingle hashes of a text in ascending order."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.sort(
        np.fromiter(map(xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64)
    )
    return hashes[run_start_mask(hashes)]


def _compute_digest_and_sketch(
    shingle_words: int, text: bytes
) -> tuple[bytes, int, bytes]:
    hashes = _hash_shingles(shingle_words, text)
    return xxh3_128_digest(hashes), len(hashes), hyperminhash.sketch(hashes).tobytes()


def _compute_shingles_and_sketch(
    shingle_words: int, text: bytes
) -> tuple[bytes, int, bytes]:
    hashes = _hash_shingles(shingle_words, text)
    return hashes.tobytes(), len(hashes), hyperminhash.sketch(hashes).tobytes()


def _to_sketch_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint8).reshape(
        -1, hyperminhash.BUCKETS
    )


def _build_band_entries(width: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    keys = hyperminhash.compute_band_keys(_to_sketch_matrix(chunk), width)
    return pa.record_batch(
        {
            "key": keys.ravel(),
            "member": np.repeat(chunk["member"].to_numpy(), keys.shape[1]),
        }
    )


def _load_candidates(
    entries: DataFrame, members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``shingles`` and ``registers`` of members that share an LSH bucket.

    The number of candidates grows with the corpus, so they are never broadcast. A shuffle hash join still avoids
    sorting the texts.
    """
    candidate_keys = members.select("doc_key", "member").join(
        entries.select("member").distinct(), "member"
    )
    shingles_struct = apply_per_row(
        partial(_compute_shingles_and_sketch, shingle_words),
        "shingles binary, n_shingles long, registers binary",
        "text",
    )
    candidate_texts = first_per_key(
        texts.join(candidate_keys.hint("shuffle_hash"), "doc_key"), ["member"], "doc_id"
    )
    return settle(
        with_struct_fields(
            candidate_texts.select("member", "text"), shingles_struct
        ).drop("text")
    )


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links).toDF("member", "component")
    return settle(
        rows.join(components, "member", "left").withColumn(
            "component", F.coalesce("component", "member")
        )
    )


def _group_by_leader(entries: DataFrame) -> DataFrame:
    """Group each member with its leader, the smallest member across all of its buckets."""
    with_bucket_min = lookup_join(
        entries, entries.groupBy("key").agg(F.min("member").alias("first")), ["key"]
    )
    followers = (
        with_bucket_min.filter(F.col("first") < F.col("member"))
        .groupBy("member")
        .agg(F.min("first").alias("group"))
    )
    groups = followers.select(
        "group", F.explode(F.array("group", "member")).alias("member")
    ).distinct()
    return groups.withColumns({"asker": F.lit(True), "component": F.col("member")})


def _group_across_components(entries: DataFrame) -> DataFrame:
    """Group multi-component buckets, marking members outside the largest component as probes (``asker``).

    Near duplicates produce dozens of buckets with almost the same members. Buckets dominated by the same component are
    therefore merged into one group, so its members are shuffled to their tiles once rather than once per band.
    """
    buckets = entries.groupBy("key", "component").count().groupBy("key")
    buckets = buckets.agg(
        F.count("*").alias("components"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    multi_component_entries = lookup_join(
        entries, buckets.filter(F.col("components") > 1), ["key"]
    )
    group_key = F.when(
        F.col("largest.count") > 1, F.col("largest.component")
    ).otherwise(F.col("key"))
    is_probe = F.col("component") != F.col("largest.component")
    return multi_component_entries.select(
        group_key.alias("group"), "member", is_probe.alias("asker"), "component"
    ).distinct()


def _find_similarity_edges(
    groups: DataFrame,
    deal: Callable,
    suspects: DataFrame,
    min_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect each probe member to all similar members in its tiles."""
    sized_groups = settle(
        groups.join(suspects.select("member", "n_shingles"), "member")
    )
    tile_assignments = deal(
        sized_groups,
        F.greatest("n_shingles", F.lit(hyperminhash.BUCKETS)),
        block_shingles,
    ).select(*_TILE_MEMBER_SCHEMA)
    schema = ", ".join(map(" ".join, _TILE_MEMBER_SCHEMA.items()))
    prefiltered = map_tiles(
        lookup_join(tile_assignments, suspects.drop("shingles"), ["member"]),
        partial(_filter_tile_candidates, min_percent),
        schema,
    )
    candidates = lookup_join(settle(prefiltered), suspects, ["member"])
    return settle(
        map_tiles(
            candidates, partial(_verify_candidate_pairs, min_percent), "a long, b long"
        )
    )


def _generate_candidate_pairs(
    min_percent: int, tile: pa.RecordBatch, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row's index with the rows in other ``components`` that pass the size and sketch filters."""
    members, sizes, is_probe, on_probe_side, on_index_side = columns_to_numpy(
        tile, "member", "n_shingles", "asker", "ask", "answer"
    )
    registers = _to_sketch_matrix(tile)
    level_probs = hyperminhash.compute_level_probabilities(sizes)
    threshold = min_percent / 100
    for row in np.flatnonzero(on_probe_side):
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[row]
        ) >= min_percent * np.maximum(sizes, sizes[row])
        needs_comparison = (
            on_index_side
            & (components != components[row])
            & (~is_probe | (members > members[row]))
        )
        candidates = np.flatnonzero(passes_size_filter & needs_comparison)
        estimates, n_used_registers = hyperminhash.estimate_similarity(
            registers[row],
            level_probs[row],
            registers[candidates],
            level_probs[candidates],
        )
        candidates = candidates[
            estimates
            >= threshold
            - _SCREENING_STDDEVS
            * np.sqrt(threshold * (1 - threshold) / n_used_registers)
        ]
        if len(candidates):
            yield row, candidates


def _filter_tile_candidates(min_percent: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows of a tile that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _generate_candidate_pairs(
        min_percent, tile, tile["component"].to_numpy()
    ):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.select(list(_TILE_MEMBER_SCHEMA)).filter(is_candidate)


def _verify_candidate_pairs(min_percent: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidates by exact Jaccard similarity, merging components as edges are found to skip redundant pairs."""
    members, sizes, components = (
        np.array(column)
        for column in columns_to_numpy(tile, "member", "n_shingles", "component")
    )
    encoded = pa.array(
        np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
    ).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    starts = np.cumsum(sizes) - sizes
    in_probe_set = np.zeros(len(encoded.dictionary), bool)
    edges = []
    for row, candidates in _generate_candidate_pairs(min_percent, tile, components):
        probe_shingles = shingles[starts[row] : starts[row] + sizes[row]]
        candidate_sizes = sizes[candidates]
        in_probe_set[probe_shingles] = True
        intersection_sizes = np.add.reduceat(
            in_probe_set[shingles[concat_ranges(starts[candidates], candidate_sizes)]],
            np.cumsum(candidate_sizes) - candidate_sizes,
        )
        in_probe_set[probe_shingles] = False
        matches = candidates[
            100 * intersection_sizes
            >= min_percent * (candidate_sizes + sizes[row] - intersection_sizes)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        edges += [
            (members[row], neighbour) for neighbour in members[matches[first_indices]]
        ]
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
