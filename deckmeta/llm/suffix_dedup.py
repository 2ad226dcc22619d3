"""Remove long duplicate byte sequences, using matching statistics on run-length BWT indexes.

An index of the whole corpus would not fit on one machine, so the corpus is partitioned into many small indexes:

1. Every window of ``min_length`` bytes has an *anchor* (minimizer), the smallest hash among its short substrings.
   Consecutive windows with the same anchor form a *passage*. Identical windows always have the same anchor.
2. Passages whose anchor occurs once cannot contain duplicates and are dropped. The rest are deduplicated and counted.
3. If an anchor's passages exceed the block size, as at the edges of boilerplate, they are split with progressively
   longer anchors until they fit or the anchor spans the whole window. Identical windows remain co-located.
4. Passages are hash-partitioned into blocks by anchor. Each block is indexed and its passages are matched against it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from deckmeta.functions.arrays import bind
from deckmeta.llm.batches import (
    split_batches,
    merge_intervals,
    apply_per_row,
    run_start_mask,
    remove_intervals,
)
from deckmeta.llm.frames import (
    unpack_documents,
    pack_documents,
    settle,
    with_struct_fields,
)
from deckmeta.llm.rolling_hash import RollingHash
from deckmeta.llm.run_index import RunLengthBWTIndex
from deckmeta.llm.shared_keys import shared_keys
from deckmeta.llm.words import or_empty
from deckmeta.operators.relational import lookup_join, union_all

_PASSAGE_KEYS = ["anchor", "content"]
_OCCURRENCE_SCHEMA = "key long, content long, doc_key struct<id long, text_hash long>, start int, size int"
_SUBPASSAGE_SCHEMA = "anchor long, content long, whole struct<anchor long, content long>, start int, copies long, bytes binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start long, end long>>, kept_bytes binary"

# Number of windows processed at a time when computing anchors for long texts.
_TILE_SIZE = 1 << 16


def remove_long_repeats(
    docs: DataFrame, min_length: int = 200, block_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every sequence of ``min_length`` bytes that also occurs at another position in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal intervals of UTF-8 bytes, end exclusive) and ``kept_bytes``,
    which is binary because removal may split a multi-byte character. All occurrences are removed, including the first.
    A match may overlap itself within a document but never spans documents. ``block_bytes`` sets the target index size
    and does not affect the result.

    Null or empty text has zero bytes, and text shorter than ``min_length`` is unchanged. Ids do not affect matching:
    duplicate rows match each other, and rows with a null id are processed normally.
    """
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    documents = pack_documents(docs)
    text_bytes = or_empty("text").cast("binary")
    anchor_length = math.ceil(min_length / 4)
    find_occurrences = partial(_places, RollingHash(), min_length, anchor_length)
    candidates = shared_keys(
        documents.select(text_bytes.alias("text"), "doc_key"),
        find_occurrences,
        _OCCURRENCE_SCHEMA,
    )
    occurrences = settle(candidates.withColumnRenamed("key", "anchor"))
    passages = settle(_deduplicate_passages(occurrences, documents, text_bytes))
    matches = _find_duplicate_intervals(
        passages, min_length, anchor_length, block_bytes
    )

    span = F.array(
        F.col("start") + F.col("match_start"), F.col("start") + F.col("match_end")
    )
    spans = settle(
        lookup_join(occurrences, matches, _PASSAGE_KEYS)
        .groupBy("doc_key")
        .agg(F.collect_set(span).alias("spans"))
    )
    deduplicated = with_struct_fields(
        documents.join(spans, "doc_key", "left"),
        apply_per_row(_remove_spans, _RESULT_SCHEMA, text_bytes, "spans"),
    )
    return unpack_documents(
        deduplicated, "n_bytes", "n_removed", "removed", "kept_bytes"
    )


def _places(
    rolling: RollingHash, min_length: int, anchor_length: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the anchor, content hash and location of each passage in a chunk of documents."""
    row_indices, anchors, content_hashes, starts, passages = _split_into_passages(
        rolling, min_length, anchor_length, chunk["text"]
    )
    sizes = np.fromiter(map(len, passages), np.int32)
    columns = [
        anchors,
        content_hashes,
        chunk["doc_key"].take(row_indices),
        starts,
        sizes,
    ]
    return pa.record_batch(columns, ["key", "content", "doc_key", "start", "size"])


def _split_into_subpassages(
    min_length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield subpassages, each with its parent passage's key (``whole``) and its ``start`` offset in that parent."""
    rolling = RollingHash()
    for chunk in split_batches(batches, _TILE_SIZE):
        row_indices, anchors, content_hashes, starts, passages = _split_into_passages(
            rolling, min_length, anchor_length, chunk["bytes"]
        )
        parent_keys = chunk["whole"].take(row_indices)
        copies = chunk["copies"].take(row_indices)
        columns = [
            anchors,
            content_hashes,
            parent_keys,
            starts,
            copies,
            pa.array(passages, pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["anchor", "content", "whole", "start", "copies", "bytes"]
        )


def _split_into_passages(
    rolling: RollingHash, min_length: int, anchor_length: int, texts: pa.Array
) -> tuple:
    """Split texts so that every window belongs to exactly one passage.

    Returns the passages' row indices, anchors, content hashes, start offsets and bytes.
    """
    row_indices = []
    anchors = []
    starts = []
    passages = []
    for row_index, text in enumerate(texts.to_pylist()):
        for offset in range(0, len(text) - min_length + 1, _TILE_SIZE):
            tile = text[offset : offset + _TILE_SIZE + min_length - 1]
            local_starts, hashes = _find_anchors(
                rolling, tile, min_length, anchor_length
            )
            local_ends = np.append(local_starts[1:] + min_length - 1, len(tile))
            row_indices += [row_index] * len(local_starts)
            anchors += hashes.tolist()
            starts += (local_starts + offset).tolist()
            passages += [
                tile[start:end]
                for start, end in zip(local_starts.tolist(), local_ends.tolist())
            ]
    anchors = np.array(anchors, np.uint64)
    content_hashes = np.fromiter(map(xxh3_64_intdigest, passages), np.uint64)
    return (
        np.array(row_indices, int),
        anchors.view(np.int64),
        content_hashes.view(np.int64),
        np.array(starts, np.int32),
        passages,
    )


def _find_anchors(
    rolling: RollingHash, tile: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each passage in a tile.

    In periodic text, the anchor position keeps changing while its hash stays the same. The first two passages are
    kept so that the anchor is detected as a duplicate, and the rest are merged into one per ``min_length`` windows.
    """
    hashes = rolling.windows(np.frombuffer(tile, np.uint8), anchor_length)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    hashes_per_window = min_length - anchor_length + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    starts = np.flatnonzero(run_start_mask(minimizers))
    anchors = hashes[minimizers[starts] & 0xFFFFFFFF]
    is_same_anchor = anchors[1:] == anchors[:-1]
    if is_same_anchor.any():
        keep_mask = run_start_mask(anchors, starts // min_length) | np.append(
            [True, True], ~is_same_anchor[:-1]
        )
        return starts[keep_mask], anchors[keep_mask]
    return starts, anchors


def _deduplicate_passages(
    occurrences: DataFrame, documents: DataFrame, text_bytes: Column
) -> DataFrame:
    """Return each distinct passage with its count (``copies``) and its ``bytes``, read from a single occurrence."""
    passage_counts = occurrences.groupBy(*_PASSAGE_KEYS, "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_key", "start")).alias("first")
    )
    passages_by_doc = passage_counts.groupBy(
        F.col("first.doc_key").alias("doc_key")
    ).agg(
        F.collect_list(F.struct(*_PASSAGE_KEYS, "size", "copies", "first.start")).alias(
            "wanted"
        )
    )

    def extract_passages(doc_bytes: Column) -> Column:
        def with_bytes(passage: Column) -> Column:
            return passage.withField(
                "bytes", F.substring(doc_bytes, passage["start"] + 1, passage["size"])
            )

        return F.transform("wanted", with_bytes)

    return (
        documents.join(passages_by_doc, "doc_key")
        .select(F.inline(bind(text_bytes, extract_passages)))
        .drop("start")
        .distinct()
    )


def _find_duplicate_intervals(
    passages: DataFrame, min_length: int, anchor_length: int, block_bytes: int
) -> DataFrame:
    """Return the intervals covered by duplicate windows in each distinct passage."""
    passage_dfs, split_levels = [], []
    while anchor_length < min_length:
        anchor_sizes = passages.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed_anchors = settle(
            anchor_sizes.filter(F.col("size") > block_bytes).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        passage_dfs.append(
            lookup_join(passages, skewed_anchors, ["anchor"], "left_anti")
        )
        anchor_length = min_length - (min_length - anchor_length) // 4
        parents = lookup_join(
            passages, skewed_anchors, ["anchor"], "left_semi"
        ).withColumn("whole", F.struct(*_PASSAGE_KEYS))
        split_passages = partial(_split_into_subpassages, min_length, anchor_length)
        split_levels.append(
            settle(
                parents.select("bytes", "whole", "copies").mapInArrow(
                    split_passages, _SUBPASSAGE_SCHEMA
                )
            )
        )
        grouped = split_levels[-1].groupBy(*_PASSAGE_KEYS, "bytes")
        passages = grouped.agg(
            F.sum("copies").alias("copies"), F.length("bytes").alias("size")
        )

    passages = union_all([*passage_dfs, passages])
    n_blocks = (passages.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    blocks = passages.withColumn(
        "block", F.pmod(F.xxhash64("anchor"), n_blocks)
    ).groupBy("block")
    schema = "anchor long, content long, match_start int, match_end int"
    matches = block_matches = settle(
        blocks.applyInArrow(lambda block: _match_block(block, min_length), schema)
    )
    for subpassages in reversed(split_levels):
        bounds = [
            (F.col("start") + F.col(bound)).alias(bound)
            for bound in ("match_start", "match_end")
        ]
        matches = block_matches.unionByName(
            lookup_join(subpassages, matches, _PASSAGE_KEYS).select("whole.*", *bounds)
        )
    return settle(matches) if split_levels else matches


def _match_block(block: pa.Table, min_length: int) -> pa.Table:
    """Index a block and return the intervals covered by matches of at least ``min_length`` bytes.

    A passage with multiple copies is duplicated in full, so it is not queried against the index. It is indexed only
    if it shares an anchor with a passage that is queried.
    """
    anchors = block["anchor"].to_numpy()
    sizes = block["size"].to_numpy()
    is_duplicate = block["copies"].to_numpy() > 1
    matches = [
        (
            np.flatnonzero(is_duplicate),
            np.zeros(is_duplicate.sum()),
            sizes[is_duplicate],
        )
    ]
    if not is_duplicate.all():
        indexed_rows = np.flatnonzero(np.isin(anchors, anchors[~is_duplicate]))
        index = RunLengthBWTIndex(block["bytes"].take(indexed_rows).to_pylist())
        is_long_match = (
            index.matching_statistics(np.flatnonzero(~is_duplicate[indexed_rows]))
            >= min_length
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
        )
        text_indices = np.searchsorted(index.ends, run_starts)
        text_offsets = (index.ends - index.lengths)[text_indices]
        matches.append(
            (
                indexed_rows[text_indices],
                run_starts - text_offsets,
                run_ends - 1 + min_length - text_offsets,
            )
        )
    row_indices, starts, ends = (
        np.concatenate(column).astype(np.int32) for column in zip(*matches)
    )
    return (
        block.select(_PASSAGE_KEYS)
        .take(row_indices)
        .append_column("match_start", [starts])
        .append_column("match_end", [ends])
    )


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    intervals = merge_intervals(*np.array(sorted(spans)).T) if spans else []
    cleaned_text = remove_intervals(text, intervals)
    return len(text), len(text) - len(cleaned_text), intervals, cleaned_text
