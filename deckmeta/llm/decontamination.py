"""Detect benchmark contamination in documents using approximate substring matching.

A single scan searches for all pieces of all items, and only the text around each match is verified against the item.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.llm.batches import split_batches
from deckmeta.llm.frames import (
    unpack_documents,
    pack_documents,
    select_and_cast,
    settle,
)
from deckmeta.llm.piece_index import PieceIndex, normal_form
from deckmeta.llm.rolling_hash import RollingHash
from deckmeta.llm.words import split_lines
from deckmeta.operators.relational import union_all

_BYTES_AT_ONCE = 1 << 16


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.08,
    block_characters: int = 32_000_000,
) -> DataFrame:
    """Add ``items``, the benchmark items found in each document, and a ``contaminated`` flag.

    ``benchmark_df`` has ``item_id`` and ``text``. Both sides are lowercased and whitespace-normalized. A document
    matches an item if it has a substring within an edit distance of ``error_rate`` times the item's length, rounded
    down. ``items`` lists each ``item_id`` with its minimum ``edits``, sorted by ID.

    The item index is broadcast and takes about five bytes per character. To bound its size, a benchmark larger than
    ``block_characters`` is split into blocks of about that size, each requiring one scan of the documents.

    Items have no minimum length, but null and blank items are skipped. Items that share a text are all reported, and
    duplicate items are reported once. A null or empty document matches nothing. Each row is matched on its own text
    alone, so IDs may be null or duplicated.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1.")
    packed_df = pack_documents(docs_df)
    texts_df = packed_df.select("text", "doc_key").dropna()
    items_df = select_and_cast(benchmark_df, item_id="long", text="string").dropna(
        subset="text"
    )
    items_df = settle(items_df.distinct().withColumn("item", F.md5("text")))
    n_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_characters + 1

    match_dfs = []
    for block in range(n_blocks):
        rows = (
            items_df.filter(F.pmod(F.xxhash64("item"), n_blocks) == block)
            .select("item", "text")
            .distinct()
            .collect()
        )
        # Use cloudpickle because a plain broadcast pickles the class by reference, and executors can't import it.
        shared = docs_df.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(PieceIndex(dict(rows), error_rate))
        )
        schema = "doc_key struct<id long, text_hash long>, item string, edits int"
        match_dfs.append(
            settle(texts_df.mapInArrow(partial(_search_batches, shared), schema))
        )
        shared.unpersist()

    matches_df = union_all(match_dfs).join(items_df.drop("text"), "item")
    doc_items_df = matches_df.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.struct("item_id", "edits"))).alias("found")
    )
    flagged_df = packed_df.join(settle(doc_items_df), "doc_key", "left").withColumns(
        {
            "items": F.coalesce("found", F.array()),
            "contaminated": F.col("found").isNotNull(),
        }
    )
    return unpack_documents(flagged_df, "items", "contaminated")


def add_long_lines_as_items(benchmark_df: DataFrame, min_length: int = 60) -> DataFrame:
    """Add each line of at least ``min_length`` characters under its item's ID, so it can also match on its own."""
    long_lines = F.filter(
        split_lines("text"), lambda line: F.length(line) >= min_length
    )
    items_df = select_and_cast(benchmark_df, item_id="long", text="string")
    return items_df.select(
        "item_id", F.explode(F.array_union(F.array("text"), long_lines)).alias("text")
    )


def _search_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = cloudpickle.loads(shared.value)
    hasher = RollingHash()
    for chunk in split_batches(batches, _BYTES_AT_ONCE):
        if matches := index.search(
            hasher, list(map(normal_form, chunk["text"].to_pylist()))
        ):
            row_indices, items, edits = map(list, zip(*matches))
            columns = [
                chunk["doc_key"].take(row_indices),
                pa.array(items),
                pa.array(edits, pa.int32()),
            ]
            yield pa.record_batch(columns, ["doc_key", "item", "edits"])
