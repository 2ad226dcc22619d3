"""Remove passages duplicated from earlier documents, using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from deckmeta.llm.batches import (
    map_and_shuffle_chunks,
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
from deckmeta.llm.rolling_hash import RollingHash, mix_hash
from deckmeta.llm.words import or_empty

_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start long, end long>>, kept_text string"


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word positions, end exclusive) and
    ``kept_text``, which preserves the whitespace around those intervals. Duplicates are detected on the original text.

    Null or empty text yields zero words and an empty ``kept_text``; text shorter than the window is unchanged.
    Duplicates within a document, or between rows with the same id, are ignored. Rows with a null id are excluded from
    matching, so they are unchanged and do not affect other rows. Windows are compared by 64-bit hash only.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    documents = pack_documents(docs)
    duplicates = settle(
        _find_duplicate_windows(documents.filter(F.col("doc_id").isNotNull()), window)
    )
    result_struct = apply_per_row(
        partial(_remove_duplicate_windows, RollingHash(), window),
        _RESULT_SCHEMA,
        or_empty("text").cast("binary"),
        "hashes",
    )
    deduplicated = with_struct_fields(
        documents.join(duplicates, "doc_id", "left"), result_struct
    )
    return unpack_documents(
        deduplicated, "n_words", "n_removed", "removed", "kept_text"
    )


def _find_duplicate_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return, per ``doc_id``, the ``hashes`` of windows that also occur in a document with a smaller id."""
    windows = map_and_shuffle_chunks(
        documents.select(or_empty("text").cast("binary").alias("text"), "doc_id"),
        partial(_hash_chunk_windows, RollingHash(), window),
        "hash long, doc_id long, seen boolean",
    )
    n_earlier = (
        F.rank().over(Window.partitionBy("hash", "partition").orderBy("doc_id")) - 1
    )
    duplicates = windows.withColumn("earlier", n_earlier).filter(
        F.col("seen") | (F.col("earlier") > 0)
    )
    return duplicates.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def _hash_chunk_windows(
    rolling: RollingHash, window: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the shuffle keys and distinct window hashes for each document in a chunk.

    For each hash, only the chunk's smallest document id needs comparing across chunks. The other rows are flagged as
    ``seen`` and partitioned by document instead, which avoids skew when much of the corpus shares a passage.
    """
    doc_hashes = [
        np.sort(_hash_text_windows(rolling, window, text))
        for text in chunk["text"].to_pylist()
    ]
    doc_hashes = [hashes[run_start_mask(hashes)] for hashes in doc_hashes]
    hashes = np.concatenate(doc_hashes)
    ids = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, doc_hashes)))

    order = np.argsort(hashes)
    group_starts = np.flatnonzero(run_start_mask(hashes[order]))
    min_ids = np.empty_like(ids)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(ids[order], group_starts),
        np.diff(group_starts, append=len(ids)),
    )
    seen = ids > min_ids
    windows = pa.record_batch(
        {"hash": hashes.view(np.int64), "doc_id": ids, "seen": seen}
    )
    return np.where(seen, mix_hash(ids), hashes), windows


def _hash_text_windows(rolling: RollingHash, window: int, text: bytes) -> np.ndarray:
    return rolling.windows(
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64), window
    )


def _remove_duplicate_windows(
    rolling: RollingHash, window: int, text: bytes, repeated: list[int] | None
) -> tuple:
    """Rehash the text to locate the ``repeated`` windows, merge them into intervals and remove them."""
    if not repeated:
        return len(text.split()), 0, [], text
    starts = np.flatnonzero(
        np.isin(_hash_text_windows(rolling, window, text).view(np.int64), repeated)
    )
    intervals = merge_intervals(starts, starts + window)
    boundaries = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    word_starts = boundaries[::2]
    word_ends = boundaries[1::2]
    cleaned_text = remove_intervals(
        text, ((word_starts[start], word_ends[end - 1]) for start, end in intervals)
    )
    return (
        len(word_starts),
        sum(end - start for start, end in intervals),
        intervals,
        cleaned_text,
    )
