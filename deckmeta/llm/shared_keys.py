"""Find rows with duplicate keys in a single shuffle, avoiding skew from hot keys.

Rows are numbered per key within each chunk, and that row number salts the key. Each group therefore has at most one
row per chunk, regardless of key frequency. No duplicates are missed: the first rows for a key from all chunks land in
the same group, and duplicates within a chunk are flagged before the shuffle.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckmeta.llm.batches import map_and_shuffle_chunks, run_start_mask
from deckmeta.llm.rolling_hash import mix_hash

ChunkFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def shared_keys(
    df: DataFrame, keys_of: ChunkFunction, schema: str, owner: str | None = None
) -> DataFrame:
    """Apply ``keys_of`` to each chunk and keep the output rows whose ``key`` hash occurs more than once.

    If an ``owner`` column is given, matches in other chunks count only when they have a different owner.
    """
    keyed = map_and_shuffle_chunks(
        df, partial(_number_rows_by_key, keys_of), f"{schema}, nth int, repeats boolean"
    )
    window = Window.partitionBy("key", "nth", "partition")
    in_other_chunk = (
        F.min(owner).over(window) != F.max(owner).over(window)
        if owner
        else F.count("*").over(window) > 1
    )
    duplicates = keyed.withColumn("repeats", F.col("repeats") | in_other_chunk).filter(
        "repeats"
    )
    return duplicates.drop("nth", "repeats", "partition")


def _number_rows_by_key(
    keys_of: ChunkFunction, chunk: pa.RecordBatch
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return salted shuffle keys and the chunk's keyed rows, with a per-key row number and a duplicate flag."""
    keyed = keys_of(chunk)
    keys = keyed["key"].to_numpy()
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    group_sizes = np.diff(group_starts, append=len(keys))
    salt = np.empty(len(keys), np.int32)
    is_duplicate = np.empty(len(keys), bool)
    salt[order] = np.arange(len(keys)) - np.repeat(group_starts, group_sizes)
    is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
    return mix_hash(keys + salt), keyed.append_column(
        "nth", pa.array(salt)
    ).append_column("repeats", pa.array(is_duplicate))
