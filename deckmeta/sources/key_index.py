"""A persistent key index for a batch table, used to detect new keys without scanning the table.

The index is a blocked Bloom filter stored as Parquet. A key's hash selects a *block* (one row with 64 ``bits``) and a
few bits within it. Each row also stores its ``keys``; that column is read only for keys that pass the filter, to
eliminate false positives.

Batches are grouped into *runs* of 1, 2, 4 ... batches, following the binary representation of the batch count. A lookup
therefore probes O(log n) filters, each sized for its own keys, and each key is rewritten O(log n) times.
"""

import math
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.operators.relational import build_range_filter, union_all
from deckmeta.sources.batch_table import BatchTable
from deckmeta.sources.folder import Folder
from deckmeta.sources.scratch import RollingScratch

# These values allocate 16 to 32 bits per key and keep each filter's false positive rate below 0.5%.
_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 6
_MAX_KEY_RANGES = 128


class _IndexRun(NamedTuple):
    blocks: DataFrame
    n_blocks: int


class KeyIndex:
    """An index on a table's string column ``key``, stored in ``folder``. Runs are built lazily."""

    def __init__(self, folder: Folder, table: BatchTable, key: str):
        self._folder = folder
        self._table = table
        self._key = key
        self._scratch = RollingScratch()

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return rows whose key is in no batch below ``before``. The result is valid only until the next call."""
        candidates = self.suspects(df, before)
        if candidates is None:
            return df
        indexed_keys = []
        for stop, run in self._runs(before).items():
            block_filter = build_range_filter(
                candidates.filter(F.col("run") == stop), "block", _MAX_KEY_RANGES
            )
            indexed_keys.append(
                run.blocks.filter(block_filter).select(F.explode("keys"))
            )
        existing_keys = (
            union_all(indexed_keys)
            .toDF(self._key)
            .join(candidates, self._key, "left_semi")
        )
        return df.join(existing_keys, self._key, "left_anti")

    def suspects(self, df: DataFrame, before: int) -> DataFrame | None:
        """Return keys that pass a Bloom filter, with their ``run`` and ``block``; None if there is no earlier batch."""
        candidates = []
        mask = _bloom_mask(F.col(self._key))
        for stop, run in self._runs(before).items():
            probes = df.select(
                self._key,
                F.lit(stop).alias("run"),
                _bloom_block(F.col(self._key), run.n_blocks),
            )
            filters = run.blocks.filter(build_range_filter(probes, "block")).select(
                "block", "bits"
            )
            candidates.append(
                probes.join(filters, "block")
                .filter(F.col("bits").bitwiseAND(mask) == mask)
                .drop("bits")
            )
        return self._scratch.write(union_all(candidates)) if candidates else None

    def _runs(self, stop: int, start: int = 0) -> dict[int, _IndexRun]:
        """Return the runs covering batches ``[start, stop)``, keyed by their exclusive end batch id."""
        runs = {}
        while stop > start:
            runs[stop] = self._run(stop)
            stop &= stop - 1
        return runs

    def _run(self, stop: int) -> _IndexRun:
        """Load a run. If it is missing or incomplete, build it from its last batch and the preceding smaller runs."""
        name = f"before={stop}"
        block_counts = [
            match[1]
            for file in self._folder.names(name)
            if (match := re.fullmatch(r"_BLOCKS_(\d+)", file))
        ]
        if block_counts:
            return _IndexRun(
                self._folder.read(
                    name, "block BIGINT, bits BIGINT, keys ARRAY<STRING>"
                ),
                int(block_counts[0]),
            )
        previous_runs = self._runs(stop - 1, start=stop & stop - 1).values()
        key = F.col(self._key)
        last_batch = self._table.read_batch(stop - 1).select(self._key)
        keys = union_all(
            [
                last_batch,
                *(
                    run.blocks.select(F.explode("keys").alias(self._key))
                    for run in previous_runs
                ),
            ]
        )
        n_blocks = 2 ** math.ceil(math.log2(max(keys.count() / _KEYS_PER_BLOCK, 1)))
        blocks = keys.groupBy(_bloom_block(key, n_blocks))
        blocks = blocks.agg(
            F.bit_or(_bloom_mask(key)).alias("bits"), F.collect_set(key).alias("keys")
        )
        written_df = self._folder.replace(name, blocks.orderBy("block"))
        self._folder.touch(f"{name}/_BLOCKS_{n_blocks}")
        return _IndexRun(written_df, n_blocks)


def _bloom_block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def _bloom_mask(key: Column) -> Column:
    one = F.lit(1).cast("long")
    key_hash = F.xxhash64(F.lit(1), key)
    positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in positions),
    )
