"""Parquet tables written in numbered batches, so that retries after a crash are idempotent."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.operators.relational import first_per_key
from deckmeta.sources.folder import Folder, empty_table

_COMMIT_MARKER = "_COMMITTED"


class BatchTable:
    """A table partitioned by ``batch``. A batch is visible once it has a commit marker; rewriting it replaces it."""

    def __init__(self, folder: Folder, name: str, schema: str):
        self._folder = folder
        self._name = name
        self._schema = schema

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        markers = self._folder.find(f"{self._name}/batch=*/{_COMMIT_MARKER}")
        return 1 + max(
            (int(re.findall(r"batch=(\d+)", marker)[-1]) for marker in markers),
            default=-1,
        )

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit one batch, and return a DataFrame over the written data."""
        written_df = self._folder.replace(f"{self._name}/batch={batch_id}", df)
        self._folder.touch(f"{self._name}/batch={batch_id}/{_COMMIT_MARKER}")
        return written_df

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one committed batch without listing the other partitions."""
        return self._folder.read(f"{self._name}/batch={batch_id}", self._schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id below ``before``."""
        return self._batches(0, self.next_batch() if before is None else before).drop(
            "batch"
        )

    def _batches(self, start: int, stop: int) -> DataFrame:
        schema = f"{self._schema}, batch BIGINT"
        if stop <= start:
            return empty_table(self._folder.spark, schema)
        return self._folder.read(self._name, schema).filter(
            F.col("batch").between(start, stop - 1)
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, taken from the latest batch containing that key.

    A batch stores only changed rows, so an upsert doesn't rewrite the table. Every ``snapshot_every``-th batch is
    a full snapshot sorted by key, so reads start from the latest snapshot and older batches can be expired.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(folder, name, schema)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key across all committed batches, or only those with an id below ``before``."""
        stop = self.next_batch() if before is None else before
        last_snapshot = max(stop - 1, 0) // self._snapshot_every * self._snapshot_every
        return self._newest(self._batches(last_snapshot, stop))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key."""
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            existing = self.read(before=batch_id).withColumn(
                "batch", F.lit(batch_id - 1)
            )
            changes = self._newest(
                existing.unionByName(changes.withColumn("batch", F.lit(batch_id)))
            )
            changes = changes.orderBy(*self._keys)
        self.commit(changes, batch_id)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Increment the counters (all non-key columns). ``increments`` may contain several rows per key."""
        existing = self.read(before=batch_id)
        sums = [
            F.sum(name).alias(name)
            for name in existing.columns
            if name not in self._keys
        ]
        combined = existing.withColumn("changed", F.lit(False)).unionByName(
            increments.withColumn("changed", F.lit(True))
        )
        totals = combined.groupBy(*self._keys).agg(
            *sums, F.bool_or("changed").alias("changed")
        )
        self.upsert(totals.filter("changed").drop("changed"), batch_id)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self._keys, F.desc("batch")).drop("batch")
