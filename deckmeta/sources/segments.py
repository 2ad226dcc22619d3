"""Parquet tables stored as lists of immutable directories called *segments*.

Each write is hash-partitioned by key into *shards*, with one segment per shard. Rows with given keys can therefore
be read or replaced without touching other segments. The shard count is a power of two chosen per write,
so a small append to a large table creates few files.
"""

import math
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.operators.relational import lookup_join
from deckmeta.sources.folder import Folder, empty_table
from deckmeta.sources.metrics import measure
from deckmeta.sources.parcels import pack_rows, unpack_rows
from deckmeta.sources.scratch import materialize

FEWEST_SHARDS, MOST_SHARDS = 8, 4096
_PREPARTITIONED_MARKER = "_in_place"
# Compaction skips a write whose row count exceeds this multiple of all smaller writes combined.
_TIER_RATIO = 2
# Broadcast up to this many selected keys (about 20 MB) to avoid shuffling the tables they filter.
_FEW_KEYS = 300_000
# Match ids compress better without dictionary encoding, whose codes widen as a file grows. All tables use the same
# options because Parquet writers that start concurrently in one JVM can pick up each other's encodings.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary#match_id": "false"}


def compute_shard_count(size: int, size_per_shard: int) -> int:
    """Return the shard count for a write of the given size, rounded up to a power of two within the allowed range."""
    return min(
        2 ** math.ceil(math.log2(max(size / size_per_shard, FEWEST_SHARDS))),
        MOST_SHARDS,
    )


class TableLayout(NamedTuple):
    """The physical layout of a table.

    ``shard_by`` is the SQL expression for the shard key; without it, each write produces a single segment. Files are
    sorted by the ``sort_by`` columns. If ``buckets`` is set, they are also bucketed by those columns, so Spark can group
    and join on them without a shuffle. If ``packed`` is set, rows are packed into batches for the write shuffle, which
    is intended for short, repetitive rows.
    """

    shard_by: str | None = None
    sort_by: Sequence[str] = ()
    buckets: int = 0
    packed: bool = False


class Segment(NamedTuple):
    """The rows of one write whose key hashes to ``shard`` modulo ``shards``.

    ``path`` is relative, and ``weight`` is the write's average row count per segment.
    """

    path: str
    shard: int = 0
    shards: int = 1
    weight: int = 1

    @property
    def write(self) -> str:
        """The root directory of the write that produced this segment."""
        return self.path.removesuffix(f"/shard={self.shard}")


class Selection(NamedTuple):
    """A potentially large set of ``keys``, with the ``shards`` and segment ``paths`` that may contain their rows.

    Shard ids are modulo ``MOST_SHARDS``, and ``size`` is the key count. If set, ``others`` holds all existing keys
    that are not selected, and rows are matched by excluding those instead.
    """

    keys: DataFrame
    shards: frozenset[int]
    paths: frozenset[str] = frozenset()
    size: int | None = None
    others: DataFrame | None = None

    @classmethod
    def of(cls, keys_df: DataFrame, shard_by: str) -> "Selection":
        """Build a selection on all columns of ``keys_df``, for tables sharded by the given expression over them."""
        distinct_df, metrics = measure(
            keys_df.distinct(),
            materialize,
            shards=F.collect_set(compute_shard_id(shard_by, MOST_SHARDS)),
        )
        return cls(
            _broadcast_if_small(distinct_df, metrics["rows"]),
            frozenset(metrics["shards"]),
            size=metrics["rows"],
        )

    @property
    def is_short(self) -> bool:
        """Whether the key set is known to be small enough to broadcast."""
        return self.size is not None and self.size <= _FEW_KEYS

    def by_exclusion(self, all_keys_df: DataFrame) -> "Selection":
        """Convert a selection of most keys to an exclusion list. ``all_keys_df`` must cover every key in the tables."""
        excluded_df, metrics = measure(
            self.filter(all_keys_df.distinct(), keep=False), materialize
        )
        return self._replace(others=_broadcast_if_small(excluded_df, metrics["rows"]))

    def among(self, segments: Sequence[Segment]) -> list[Segment]:
        """Prune ``segments`` to those that may contain a selected row."""
        target_shards = {
            (shard % count, count)
            for count in {segment.shards for segment in segments}
            for shard in self.shards
        }
        return [
            segment
            for segment in segments
            if (segment.shard, segment.shards) in target_shards
            or segment.path in self.paths
        ]

    def filter(self, rows: DataFrame, keep: bool = True) -> DataFrame:
        """Return the selected rows, or the unselected rows if ``keep`` is false."""
        keys_df, is_include_list = self._listed()
        return lookup_join(
            rows,
            keys_df,
            keys_df.columns,
            "left_semi" if keep == is_include_list else "left_anti",
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a boolean ``hit`` column that flags the selected rows."""
        keys_df, is_include_list = self._listed()
        flagged_df = lookup_join(
            rows,
            keys_df.withColumn("hit", F.lit(is_include_list)),
            keys_df.columns,
            "left",
        )
        return flagged_df.fillna({"hit": not is_include_list})

    def _listed(self) -> tuple[DataFrame, bool]:
        return (self.keys, True) if self.others is None else (self.others, False)


class StoredTable(NamedTuple):
    """A table's schema, layout, segments and row count. Its files may contain columns that are not in ``schema``."""

    schema: str
    layout: TableLayout
    segments: tuple[Segment, ...]
    rows: int

    @classmethod
    def from_json(cls, entry: dict) -> "StoredTable":
        segments = tuple(Segment(**segment) for segment in entry["segments"])
        return cls(
            entry["schema"], TableLayout(**entry["layout"]), segments, entry["rows"]
        )

    def to_json(self) -> dict:
        segments = [segment._asdict() for segment in self.segments]
        return self._asdict() | {"layout": self.layout._asdict(), "segments": segments}

    def read(
        self, folder: Folder, segments: Sequence[Segment] | None = None
    ) -> DataFrame:
        """Read the given segments, or all of them by default. A missing segment raises an error."""
        spark = folder.spark
        paths = [
            segment.path
            for segment in (self.segments if segments is None else segments)
        ]
        if not paths:
            return empty_table(spark, self.schema)
        if not self.layout.buckets:
            return spark.read.schema(self.schema).parquet(*map(folder.location, paths))
        if missing_paths := [path for path in paths if not folder.has(path)]:
            raise FileNotFoundError(folder.location(missing_paths[0]))
        bucket_clause = f"CLUSTERED BY ({', '.join(self.layout.sort_by)}) INTO {self.layout.buckets} BUCKETS"
        sql_args = {"location": folder.location("{" + ",".join(paths) + "}")}
        with _temporary_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({self.schema}) USING parquet {bucket_clause} LOCATION :location",
                sql_args,
            )
            return spark.table(name)

    def locate(self, folder: Folder, selection: Selection) -> dict[Segment, int]:
        """Map each segment containing a selected row to its total row count. Only the key columns are read."""
        candidates = selection.among(self.segments)
        if not candidates:
            return {}
        key_columns = selection.keys.columns
        df = self._replace(layout=TableLayout()).read(folder, candidates)
        flagged_df = selection.mark(df.select(*key_columns, _source_file_column()))
        return {
            segment: count
            for segment, count, _, has_match in _collect_segment_stats(
                flagged_df, candidates, F.col("hit")
            )
            if has_match
        }

    def small_segments(self) -> list[Segment]:
        """Return the segments eligible for size-tiered compaction, if any.

        The remaining writes grow geometrically in size. A table compacted after every append therefore consists of a
        logarithmic number of writes, and each row is rewritten a logarithmic number of times.
        """
        write_weights = Counter()
        for segment in self.segments:
            write_weights[segment.write] += segment.weight
        threshold = cumulative_weight = 0
        for weight in sorted(write_weights.values()):
            threshold = (
                weight if weight <= _TIER_RATIO * cumulative_weight else threshold
            )
            cumulative_weight += weight
        return [
            segment
            for segment in self.segments
            if write_weights[segment.write] <= threshold
        ]

    def sound_part(self, folder: Folder) -> "StoredTable":
        """Return a copy with a fresh row count, excluding segments that are missing or contain another shard's rows.

        Only the key columns are read. A file that exists but is unreadable raises an error identifying the file.
        """
        existing_segments = [
            segment for segment in self.segments if folder.has(segment.path)
        ]
        if not existing_segments:
            return self._replace(segments=(), rows=0)
        row_counts = {}
        for shard_count in {segment.shards for segment in existing_segments}:
            segment_group = [
                segment
                for segment in existing_segments
                if segment.shards == shard_count
            ]
            shard_id = compute_shard_id(self.layout.shard_by or "0", shard_count).alias(
                "place"
            )
            df = (
                self._replace(layout=TableLayout())
                .read(folder, segment_group)
                .select(shard_id, _source_file_column())
            )
            stats = _collect_segment_stats(df, segment_group, F.col("place"))
            row_counts |= {
                segment: count
                for segment, count, min_shard, max_shard in stats
                if min_shard == max_shard == segment.shard
            }
        return self._replace(
            segments=tuple(filter(row_counts.get, existing_segments)),
            rows=sum(row_counts.values()),
        )


def mark_prepartitioned(rows: DataFrame) -> DataFrame:
    """Mark rows so ``write_table`` skips repartitioning. Each partition must contain rows from only one bucket."""
    return rows.withColumn(_PREPARTITIONED_MARKER, F.lit(True))


def write_table(
    rows: DataFrame, folder: Folder, path: str, layout: TableLayout, shards: int
) -> StoredTable:
    """Write rows to a path that does not exist yet. Skewed shards are split across multiple tasks and files."""
    schema = ", ".join(
        f"{column} {dtype}"
        for column, dtype in rows.dtypes
        if column != _PREPARTITIONED_MARKER
    )
    if layout.shard_by:
        rows = _repartition_for_write(rows, layout, shards)
    _, metrics = measure(
        rows, partial(_write_segment, location=folder.location(path), layout=layout)
    )
    if layout.shard_by:
        nonempty_shards = sorted(
            int(name.removeprefix("shard="))
            for name in folder.names(path)
            if name.startswith("shard=")
        )
        weight = math.ceil(metrics["rows"] / max(len(nonempty_shards), 1))
        segments = tuple(
            Segment(f"{path}/shard={shard}", shard, shards, weight)
            for shard in nonempty_shards
        )
    else:
        segments = (Segment(path, weight=metrics["rows"]),) if metrics["rows"] else ()
    return StoredTable(schema, layout, segments, metrics["rows"])


def compute_shard_id(key: str, shards: int) -> Column:
    """Return each row's shard id by hashing the SQL expression ``key``."""
    return F.pmod(F.xxhash64(F.expr(key)), F.lit(shards))


def _repartition_for_write(
    rows: DataFrame, layout: TableLayout, shards: int
) -> DataFrame:
    """Repartition rows across the write tasks and add the ``shard`` column.

    Each task has to sort its output, so it is assigned two files of a bucket rather than the whole bucket.
    """
    shard_id = compute_shard_id(layout.shard_by, shards)
    tasks_per_bucket = max(shards // 2, 1)
    if _PREPARTITIONED_MARKER in rows.columns:
        return rows.drop(_PREPARTITIONED_MARKER).withColumn("shard", shard_id)
    partition_key = shard_id
    if layout.buckets:
        partition_key = (
            F.pmod(F.hash(*layout.sort_by), F.lit(layout.buckets)) * tasks_per_bucket
            + shard_id % tasks_per_bucket
        ).cast("int")
    keyed_df = (
        pack_rows(rows, partition_key)
        if layout.packed
        else rows.withColumn("destination", partition_key)
    )
    if layout.buckets:
        shuffled_df = keyed_df.repartitionById(
            layout.buckets * tasks_per_bucket, "destination"
        )
    else:
        shuffled_df = keyed_df.hint("rebalance", "destination")
    sharded_df = (
        unpack_rows(shuffled_df, rows.schema)
        if layout.packed
        else shuffled_df.drop("destination")
    ).withColumn("shard", shard_id)
    return (
        sharded_df
        if layout.buckets
        else sharded_df.sortWithinPartitions("shard", *layout.sort_by)
    )


def _broadcast_if_small(keys_df: DataFrame, count: int) -> DataFrame:
    return F.broadcast(keys_df) if count <= _FEW_KEYS else keys_df


def _source_file_column() -> Column:
    """Return each row's source file path, aliased to avoid collisions with table columns."""
    return F.col("_metadata.file_path").alias("_file")


def _collect_segment_stats(
    rows: DataFrame, segments: Sequence[Segment], value: Column
) -> list[tuple]:
    """Return ``(segment, row count, min value, max value)`` for each segment referenced by the ``_file`` column."""
    file_stats_df = (
        rows.groupBy("_file")
        .agg(F.count("*"), F.min(value), F.max(value))
        .toDF("path", "rows", "min", "max")
    )
    # The last two path components identify a segment, since one of them is the unique name of its write.
    path_suffix = F.regexp_extract("path", "([^/]+/[^/]+)/[^/]+$", 1)
    segments_by_suffix = {
        "/".join(segment.path.split("/")[-2:]): segment for segment in segments
    }
    segment_stats_df = file_stats_df.groupBy(path_suffix).agg(
        F.sum("rows"), F.min("min"), F.max("max")
    )
    return [
        (segments_by_suffix[suffix], *stats)
        for suffix, *stats in segment_stats_df.collect()
    ]


def _write_segment(rows: DataFrame, location: str, layout: TableLayout) -> None:
    writer = rows.write.format("parquet").options(**_WRITE_OPTIONS)
    writer = writer.partitionBy(["shard"] if layout.shard_by else [])
    if not layout.buckets:
        return writer.save(location)
    with _temporary_table(rows.sparkSession) as name:
        writer.bucketBy(layout.buckets, *layout.sort_by).sortBy(
            *layout.sort_by
        ).saveAsTable(name, path=location)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield an external table name, since bucketing requires the catalog. Dropping it on exit preserves the files."""
    name = f"deckmeta_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
