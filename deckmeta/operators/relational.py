"""General-purpose joins, ranks and running totals that are robust to data skew."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckmeta.sources.parcels import lookup_with_packed_shuffle, sum_with_packed_shuffle
from deckmeta.sources.scratch import materialize

# Number of narrow rows a task can sort or aggregate in memory, and the row limit for keeping a group in one partition.
ROWS_PER_TASK = 400_000
ROWS_PER_GROUP = 20_000
_HASH_SLOTS = 4096
# Ids that differ only in this many low-order bits are shuffled together.
_LOCALITY_BITS = 12


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from a shuffle, which is
    not true of a table just aggregated by the join key. Null-safe keys hash differently, forcing that shuffle.
    A table below Spark's broadcast threshold is still broadcast, in which case nothing is shuffled.
    """
    renames = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(lookup_key)) for key, lookup_key in renames.items()
    ]
    return rows.join(table.withColumnsRenamed(renames), join_conditions, how).drop(
        *renames.values()
    )


def lookup_join_by_id(
    rows: DataFrame, table: DataFrame, key: str, tasks: int, buckets: int = 1
) -> DataFrame:
    """Perform a left ``lookup_join`` on an integer key, for a lookup table about as large as ``rows``.

    A regular join scatters adjacent ids, whose rows tend to be similar, so shuffle compression degrades as the task
    count grows. This partitions by short id ranges with a packed shuffle instead. All rows of an id go to one task,
    and each task's ids fall in just one of the ``buckets``, so it can write them to a table bucketed by the key.
    """
    id_col = F.col(key).cast("long")
    partitions_per_bucket = math.ceil(tasks / buckets)
    subpartition = F.pmod(
        F.hash(F.shiftright(id_col, _LOCALITY_BITS)), F.lit(partitions_per_bucket)
    )
    return lookup_with_packed_shuffle(
        rows,
        table,
        key,
        F.pmod(F.hash(id_col), F.lit(buckets)) * partitions_per_bucket + subpartition,
        buckets * partitions_per_bucket,
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key. Spark prunes each key to one row per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def with_group_totals(rows: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row, without moving the group into one partition as a window would.

    The aggregates are materialized so that Spark knows their size when planning the join. Otherwise it would first
    shuffle the rows by a potentially low-cardinality key, and then read them back with very few tasks.
    """
    return lookup_join(rows, materialize(rows.groupBy(*keys).agg(*aggs)), keys)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed for a row count to keep the cores busy and fit in memory, regardless of compression."""
    return 1 + max(
        rows // ROWS_PER_TASK,
        min(spark.sparkContext.defaultParallelism - 1, rows // ROWS_PER_GROUP),
    )


def detect_skewed_keys(
    rows: DataFrame, key: str, also: DataFrame | None = None
) -> tuple[Column, int]:
    """Return a predicate matching the skewed values of ``key``, and the ``estimate_task_count`` for all rows.

    Keys are counted in a fixed number of hash slots, so the predicate also matches the few that collide with a skewed
    key. Keys in ``also`` are always treated as skewed.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_HASH_SLOTS))
    slot_counts = dict(rows.groupBy(slot).count().collect())
    total_rows = sum(slot_counts.values())
    skewed_slots = {
        slot_id
        for slot_id, count in slot_counts.items()
        if count > max(ROWS_PER_GROUP, 4 * total_rows / _HASH_SLOTS)
    }
    if also is not None:
        skewed_slots.update(also.agg(F.collect_set(slot)).first()[0])
    return (
        slot.isin(sorted(skewed_slots)) if skewed_slots else F.lit(False)
    ), estimate_task_count(rows.sparkSession, total_rows)


def sum_by_keys(rows: DataFrame, keys: Sequence[str], partition_key: str) -> DataFrame:
    """Sum the non-key columns, which must be longs, by keys with only a row or two each. The input is scanned twice.

    Map-side aggregation barely reduces such data, so a packed shuffle is used. Rows with the same ``partition_key``
    are similar and are packed together, unless that key value is skewed.
    """
    is_skewed, num_partitions = detect_skewed_keys(rows, partition_key)
    partition_hash = F.when(is_skewed, F.hash(*keys)).otherwise(F.hash(partition_key))
    return sum_with_packed_shuffle(
        rows, keys, F.pmod(partition_hash, F.lit(num_partitions)), num_partitions
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_cols: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank in its group by descending scores; ties share a rank.

    The window runs over a histogram of the scores, which stays small regardless of group size.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(score) for score in score_cols)
    )
    rank = F.sum("count").over(cumulative_window) - F.col("count") + 1
    ranks = (
        rows.groupBy(*keys, *score_cols)
        .count()
        .select(*keys, *score_cols, rank.cast("int").alias(name))
    )
    return lookup_join(rows, ranks, [*keys, *score_cols])


def compute_running_offsets(
    rows: DataFrame, order_by: Sequence[str], size: Column
) -> DataFrame:
    """Return one row per ``order_by`` value with its total ``size`` and ``offset``, the exclusive prefix sum of sizes.

    Range partitions are summed in parallel, and only one subtotal per partition passes through a single task.
    The partitions are materialized so that a retried task sees the same boundaries as the subtotals did.
    """
    sizes = rows.groupBy(*order_by).agg(F.sum(size).alias("size"))
    partitioned = materialize(
        sizes.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    partition_offset = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    start_offsets = (
        partitioned.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .select("range", partition_offset.alias("start"))
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("range").orderBy(*order_by)
    ) - F.col("size")
    return partitioned.join(start_offsets, "range").select(
        *order_by, "size", (F.col("start") + local_offset).alias("offset")
    )


def build_range_filter(rows: DataFrame, name: str, count: int = 32) -> Column:
    """Build a predicate of about ``count`` ranges covering an integer column, for Parquet file and page skipping."""
    column = F.col(name)
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(False)
    ranges = rows.groupBy(F.floor(column / ((max_value - min_value) // count + 1))).agg(
        F.min(column), F.max(column)
    )
    return reduce(
        or_, (column.between(lower, upper) for _, lower, upper in ranges.collect())
    )


def prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Block pushdown of downstream filters, which would cause expensive expressions to be evaluated twice per row."""
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))
