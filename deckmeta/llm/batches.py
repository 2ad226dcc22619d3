"""Utilities for running Python functions on size-bounded Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so the first column (string or list) holds at most ``limit`` bytes or elements, plus one row."""
    for batch in batches:
        first_column = batch.column(0)
        length_func = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        sizes = length_func(first_column).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // limit))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_and_shuffle_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], tuple[np.ndarray, pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each chunk to many narrow rows and repartition them by the hashes that ``func`` returns alongside them.

    A chunk's rows for each target partition are packed into one row of arrays to reduce per-row shuffle overhead.
    The result includes a ``partition`` column; a window with it among its partition keys needs no further shuffle.

    The input is first sorted within partitions, so a retried task produces the same chunk boundaries and the same
    output as the failed attempt.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = StructType.fromDDL(schema)

    def pack_by_partition(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hashes, mapped = func(chunk)
        partition_ids = ((hashes >> 24) % n_partitions).astype(
            np.min_scalar_type(n_partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(partition_ids[order]))
        offsets = np.append(starts, len(order))
        lists = [
            pa.ListArray.from_arrays(offsets, column.take(order))
            for column in mapped.columns
        ]
        return pa.record_batch(
            [partition_ids[order[starts]].astype(np.int32), *lists],
            ["partition", *mapped.column_names],
        )

    packed_schema = ", ".join(
        [
            "partition int",
            *(
                f"{field.name} array<{field.dataType.simpleString()}>"
                for field in fields
            ),
        ]
    )
    sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns))
    packed_df = sorted_df.mapInArrow(
        lambda batches: map(pack_by_partition, split_batches(batches)), packed_schema
    )
    return packed_df.repartitionById(n_partitions, "partition").select(
        "partition", F.inline(F.arrays_zip(*fields.names))
    )


def apply_per_chunk(
    func: Callable[[pa.RecordBatch], pa.Array],
    schema: str,
    *columns: Column | str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``columns`` as an Arrow UDF. ``func`` must return one value per row."""

    @F.arrow_udf(schema)
    def chunk_udf(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            func, split_batches(map(pa.RecordBatch.from_struct_array, inputs), limit)
        )

    return chunk_udf(F.struct(*columns))


def apply_per_row(
    func: Callable[..., tuple], schema: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row's values of ``columns`` and return the results as a struct column."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def map_rows(chunk: pa.RecordBatch) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in chunk.columns))),
            result_type,
        )

    return apply_per_chunk(map_rows, schema, *columns)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any column's value changes."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals. The input must be sorted by start."""
    if not len(starts):
        return []
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_ends[np.append(gaps, -1)].tolist(),
        )
    )


def remove_intervals(data: bytes, intervals: Iterable[tuple[int, int]]) -> bytes:
    """Return ``data`` with the given intervals removed. The intervals must be sorted and disjoint."""
    bounds = [0, *(bound for interval in intervals for bound in interval), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
