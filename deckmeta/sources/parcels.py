"""Reduce shuffle size by packing rows into compressed columnar blobs.

Spark shuffles row by row, repeating values such as tournament ids, card URLs and deck names. A ``parcel`` is a Parquet
blob of one task's rows for one ``destination`` partition, so it is about as compact as a stored table.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes that a task buffers before flushing them as Parquet blobs.
_BYTES_AT_ONCE = 48 << 20


def pack_rows(rows: DataFrame, destination: Column) -> DataFrame:
    """Pack rows into a DataFrame of ``destination`` (an integer that must not be null) and ``parcel`` (a blob)."""
    max_buffer_bytes = _BYTES_AT_ONCE

    def encode_strings(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Dictionary-encode string columns, so the same buffer fills blobs for several times more partitions."""
        columns = zip(batch.schema.names, batch.columns)
        return pa.record_batch(
            {
                name: col.dictionary_encode() if name in string_cols else col
                for name, col in columns
            }
        )

    def serialize_batch(data: pa.RecordBatch, schema: pa.Schema) -> bytes:
        """Serialize to Parquet. High-cardinality strings skip dictionary encoding, as they are smaller without it."""
        high_cardinality_cols = [
            name
            for name in string_cols
            if 2 * len(data[name].indices.unique()) > len(data)
        ]
        encodings = {
            "use_dictionary": [
                name
                for name in schema.names
                if name not in long_cols + high_cardinality_cols
            ],
            "column_encoding": dict.fromkeys(long_cols, "DELTA_BINARY_PACKED"),
        }
        table = pa.table(data.cast(schema))
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
            **encodings,
        )
        return sink.getvalue().to_pybytes()

    def flush_buffer(
        batches: list[pa.RecordBatch], schema: pa.Schema
    ) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        batches.clear()
        partition_ids = combined.column(0).to_numpy()
        data = combined.remove_column(0)
        order = np.argsort(partition_ids, kind="stable")
        destinations, starts = np.unique(partition_ids[order], return_index=True)
        blobs = [
            serialize_batch(data.take(row_indices), schema)
            for row_indices in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {"destination": destinations, "parcel": pa.array(blobs, pa.binary())}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in filter(len, batches):
            schema = batch.schema.remove(0)
            buffer.append(encode_strings(batch))
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield flush_buffer(buffer, schema)
                buffer_bytes = 0
        if buffer:
            yield flush_buffer(buffer, schema)

    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    long_cols = [name for name, dtype in rows.dtypes if dtype == "bigint"]
    with_destination = rows.select(destination.cast("int").alias("_destination"), "*")
    return with_destination.mapInArrow(pack_partition, "destination INT, parcel BINARY")


def unpack_rows(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the Parquet blobs into rows without a shuffle."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["parcel"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(blob.as_buffer())
                ).iter_batches(use_threads=False)

    return packed_df.mapInArrow(unpack_partition, schema.toNullable())


def sum_with_packed_shuffle(
    rows: DataFrame, keys: Sequence[str], destination: Column, tasks: int
) -> DataFrame:
    """Sum the non-key columns, which must be longs, by key. Equal keys must share a destination below ``tasks``."""
    keys, columns = list(keys), rows.columns
    value_cols = [name for name in columns if name not in keys]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            pq.ParquetFile(pa.BufferReader(blob.as_buffer()))
            for batch in batches
            for blob in batch["parcel"]
        )
        if tables := [file.read(use_threads=False) for file in files]:
            groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in value_cols])
            yield from sums.rename_columns(
                {f"{name}_sum": name for name in value_cols}
            ).select(columns).to_batches()

    return (
        pack_rows(rows, destination)
        .repartitionById(tasks, "destination")
        .mapInArrow(sum_partition, rows.schema.toNullable())
    )


def lookup_with_packed_shuffle(
    rows: DataFrame, table: DataFrame, key: str, destination: Column, tasks: int
) -> DataFrame:
    """Perform a null-safe left join on an integer key. Equal keys must share a destination below ``tasks``.

    Each task holds its partition of the lookup table in memory and streams the left side one blob at a time.
    """
    schema = StructType([*rows.schema, *table.drop(key).schema]).toNullable()
    output_cols = schema.names
    lookup_schema = to_arrow_schema(table.schema)

    def join_batch(
        batch: pa.RecordBatch, lookup_keys: np.ndarray, lookup_values: pa.Table
    ) -> pa.Table:
        """Join one batch. ``lookup_values`` must align with the sorted ``lookup_keys``, with null-key rows last."""
        probe_keys = batch[key].fill_null(0).to_numpy()
        is_null = batch[key].is_null().to_numpy(zero_copy_only=False)
        starts = np.where(
            is_null, len(lookup_keys), lookup_keys.searchsorted(probe_keys, "left")
        )
        stops = np.where(
            is_null, len(lookup_values), lookup_keys.searchsorted(probe_keys, "right")
        )
        repeats = np.maximum(stops - starts, 1)
        left_idx = np.repeat(np.arange(len(batch)), repeats)
        right_idx = pa.array(
            (stops - repeats.cumsum())[left_idx] + np.arange(len(left_idx)),
            mask=(starts == stops)[left_idx],
        )
        return pa.table(
            [*batch.take(left_idx).columns, *lookup_values.take(right_idx).columns],
            output_cols,
        )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = lookup_schema.empty_table()
        tagged_blobs = (
            pair for batch in batches for pair in zip(batch["of_rows"], batch["parcel"])
        )
        for is_left_side, group in groupby(tagged_blobs, lambda pair: pair[0].as_py()):
            files = (
                pq.ParquetFile(pa.BufferReader(blob.as_buffer())) for _, blob in group
            )
            if is_left_side:
                lookup_keys = lookup[key].drop_null().to_numpy()
                lookup_values = lookup.drop_columns(key)
                for batch in (
                    batch
                    for file in files
                    for batch in file.iter_batches(use_threads=False)
                ):
                    yield from join_batch(
                        batch, lookup_keys, lookup_values
                    ).to_batches()
            else:
                lookup = (
                    pa.concat_tables(file.read(use_threads=False) for file in files)
                    .combine_chunks()
                    .sort_by(key)
                )

    packed_lookup = pack_rows(table, destination).withColumn("of_rows", F.lit(False))
    packed_rows = pack_rows(rows, destination).withColumn("of_rows", F.lit(True))
    shuffled = packed_lookup.union(packed_rows).repartitionById(tasks, "destination")
    return shuffled.sortWithinPartitions("of_rows").mapInArrow(join_partition, schema)
