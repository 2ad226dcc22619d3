"""Streaming source for a directory tree of text files.

Spark's file source skips empty files, nested files and names starting with ``_``. Instead, executors list the tree, and
new or modified files are appended to a *log* of paths, timestamps and sizes. The log is split into size-bounded batches
(*deliveries*), one small Parquet file each, which the stream's offsets track. Each batch reads file contents in place.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.operators.relational import compute_running_offsets
from deckmeta.sources.folder import Folder
from deckmeta.sources.metrics import measure
from deckmeta.sources.scratch import materialize
from deckmeta.sources.text_files import list_files, with_bodies

MAX_BATCH_BYTES = 8 * 2**30

_LOG_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ, size BIGINT"
_ARRIVAL_ORDER = ["modified_at", "file_path"]
# Estimated cost of opening a file, in bytes read. Also caps the number of files per batch.
_FILE_OPEN_COST_BYTES = 2**14


def stream_text_files(
    path: str,
    suffix: str,
    output: Folder,
    log_name: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append new and modified files to the log ``log_name``, and return a stream of all logged files.

    Files arrive ordered by ``modified_at`` and ``file_path``, in batches of about ``batch_bytes``. Late-arriving
    files are still processed, and files deleted before their batch runs are skipped.
    """
    spark = output.spark
    listing = list_files(spark, path).filter(F.col("file_path").endswith(suffix))
    new_files = materialize(
        listing.join(
            output.read_or_empty(log_name, _LOG_SCHEMA), listing.columns, "left_anti"
        )
    )
    offsets = compute_running_offsets(
        new_files, _ARRIVAL_ORDER, F.col("size") + _FILE_OPEN_COST_BYTES
    )
    columns = {
        "size": F.col("size") - _FILE_OPEN_COST_BYTES,
        "delivery": F.floor(F.col("offset") / batch_bytes),
    }
    write = partial(materialize, partition_by="delivery")
    batched_files, metrics = measure(
        offsets.withColumns(columns), write, deliveries=F.collect_set("delivery")
    )
    # Write batches sequentially, since the stream reads the oldest first. An empty batch initializes a new log.
    for batch_id in sorted(metrics["deliveries"]) or (
        [] if output.has(log_name) else [0]
    ):
        output.append(
            log_name,
            batched_files.filter(F.col("delivery") == batch_id)
            .select(*listing.columns)
            .coalesce(1),
        )
    log_stream = (
        spark.readStream.schema(_LOG_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(output.location(log_name))
    )
    return with_bodies(log_stream, path, spark.sparkContext.defaultParallelism)
