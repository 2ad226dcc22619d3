"""Run streaming queries over the available data and backfill them from static tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.sources.folder import Folder, resolve_hadoop_path
from deckmeta.sources.scratch import new_folder


def run_available_batches(
    stream_df: DataFrame,
    output: Folder,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Resume from the ``progress/<name>`` checkpoint, call ``write_batch`` on each available micro-batch, then return."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", output.location(f"progress/{name}")
    )
    writer.foreachBatch(write_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], None],
    arrival: str | None = None,
    batch_count: int = 3,
) -> None:
    """Backfill a streaming job by replaying a table in batches, running the job once per nonempty batch.

    Batches are consecutive ranges of the ``arrival`` time column. If it is not given, rows are hash-partitioned.
    """
    spark = df.sparkSession
    if arrival:
        boundaries = df.agg(
            F.percentile_approx(
                arrival, [i / batch_count for i in range(1, batch_count + 1)]
            )
        ).scalar()
        preceding_boundaries = F.filter(
            "cuts", lambda boundary: boundary < F.col(arrival)
        )
        batched_df = (
            df.withColumn("cuts", boundaries)
            .withColumn("delivery", F.size(preceding_boundaries))
            .drop("cuts")
        )
    else:
        batched_df = df.withColumn(
            "delivery", F.pmod(F.xxhash64(*df.columns), F.lit(batch_count))
        )
    folder = new_folder(spark, "replay")
    batched_df.write.partitionBy("delivery").parquet(folder.path)
    file_system, root = resolve_hadoop_path(spark, folder.path)
    file_system.deleteOnExit(root)

    for batch_index in range(batch_count):
        if folder.has(f"delivery={batch_index}"):
            if not file_system.rename(
                root.suffix(f"/delivery={batch_index}"),
                root.suffix(f"/arrived-{batch_index}"),
            ):
                raise OSError(
                    f"Could not deliver batch {batch_index} in {folder.path}."
                )
            job(
                spark.readStream.schema(df.schema).parquet(folder.location("arrived-*"))
            )
