"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections import deque
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deckmeta.session import is_local
from deckmeta.sources.folder import Folder, resolve_hadoop_path, run_concurrently


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deckmeta-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named folder under the checkpoint directory."""
    return (
        Folder(spark, get_checkpoint_dir(spark))
        / f"deckmeta-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back. The table is deleted when the application exits.

    Writing to Parquet truncates lineage like a checkpoint. It also allows column pruning and gives the planner
    the actual table size instead of an estimate that grows with every join of an iterative job.
    """
    return _write_scratch(
        rows, new_folder(rows.sparkSession, "scratch").path, partition_by
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


class RollingScratch:
    """Scratch tables for an iterative job, retaining only the latest ``keep`` on disk."""

    def __init__(self, keep: int = 1):
        self._keep, self._paths = keep, deque()

    def hand_over(self, rows: DataFrame, spark: SparkSession) -> DataFrame:
        """Write rows and read them back in the given session, since a streaming micro-batch uses a separate session."""
        return spark.read.schema(self.write(rows).schema).parquet(self._paths[-1])

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize rows, then delete this instance's oldest tables beyond the retention limit."""
        spark = rows.sparkSession
        self._paths.append(new_folder(spark, "scratch").path)
        materialized_df = _write_scratch(rows, self._paths[-1])
        while len(self._paths) > self._keep:
            file_system, hadoop_path = resolve_hadoop_path(spark, self._paths.popleft())
            file_system.delete(hadoop_path, True)
        return materialized_df


def _write_scratch(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
