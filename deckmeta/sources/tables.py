"""Readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from deckmeta.schemas import INPUT_SCHEMAS
from deckmeta.sources.folder import Folder
from deckmeta.sources.staging_area import STAGED_INPUTS, StagingArea


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet`` with its declared schema, falling back to the folder's staging area."""
    folder = Folder(spark, input_dir)
    if (
        name in STAGED_INPUTS
        and not folder.has(f"{name}.parquet")
        and (staging := StagingArea.current(folder)).exists
    ):
        return staging.input_table(name)
    return folder.read(f"{name}.parquet", INPUT_SCHEMAS[name])


def read_for_parsing(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table of raw pages or files with enough partitions to parse them in parallel.

    Markup compresses so well that a daily crawl can produce fewer input splits than cores. Repartition by the unique
    first column only if at least half the cores would be idle; larger tables are parsed without a shuffle.
    """
    df = read_table(spark, input_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
