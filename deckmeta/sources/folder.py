"""A folder of named tables on any Hadoop-compatible file system."""

import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deckmeta.sources.metrics import measure

_log = logging.getLogger(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class Folder:
    """A directory of named tables. Jobs write only to its children and never overwrite the directory itself."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.location(name))

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.location(name))
        return file_system.exists(hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        file_system, hadoop_path = resolve_hadoop_path(
            self.spark, self.location(pattern)
        )
        return [
            status.getPath().toString()
            for status in file_system.globStatus(hadoop_path) or ()
        ]

    def names(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.location(name))
        return (
            [
                status.getPath().getName()
                for status in file_system.listStatus(hadoop_path)
            ]
            if self.has(name)
            else []
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.location(name))
        return file_system.getContentSummary(hadoop_path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.location(name))
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small file unless it already exists. Return whether it was created."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.location(name))
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        created = not file_system.exists(hadoop_path) and file_system.rename(
            temp_path, hadoop_path
        )
        if not created:
            file_system.delete(temp_path, False)
        return created

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.location(name))
        file_system.createNewFile(hadoop_path)

    def read(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .format(file_format)
            .load(self.location(name))
            .drop("run")
        )

    def read_or_empty(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet, as on a job's first run."""
        return (
            self.read(name, schema, file_format)
            if self.has(name)
            else empty_table(self.spark, schema)
        )

    def new_run(self, name: str) -> str:
        """Return a unique name for a new partition of an append-only table.

        Spark's append mode is unsafe here: it would also commit files that a killed job left in the table's
        ``_temporary`` directory, duplicating the rows that the restarted job has just rewritten.
        """
        return f"{name}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def append(self, name: str, df: DataFrame) -> None:
        self.replace(self.new_run(name), df)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame over the written data."""

        def write(output_df: DataFrame) -> None:
            output_df.write.mode("overwrite").parquet(
                self.location(name), compression="zstd"
            )

        if _log.isEnabledFor(logging.INFO):
            _, metrics = measure(df, write)
            _log.info("Wrote %d rows to %s.", metrics["rows"], self.location(name))
        else:
            write(df)
        return self.read(name, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return DataFrames over the written data."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
