"""JSON readers and writers for tournaments, cards and sets.

Single-machine scrapers write one pretty-printed file per tournament and one array for the whole catalog.
Both are supported here. The collection jobs use JSON Lines instead, which tasks can write and read in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta import schemas
from deckmeta.sources.arrivals import stream_text_files
from deckmeta.sources.folder import Folder
from deckmeta.sources.json_array import SPLIT_BYTES, read_array_elements
from deckmeta.sources.text_files import read_text_files

# Maps card set fields to their JSON keys in the published set list.
SET_LIST_KEYS = {
    "set_name": "Nom",
    "set_code": "Code",
    "release_date": "Date de sortie",
    "card_total": "Nombre de cartes",
}


def read_tournament_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder with one JSON file per tournament, returning one row per file."""
    return read_text_files(spark, path, ".json")


def read_tournament_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines, treating each line as a file named ``<path>#<number>``."""
    id_suffix = F.format_string("#%019d", F.monotonically_increasing_id())
    return _to_files_schema(spark.read.text(path)).withColumn(
        "file_path", F.concat("file_path", id_suffix)
    )


def read_tournament_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one row per file."""
    return spark.read.schema(schemas.FILES_SCHEMA).parquet(path)


def stream_tournament_files(path: str, layout: str, output: Folder) -> DataFrame:
    """Stream tournament files in any layout. The folder layout keeps its file log in ``arrivals`` under ``output``."""
    if layout == "folder":
        return stream_text_files(path, ".json", output, "arrivals")
    if layout == "lines":
        return _to_files_schema(
            output.spark.readStream.text(path, pathGlobFilter="*.json")
        )
    return output.spark.readStream.schema(schemas.FILES_SCHEMA).parquet(path)


def read_card_array(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read card records from a file containing one JSON array, with ``record_pos`` in array order.

    Each task reads about ``split_bytes``. A non-object element produces a record with null card fields, which is
    quarantined during loading.
    """
    elements = read_array_elements(spark, path, split_bytes)
    cards = elements.select(
        F.col("position").alias("record_pos"),
        F.from_json("element", schemas.CARD_SCHEMA).alias("card"),
    )
    return cards.select("record_pos", "card.*")


def read_card_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read card records from JSON Lines, where each line includes its ``record_pos``."""
    return spark.read.json(path, schemas.CARD_RECORDS_SCHEMA, mode="FAILFAST")


def read_card_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of card records."""
    return spark.read.schema(schemas.CARD_RECORDS_SCHEMA).parquet(path)


TOURNAMENT_READERS = {
    "folder": read_tournament_folder,
    "lines": read_tournament_lines,
    "table": read_tournament_table,
}
CARD_READERS = {
    "array": read_card_array,
    "lines": read_card_lines,
    "table": read_card_table,
}


def write_json_lines(rows: DataFrame, folder: Folder, name: str) -> None:
    """Overwrite ``name`` with the rows as UTF-8 JSON Lines, including null fields."""
    rows.write.json(folder.location(name), mode="overwrite", ignoreNullFields=False)


def write_set_list(set_list: DataFrame, folder: Folder, name: str) -> None:
    """Overwrite the published set list with a single row's ``sets`` column, serialized as a JSON array."""
    renamed_sets = F.transform(
        "sets",
        lambda x: F.struct(
            *(x[field].alias(key) for field, key in SET_LIST_KEYS.items())
        ),
    )
    set_list.select(F.to_json(renamed_sets)).write.mode("overwrite").text(
        folder.location(name)
    )


def _to_files_schema(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source, batch or streaming, to ``schemas.FILES_SCHEMA``."""
    micros = F.unix_micros("_metadata.file_modification_time")
    modified_at = F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path", metadata={}),
        modified_at.alias("modified_at"),
        F.col("value").alias("body"),
    )
