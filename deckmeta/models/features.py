"""Shared model utilities: the holdout split and decklist feature vectors."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_holdout_flag(df: DataFrame) -> DataFrame:
    """Flag tournaments on every fifth day of the month as ``held_out``. Undated tournaments are never held out."""
    return df.withColumn("held_out", (F.dayofmonth("played_at") % 5).eqNullSafe(0))


def build_card_vector(cards: Column, size: int) -> Column:
    """Build a sparse MLlib vector of copy counts indexed by card id. ``cards`` must be sorted by id.

    The JSON round trip keeps the work in the JVM; MLlib itself only converts dense arrays.
    """
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        cards["card"].alias("indices"),
        cards["copies"].alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))), schema, {"mode": "FAILFAST"}
    )["vector"]


def get_vector_size(indexed_cards: DataFrame) -> int:
    """Return the vector size needed to index every card id."""
    return 1 + indexed_cards.agg(F.coalesce(F.max("card_id"), F.lit(0))).first()[0]
