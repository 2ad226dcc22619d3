"""Row-level validation helpers. Validated tables have a ``reason`` column that is null for valid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure_reason(**failure_conditions: Column) -> Column:
    """Build the ``reason`` column: the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    ).alias("reason")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())
