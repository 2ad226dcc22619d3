"""Metrics collected during a write, so that reporting them needs no extra scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def measure(
    rows: DataFrame, write: Callable[[DataFrame], object], **aggregates: Column
) -> tuple[object, dict]:
    """Call ``write`` on the rows. Return its result and the metrics: the ``rows`` count and the named aggregates."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    result = write(rows.observe(observation, F.count("*").alias("rows"), *metric_exprs))
    return result, observation.get
