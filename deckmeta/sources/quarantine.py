"""Quarantine invalid input, so that one bad page or file never fails a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmeta.operators.checked import accepted, rejected
from deckmeta.sources.folder import Folder
from deckmeta.sources.scratch import materialize


def quarantine(
    checked: DataFrame, output: Folder, name: str, columns: Sequence[str]
) -> None:
    """Overwrite ``quarantine/<name>`` with the given columns and the ``reason`` of the rejected rows."""
    (output / "quarantine").replace(name, rejected(checked).select(*columns, "reason"))


def screen(
    checked: DataFrame, output: Folder, name: str, columns: Sequence[str]
) -> DataFrame:
    """Quarantine the rejected rows and return the accepted ones, running the checks only once."""
    checked = materialize(checked)
    quarantine(checked, output, name, columns)
    return accepted(checked)
