"""DataFrame helpers for normalizing operator inputs and outputs and checkpointing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.sources.scratch import materialize

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()
_saved_conf_values = WeakKeyDictionary()


def select_and_cast(rows: DataFrame, **types: str) -> DataFrame:
    """Select the named columns and cast them to the given types. For duplicate column names, use the first."""
    renamed, columns_by_name = _rename_by_position(rows)
    return renamed.select(
        *(
            columns_by_name[name].cast(data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Convert documents to the operators' internal schema: ``doc_id``, ``text``, ``doc_key`` and ``carried``.

    ``doc_key`` sorts in id order, is never null and distinguishes different texts with the same id, so it serves as the
    join key for results. ``carried`` holds the passthrough columns in a struct to avoid collisions with internal names.
    """
    renamed, columns_by_name = _rename_by_position(docs)
    doc_id = columns_by_name["doc_id"].cast("long")
    text = columns_by_name["text"].cast("string")
    unique_columns = {}
    for name in columns_by_name:
        unique_columns.setdefault(name.lower(), columns_by_name[name].alias(name))
    return renamed.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct(
            F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("id"),
            F.xxhash64(text).alias("text_hash"),
        ).alias("doc_key"),
        F.struct(
            *(
                column
                for name, column in unique_columns.items()
                if name not in ("doc_id", "text")
            )
        ).alias("carried"),
    )


def unpack_documents(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Reverse ``pack_documents``, returning the caller's columns followed by ``added_columns``."""
    passthrough_columns = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        "doc_id",
        "text",
        *(F.col("carried")[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row regardless of downstream use."""
    return rows.select("*", F.inline(F.array(struct)))


def with_non_inlined_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer will not inline into downstream filters or lambdas."""
    return with_struct_fields(
        rows, F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared checkpoint directory and let Spark clean up the upstream shuffle files.

    By default those files remain until they are garbage collected, so a multi-step job needs disk space for all of its
    shuffles at once. The session's original setting is restored afterwards.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last thread sharing the session exits the context."""
    with _CONF_LOCK:
        _saved_conf_values.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CONF_LOCK:
            if (previous_value := _saved_conf_values[spark].pop()) is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _rename_by_position(rows: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Rename columns by position, so that duplicate names and special characters cause no ambiguity."""
    names = rows.columns
    renamed = rows.toDF(*(f"column_{position}" for position in range(len(names))))
    return renamed, {name: F.col(f"column_{names.index(name)}") for name in names}
