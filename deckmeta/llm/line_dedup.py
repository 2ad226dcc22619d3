"""Corpus-wide line deduplication, by exact match or edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import bind, fingerprint
from deckmeta.llm.edit_join import EditBudget, find_near_duplicate_lines
from deckmeta.llm.frames import (
    unpack_documents,
    pack_documents,
    settle,
    with_non_inlined_columns,
)
from deckmeta.llm.words import has_word, split_lines
from deckmeta.operators.relational import lookup_join, union_all


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 10
) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines, ordered by document id and line number.

    Adds ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``kept_text``. Lines are compared against the
    input, so a removed line can still match later ones. Two lines may differ by one edit per ``chars_per_edit``
    characters of the shorter one, up to ``max_edits``. Lines without any words are always kept.

    Null text stays null and, like empty text, counts as one blank line. Different texts with the same id are ordered
    deterministically by hash. Rows with the same id and text are treated as one document and keep the same lines.
    """
    documents = pack_documents(docs)
    lines = documents.select(
        "doc_key", F.posexplode(split_lines("text")).alias("number", "line")
    )
    lines = lines.filter(has_word(F.col("line"))).select(
        "line", F.struct("doc_key", "number").alias("place")
    )
    near_duplicates = (
        [find_near_duplicate_lines(lines, EditBudget(max_edits, chars_per_edit))]
        if max_edits
        else []
    )

    occurrences = settle(lines.withColumn("line", fingerprint(F.col("line"))))
    duplicates = union_all([_find_duplicate_occurrences(occurrences), *near_duplicates])
    removals = duplicates.groupBy(F.col("place.doc_key").alias("doc_key")).agg(
        F.sort_array(F.collect_set("place.number")).alias("numbers")
    )

    kept_text = F.when(F.col("numbers").isNull(), F.col("text")).otherwise(
        bind(split_lines("text"), _join_kept_lines)
    )
    deduplicated = with_non_inlined_columns(
        documents.join(settle(removals), "doc_key", "left"),
        n_lines=F.size(split_lines("text")).cast("long"),
        removed_lines=F.coalesce("numbers", F.array()),
        kept_text=kept_text,
    )
    return unpack_documents(deduplicated, "n_lines", "removed_lines", "kept_text")


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the ``place`` of every occurrence of a line except the first."""
    line_stats = occurrences.groupBy("line").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        occurrences, line_stats.filter(F.col("copies") > 1), ["line"]
    )
    return duplicates.filter(F.col("place") != F.col("first")).select("place")


def _join_kept_lines(lines: Column) -> Column:
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col("numbers")
    )
    return F.array_join(
        F.transform(kept_indices, lambda line_idx: F.get(lines, line_idx)), "\n"
    )
