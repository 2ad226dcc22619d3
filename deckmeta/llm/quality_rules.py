"""Classify document quality with interpretable rules learned from labels. No Python runs on the executors."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.llm.decision_list import DecisionList, learn_decision_list
from deckmeta.llm.frames import (
    unpack_documents,
    pack_documents,
    select_and_cast,
    settle,
)
from deckmeta.llm.text_statistics import COUNT_COLUMNS, RATIO_COLUMNS, with_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_FEATURES = ("n_words", *RATIO_COLUMNS)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = 20_000
) -> DecisionList:
    """Learn rules that reject low-quality documents not caught by the base thresholds.

    ``labels`` has columns ``doc_id`` and ``quality`` (0 for bad, 1 for good). Null ids and labels are ignored, and the
    minimum label is used when an id has several. The rules are fitted on at most ``max_labelled_rows`` labelled
    documents, sampled by id hash, which also bounds the data that is broadcast and collected. Unless both classes are
    present, the decision list is empty and accepts every document.
    """
    documents = pack_documents(docs).select("doc_id", "text")
    valid_labels = (
        select_and_cast(labels, doc_id="long", quality="int")
        .dropna()
        .join(documents, "doc_id", "left_semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    sampled_labels = settle(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled_rows)
    )
    examples = with_statistics(
        documents.join(F.broadcast(sampled_labels), "doc_id")
    ).filter(~_fails_base_thresholds())
    training_df = (
        examples.select("doc_id", "bad", *_FEATURES)
        .orderBy("doc_id", *_FEATURES)
        .limit(max_labelled_rows)
    )
    training_matrix = np.array(training_df.collect(), float).reshape(
        -1, len(training_df.columns)
    )
    return learn_decision_list(
        _FEATURES, training_matrix[:, 2:], training_matrix[:, 1] == 1
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Apply the base thresholds and learned rules to every document, in a single pass without a shuffle.

    Adds the ``with_statistics`` columns, ``base_failed`` (fewer than 50 words, or over half of them in repeated
    windows), ``rule`` (the description of the first rule that rejects the document, or null) and ``kept``.

    A null or empty text has no words and fails the base thresholds. A value equal to a threshold passes. Rows are
    evaluated independently, so ids may be null or duplicated.
    """
    evaluated = with_statistics(pack_documents(docs)).withColumns(
        {"base_failed": _fails_base_thresholds(), "rule": rules.first_rule()}
    )
    passes_checks = ~F.col("base_failed") & F.col("rule").isNull()
    return unpack_documents(
        evaluated.withColumn("kept", passes_checks),
        *COUNT_COLUMNS,
        *RATIO_COLUMNS,
        "base_failed",
        "rule",
        "kept",
    )


def _fails_base_thresholds() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
