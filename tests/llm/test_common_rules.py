"""Contract tests for how all document operators handle edge-case input."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from deckmeta.llm.decision_list import Condition, DecisionList
from deckmeta.llm.decontamination import find_benchmark_items
from deckmeta.llm.frames import settle
from deckmeta.llm.language_id import identify_languages, train_language_model
from deckmeta.llm.line_dedup import remove_repeated_lines
from deckmeta.llm.minhash import group_similar_documents
from deckmeta.llm.piece_coding import encode_pieces
from deckmeta.llm.piece_vocabulary import Vocabulary
from deckmeta.llm.quality_rules import evaluate_quality
from deckmeta.llm.secret_scan import scan_secrets
from deckmeta.llm.simhash import group_near_duplicates
from deckmeta.llm.substring_dedup import remove_repeated_passages
from deckmeta.llm.suffix_dedup import remove_long_repeats
from deckmeta.sources.folder import run_concurrently
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, generate_text, table


def with_languages(docs):
    examples_df = table(
        docs.sparkSession, [("some words", "en")], "text string, lang string"
    )
    return identify_languages(docs, train_language_model(examples_df))


def with_benchmark_items(docs):
    return find_benchmark_items(
        docs,
        table(
            docs.sparkSession, [(1, generate_text(1, 9))], "item_id long, text string"
        ),
    )


OPERATORS = {
    "quality": lambda docs: evaluate_quality(
        docs, DecisionList(((Condition("digit_share", True, 0.5),),))
    ),
    "passages": remove_repeated_passages,
    "secrets": lambda docs: scan_secrets(docs, owner="doc_id", repository="doc_id"),
    "long repeats": remove_long_repeats,
    "simhash": group_near_duplicates,
    "minhash": group_similar_documents,
    "pieces": lambda docs: encode_pieces(
        docs, Vocabulary({" ": 256}, {" ": -1.5}, range(256), by_merges=False)
    ),
    "languages": with_languages,
    "lines": remove_repeated_lines,
    "benchmark": with_benchmark_items,
}

INTERNAL_COLUMN_NAMES = [
    "doc_key",
    "carried",
    "hashes",
    "spans",
    "words",
    "line",
    "found",
    "numbers",
    "column_0",
    "a.b `c`",
]
OUTPUT_COLUMN_NAMES = [
    "n_words",
    "KEPT",
    "n_removed",
    "secrets",
    "fingerprint",
    "n_tokens",
    "score",
    "kept_text",
    "items",
]


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, [])).collect() == []


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, operator):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 60_000))]
    extra_columns = [
        F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    ]
    result_df = operator(
        table(spark, rows).select(
            "*", *extra_columns, F.lit(0).alias("text"), F.lit("").alias("DOC_ID")
        )
    )

    actual = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    assert all(row[name] == name for row in actual for name in INTERNAL_COLUMN_NAMES)
    assert any(
        name not in result_df.columns or actual[0][name] != name
        for name in OUTPUT_COLUMN_NAMES
    )


def test_concurrent_settle_calls_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    tasks = [
        partial(settle, spark.range(10**exponent).repartition(2))
        for exponent in range(1, 7)
    ]
    assert run_concurrently(spark, *tasks)[0].count() == 10
    assert spark.conf.getAll == original_conf
