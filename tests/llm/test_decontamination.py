from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deckmeta.llm.decontamination import find_benchmark_items
from deckmeta.llm.edit_distance import SearchPattern
from deckmeta.llm.inputs import read_corpus_table
from deckmeta.llm.queries import report_benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edit_distance,
    apply_random_edits,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, max_examples=500)
@given(st.text("ab🙂", min_size=1, max_size=80), st.text("abc🙂", max_size=100))
def test_bit_parallel_search_matches_reference(pattern, text):
    assert SearchPattern(pattern).distance_within(text) == edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize(
    ("error_rate", "block_characters"), [(0.0, 10_000), (0.08, 10_000), (0.2, 100)]
)
def test_matches_brute_force_for_any_block_size(spark, error_rate, block_characters):
    items = [
        (i, generate_text(i, 6 + 2 * i, syllables=("ab", "ba", "c"))) for i in range(4)
    ]
    rows = [
        (
            i,
            generate_text(-i, i % 3)
            + apply_random_edits(items[i % 4][1], i // 6, i)
            + generate_text(99, i % 2),
        )
        for i in range(80)
    ]
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    actual = find_benchmark_items(
        table(spark, rows + EDGE_CASE_ROWS), benchmark_df, error_rate, block_characters
    ).collect()
    assert {row.contaminated for row in actual} == {True, False}
    for row in actual:
        text = " ".join((row.text or "").split())
        distances = [
            (item_id, edit_distance(item, text, anywhere=True), len(item))
            for item_id, item in items
        ]
        expected = [
            (item_id, edits)
            for item_id, edits, length in distances
            if edits <= error_rate * length
        ]
        assert (row["items"], row.contaminated) == (expected, bool(expected))


def test_handles_edge_case_benchmark_items(spark):
    question = "Which river runs through the made-up town?"
    items = [
        (1, question),
        (1, question),
        (2, question.upper()),
        (None, question),
        (3, None),
        (4, " "),
        (5, "river"),
    ]
    docs_df = table(
        spark,
        [
            (1, "Q: which  river\n\truns through the made-up town? A: none"),
            (2, "A river."),
        ],
    )
    actual = (
        find_benchmark_items(docs_df, table(spark, items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["items"] for row in actual] == [
        [(None, 0), (1, 0), (2, 0), (5, 0)],
        [(5, 0)],
    ]
    assert not any(
        row.contaminated
        for row in find_benchmark_items(
            docs_df, table(spark, [], ITEMS_SCHEMA)
        ).collect()
    )


def test_edit_budget_scales_with_item_length(spark):
    sentence = "q: what is 17 * 23? say it"
    items = [
        (length, sentence[:length].strip()) for length in range(1, len(sentence) + 1)
    ]
    texts = [
        apply_random_edits(item, edits, length)
        for (length, item), edits in product(items, range(3))
    ]
    for row in find_benchmark_items(
        table(spark, list(enumerate(texts))), table(spark, items, ITEMS_SCHEMA)
    ).collect():
        text = " ".join(row.text.split())
        distances = [
            (item_id, edit_distance(item, text, anywhere=True), len(item))
            for item_id, item in items
        ]
        assert row["items"] == [
            (item_id, edits)
            for item_id, edits, length in distances
            if edits <= 0.08 * length
        ]


def test_large_benchmark_uses_single_scan(spark, monkeypatch):
    benchmark_df = spark.range(40_000).selectExpr(
        "id AS item_id", "sha2(string(id), 512) AS text"
    )
    docs_df = benchmark_df.filter("item_id % 10000 = 7").selectExpr(
        "item_id AS doc_id", "overlay(text, 'xyz', 40, 2) AS text"
    )
    scans, map_in_arrow = [], type(docs_df).mapInArrow
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda *args: scans.append(1) or map_in_arrow(*args),
    )
    actual = dict(
        find_benchmark_items(docs_df, benchmark_df).select("doc_id", "items").collect()
    )
    assert actual == {item_id: [(item_id, 3)] for item_id in range(7, 40_000, 10_000)}
    assert len(scans) == 1


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    docs, items = (
        read_corpus_table(spark, corpus, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: [item.item_id for item in items if item.text in doc.text]
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            report_benchmark_contamination(spark, corpus)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
