import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deckmeta.llm import suffix_dedup
from deckmeta.llm.inputs import read_corpus_table
from deckmeta.llm.queries import report_repeated_substrings
from deckmeta.llm.run_index import RunLengthBWTIndex
from deckmeta.llm.suffix_dedup import remove_long_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    sort_rows,
    generate_text,
    table,
)


def reference_removed_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(text), int(removed_mask.sum()), list(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_agree_with_brute_force(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthBWTIndex(texts).matching_statistics(np.arange(len(texts))).tolist()
        == expected
    )


def test_near_duplicate_texts_add_few_bwt_runs():
    text = generate_text(1, 300)
    variants = [apply_random_edits(text, 1, seed).encode() for seed in range(40)]
    assert (
        RunLengthBWTIndex(variants).n_runs < 2 * RunLengthBWTIndex(variants[:1]).n_runs
    )


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(200, 1 << 19), (24, 1 << 12), (24, 60), (1, 100)]
)
def test_matches_brute_force_across_block_sizes(spark, length, block_bytes):
    base_text = generate_text("base", 300)
    boilerplate = generate_text("stock", 12)
    rows = [(i, apply_random_edits(base_text, i, i)) for i in range(8)]
    rows += [
        (
            100 + i,
            f"{generate_text(i, 40)} {boilerplate} {generate_text(i % 50 + 70, 40)}",
        )
        for i in range(60)
    ]
    rows += [
        (200, "ab" * 400),
        (201, "z" * length),
        (202, "y" * (length + 1)),
        (203, "q" * (length - 1)),
    ]
    rows += [
        (204, "q" * (length - 1)),
        (205, generate_text("long", 12_000)[:60_000] + base_text * 3),
        *EDGE_CASE_ROWS,
    ]
    results = remove_long_repeats(table(spark, rows), length, block_bytes).collect()
    assert sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed)),
            bytes(row.kept_bytes),
        )
        for row in results
    ) == sort_rows(reference_removed_spans(rows, length))


def test_boilerplate_and_periodic_text_avoid_row_explosion(spark, monkeypatch):
    row_counts = []
    original_settle = suffix_dedup.settle

    def materialize_and_count(df):
        materialized_df = original_settle(df)
        row_counts.append((materialized_df.columns[-1], materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(suffix_dedup, "settle", materialize_and_count)
    boilerplate = generate_text("boilerplate", 60)[:300]
    rows = [
        (i, f"{generate_text(i, 25)} {boilerplate} {generate_text(f'after {i}', 25)}")
        for i in range(4000)
    ]
    rows += [(-1, "=" * 1_000_000), (-2, generate_text(1, 50) + "-+" * 100_001)]
    results = remove_long_repeats(table(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.n_removed, bytes(row.kept_bytes)) for row in results
    ) == sort_rows(
        (doc_id, n_removed, kept_bytes)
        for doc_id, _, n_removed, _, kept_bytes in reference_removed_spans(rows, 200)
    )
    assert [column for column, _ in row_counts].count("bytes") > 2
    assert (
        max(count for _, count in row_counts) < sum(len(text) for _, text in rows) / 50
    )


def test_query_matches_brute_force(spark, corpus):
    rows = (
        read_corpus_table(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    reference_rows = reference_removed_spans(rows, 200)
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference_rows
    ]
    assert sort_rows(report_repeated_substrings(spark, corpus).collect()) == sort_rows(
        expected
    )
