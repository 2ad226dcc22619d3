import duckdb
import numpy as np
import pytest

from deckmeta.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from deckmeta.llm.rolling_hash import RollingHash
from deckmeta.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, generate_text, table


def reference_kept_words(rows, window):
    def extract_ngrams(text):
        words = (text or "").encode().split()
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    for doc_id, text in rows:
        earlier_ngrams = {
            ngram
            for other_id, other_text in rows
            if None not in (other_id, doc_id) and other_id < doc_id
            for ngram in extract_ngrams(other_text)
        }
        removed_positions = {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if ngram in earlier_ngrams
            for offset in range(window)
        }
        words = (text or "").encode().split()
        yield doc_id, len(words), sorted(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force(spark, window):
    shared_passage = generate_text("shared", 20)
    rows = [(i, generate_text(i, 60, syllables="ab")) for i in range(20)]
    rows += [
        (200 - i, f"{generate_text(i, i)}\n{shared_passage}\t {generate_text(-i, 5)}")
        for i in range(30)
    ]
    rows += [
        (300, f"{shared_passage} " * 50),
        (-(2**63), "go " * 500),
        (2**63 - 1, "go " * 30),
        *EDGE_CASE_ROWS,
    ]
    results = remove_repeated_passages(table(spark, rows), window).collect()
    removed_positions = [
        [position for span in row.removed for position in range(*span)]
        for row in results
    ]
    assert sort_rows(
        (row.doc_id, row.n_words, positions, row.kept_text.encode().split())
        for row, positions in zip(results, removed_positions)
    ) == sort_rows(reference_kept_words(rows, window))
    assert [row.n_removed for row in results] == list(map(len, removed_positions))


def test_merges_adjacent_windows_and_preserves_whitespace(spark):
    docs_df = table(
        spark, [(1, "a b c"), (2, "d e f"), (3, "x\n a  b c d\ne f\ty a b c")]
    )
    row = remove_repeated_passages(docs_df, window=3).filter("doc_id = 3").first()
    assert (row.removed, row.kept_text) == ([(1, 7), (8, 11)], "x\n \ty ")


def test_rolling_hashes_depend_on_content_not_position():
    symbols = np.array([5, 6, 7, 9, 5, 6, 7, 7, 6, 5], np.uint64)
    hashes = RollingHash().windows(symbols, 3)
    assert (
        hashes[0]
        == hashes[4]
        == RollingHash().stretches(symbols, np.array([4]), np.array([7]))[0]
    )
    assert len(set(hashes)) == len(hashes) - 1


def test_query_matches_sql_reference(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = connection.sql(REPEATED_PASSAGES_SQL).fetchall()
    assert any(n_removed for _, _, n_removed, *_ in expected)
    assert sort_rows(repeated_passages(spark, corpus).collect()) == sort_rows(expected)
