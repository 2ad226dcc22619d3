"""Test pivot selection, one-edit pairs and spelling variant groups against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deckmeta.llm.pivotal_join import choose_pivots, find_one_edit_pairs
from deckmeta.llm.spelling import group_spelling_variants, extract_word_occurrences
from tests.llm.corpora import apply_random_edits, sort_rows, generate_text, table


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[mismatch_index + 1 :]
        == shorter[mismatch_index + (len(shorter) == len(longer)) :]
    )


def reference_corrections(occurrences):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and len(word) >= 6 and n >= 5
    }
    neighbors = {
        word: [candidate for candidate in counts if is_within_one_edit(word, candidate)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 5 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def make_occurrences_df(spark, words):
    return table(spark, [(word,) for word in words], "word string")


@given(
    st.dictionaries(st.integers(0, 12), st.integers(0, 9), min_size=5),
    st.integers(1, 3),
)
def test_pivots_are_minimum_weight_disjoint_bigrams(weights, n_pivots):
    positions = sorted(weights)
    disjoint_subsets = [
        subset
        for subset in combinations(positions, n_pivots)
        if all(b - a > 1 for a, b in pairwise(subset))
    ]
    pivots = choose_pivots(
        positions, [weights[position] for position in positions], n_pivots
    )
    assert pivots in disjoint_subsets
    assert sum(map(weights.get, pivots)) == min(
        sum(map(weights.get, subset)) for subset in disjoint_subsets
    )


@pytest.mark.parametrize("max_key_words", [2, 10_000])
def test_one_edit_pairs_match_brute_force(spark, max_key_words):
    """A two-letter alphabet produces hot join keys and tied bigram weights; the other words are synthetic misspellings."""
    binary_words = [
        "".join(letters)
        for length in range(4, 9)
        for letters in product("ab", repeat=length)
    ]
    base_words = [
        *generate_text(1, 150).split(),
        "a🙂b\nc𝒳d",
        "z" * 40,
        generate_text(2, 400).replace(" ", ""),
    ]
    variants = [
        apply_random_edits(word, n_edits, seed)
        for word in base_words
        for seed, n_edits in enumerate([0, 1, 1, 1, 2])
    ]
    words = sorted(word for word in {*binary_words, *variants} if len(word) >= 4)
    results = find_one_edit_pairs(
        make_occurrences_df(spark, words), max_key_words
    ).collect()
    assert sort_rows(results) == sort_rows(
        pair for pair in combinations(words, 2) if is_within_one_edit(*pair)
    )


def test_resolves_correction_chains_and_ties(spark):
    chain_counts = {
        "colour": 5,
        "colours": 25,
        "dolours": 125,
        "dolourss": 625,
        "dolourssy": 3125,
    }
    tie_counts = {"markét": 6, "market": 30, "markÿt": 30}
    boundary_counts = {
        "weather": 6,
        "feather": 29,
        "leather": 4,
        "eather": 5,
        "ather": 900,
        "": 9,
        None: 9,
    }
    long_word_counts = {"ab" * 20_000: 25, "ab" * 20_000 + "c": 5}
    words = list(
        Counter(
            chain_counts | tie_counts | boundary_counts | long_word_counts
        ).elements()
    )
    conflicting_columns = [
        F.lit(0).alias(name) for name in ("word", "n", "form", "key", "other")
    ]
    results = group_spelling_variants(
        make_occurrences_df(spark, words).select("*", *conflicting_columns)
    ).collect()

    assert sort_rows(results) == sort_rows(reference_corrections(words))
    results_by_word = {row.word: row[1:] for row in results}
    assert results_by_word["colour"] == ("colours", "dolourssy", 5, 1, 25)
    assert results_by_word["markét"] == ("market", "market", 6, 2, 30)
    assert results_by_word["weather"] == (None, "weather", 6, 2, None)


def test_variant_groups_match_brute_force_on_skewed_vocabulary(spark):
    vocabulary = sorted(
        set(generate_text(3, 1500, syllables=("ka", "ko", "k", "la", "lo")).split())
    )
    words = random.Random(0).choices(
        vocabulary, [1 / (1 + rank % 60) for rank in range(len(vocabulary))], k=30_000
    )
    results = group_spelling_variants(make_occurrences_df(spark, words)).collect()
    assert sort_rows(results) == sort_rows(reference_corrections(words))
    assert any(row.form not in (None, row.root) for row in results)


def test_word_extraction_keeps_latin_letters_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉTÉ d'Or x×y2Łódź"),
        (None, "Ab"),
        (None, "Ab"),
        (2, None),
        (3, ""),
        (4, "Q" * 200_000),
    ]
    occurrences_df = extract_word_occurrences(
        table(spark, rows).select("*", F.lit(0).alias("word"), F.lit(0).alias("text"))
    )
    expected = (
        [(1, word) for word in ("ÉtÉ", "d", "or", "x×y", "ód")]
        + [(None, "ab")] * 2
        + [(4, "q" * 200_000)]
    )
    assert sort_rows(occurrences_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_words(spark):
    assert (
        group_spelling_variants(extract_word_occurrences(table(spark, []))).collect()
        == []
    )
