import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deckmeta.llm import edit_join
from deckmeta.llm.edit_distance import banded_distance, banded_distances
from deckmeta.llm.edit_join import EditBudget, find_near_duplicate_lines
from deckmeta.llm.inputs import read_corpus_table
from deckmeta.llm.line_dedup import remove_repeated_lines
from deckmeta.llm.queries import report_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edit_distance,
    apply_random_edits,
    sort_rows,
    generate_text,
    table,
)


def is_variant(left, right, budget):
    limit = min(budget.max_edits, min(len(left), len(right)) // budget.chars_per_edit)
    return bool(banded_distance(left, right, limit))


@settings(deadline=None, max_examples=1000)
@given(st.text("ab🙂", max_size=12), st.text("ab🙂", max_size=12), st.integers(0, 5))
def test_banded_distance_matches_reference(left, right, limit):
    distance = edit_distance(left, right)
    assert banded_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@pytest.mark.parametrize("limit", range(5))
def test_vectorized_banded_distances_match_reference(limit):
    short_strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("a\0🙂", repeat=length)
    ]
    pairs = [
        *product(short_strings, repeat=2),
        *(
            (
                generate_text(n, n % 9),
                apply_random_edits(generate_text(n, n % 9), n % 7, n),
            )
            for n in range(900)
        ),
    ]
    expected = [min(edit_distance(left, right), limit + 1) for left, right in pairs]
    assert banded_distances(*zip(*pairs), limit).tolist() == expected
    assert banded_distances([], [], limit).tolist() == []


@pytest.mark.parametrize(
    ("budget", "max_key_lines"),
    [((1, 1), 4096), ((2, 10), 4096), ((2, 1), 3), ((3, 2), 4096)],
)
def test_join_finds_all_near_duplicates_for_any_line_length_and_key_split(
    spark, budget, max_key_lines
):
    lines = [
        apply_random_edits(generate_text(i % 40, 1 + i % 5), i % 7, i)
        for i in range(280)
    ]
    lines += [
        "",
        "a",
        "b",
        "ab",
        "ba",
        "abc",
        "aaaa",
        "aaaaaa",
        "abababab",
        "babababa",
        "\0\0\0",
        "\0\0\0\0",
    ]
    pairs = combinations(dict.fromkeys(lines), 2)
    expected = {
        lines.index(later)
        for earlier, later in pairs
        if is_variant(earlier, later, EditBudget(*budget))
    }
    lines_df = table(
        spark, list(enumerate([*lines, *lines, None])), "place int, line string"
    )
    actual = find_near_duplicate_lines(
        lines_df, EditBudget(*budget), max_key_lines
    ).collect()
    assert sorted(row.place for row in actual) == sorted(expected)


def test_templated_lines_produce_few_candidate_pairs(spark, monkeypatch):
    match_counts = []
    original_candidates = edit_join._candidates

    def candidates_spy(later_df, earlier_df, max_edits):
        match_counts.append(
            later_df.select("key", "part")
            .join(earlier_df.select("key", "part"), ["key", "part"])
            .count()
        )
        return original_candidates(later_df, earlier_df, max_edits)

    monkeypatch.setattr(edit_join, "_candidates", candidates_spy)
    order_numbers = random.Random(0).sample(range(10**9), 4000)
    lines = [
        (position, f"Your order number {number} has been sent to you")
        for position, number in enumerate(order_numbers)
    ]
    lines_df = table(spark, lines, "place int, line string")
    actual = find_near_duplicate_lines(lines_df, EditBudget()).collect()
    pairs_df = table(
        spark, list(enumerate(map(str, order_numbers))), "place int, number string"
    )
    pairs_df = pairs_df.crossJoin(pairs_df.toDF("earlier", "other"))
    pairs_df = pairs_df.filter("earlier < place AND levenshtein(number, other, 2) > 0")
    assert actual and sort_rows(actual) == sort_rows(
        pairs_df.select("place").distinct().collect()
    )
    assert sum(match_counts) < 100 * len(lines)


@pytest.mark.parametrize(("max_key_lines", "growth"), [(4096, 4), (20, 16)])
def test_multi_pass_join_finds_all_lines_with_earlier_near_duplicate(
    spark, max_key_lines, growth
):
    lines = [f"Viewed {i * 7919 % 100_003} times since it was made" for i in range(150)]
    lines += [
        apply_random_edits(generate_text(i % 3, 4), i % 6, i) for i in range(60)
    ] + lines[:9]
    distinct_lines = list(dict.fromkeys(lines))
    expected = {
        lines.index(b)
        for a, b in combinations(distinct_lines, 2)
        if banded_distance(a, b, 2)
    }
    lines_df = table(spark, [*enumerate(lines), (-1, None)], "place int, line string")
    actual = find_near_duplicate_lines(
        lines_df, EditBudget(2, 1), max_key_lines, growth
    ).collect()
    assert 0 < len(expected) < len(distinct_lines) - 20
    assert sorted(row.place for row in actual) == sorted(expected)


def test_mutually_similar_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = edit_join._verified

    def verified_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(edit_join, "_verified", verified_spy)
    rows = [
        (i, f"The sign of the day is {chr(0x4E00 + i)}, as always") for i in range(3000)
    ]
    assert (
        find_near_duplicate_lines(
            table(spark, rows, "place int, line string"), EditBudget()
        ).count()
        == len(rows) - 1
    )
    assert sum(candidate_counts) < 50 * len(rows)


def test_lines_are_deduplicated_against_all_earlier_lines(spark):
    line = "All rights are reserved by the author"
    long_line = generate_text(1, 20_000)
    rows = [
        (1, f"{line}\n\nshort\n{line}\n\n{long_line}"),
        (2, f"{line}!!\nshorts\nshort\n \n"),
        (
            3,
            f"{line}!!!!\nSomething else altogether, and long\n{apply_random_edits(long_line, 2, 1)}",
        ),
        (4, f"???{line}"),
        (None, f"{line}\nits own"),
    ]
    result_df = remove_repeated_lines(table(spark, rows)).select(
        "doc_id", "n_lines", "removed_lines", "kept_text"
    )
    assert sort_rows(result_df.collect()) == [
        (1, 6, [3], f"{line}\n\nshort\n\n{long_line}"),
        (2, 5, [0, 2], "shorts\n \n"),
        (3, 3, [0, 2], "Something else altogether, and long"),
        (4, 1, [], f"???{line}"),
        (None, 2, [0], "its own"),
    ]


def test_preserves_text_of_edge_case_rows(spark):
    result_df = remove_repeated_lines(table(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "kept_text"
    )
    assert sort_rows(result_df.collect()) == sort_rows(EDGE_CASE_ROWS)


def test_query_matches_brute_force(spark, corpus):
    seen_by_length, expected = {}, {}
    for doc in (
        read_corpus_table(spark, corpus, "documents").orderBy("doc_id").collect()
    ):
        expected[doc.doc_id] = []
        for line_number, line in enumerate(doc.text.split("\n")):
            lengths = range(len(line) - 2, len(line) + 3)
            candidates = (
                candidate
                for length in lengths
                for candidate in seen_by_length.get(length, ())
            )
            same_length_lines = seen_by_length.setdefault(len(line), set())
            if line.strip() and (
                line in same_length_lines
                or any(
                    is_variant(line, candidate, EditBudget())
                    for candidate in candidates
                )
            ):
                expected[doc.doc_id].append(line_number)
            same_length_lines.add(line)
    assert any(expected.values())
    assert (
        dict(
            report_repeated_lines(spark, corpus)
            .select("doc_id", "removed_lines")
            .collect()
        )
        == expected
    )
