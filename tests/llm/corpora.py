"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "No\xa0break\u2003space É 🙂 \x00 nul \x1c separator \x85 next"),
    (-9006, "a row that is there twice with one id and one text"),
    (-9006, "a row that is there twice with one id and one text"),
    (9007, "two different texts under one id, the first of them"),
    (9007, "two different texts under one id, the other of them"),
    (None, "a row that has no id but some words all the same"),
    (None, None),
]


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ré", "su", "ßo", "ta", "ny")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random insertions, deletions or substitutions to the text."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        inserted, n_deleted = rng.choice([("x", 0), ("", 1), ("ü", 1)])
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(rows, schema)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def edit_distance(pattern, text, anywhere=False):
    """Compute the Levenshtein distance with the standard dynamic programming algorithm.

    With ``anywhere``, the pattern may match any substring of the text.
    """
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
