"""Group spelling variants in a corpus by their likely canonical form, based on word frequency."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.llm.frames import select_and_cast, settle
from deckmeta.llm.pivotal_join import MIN_WORD_LENGTH, find_one_edit_pairs
from deckmeta.operators.relational import lookup_join

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per match of ``pattern`` in the full text, with A-Z lowercased.

    Null or empty text produces no rows. Input rows are not deduplicated, and other columns are ignored.
    """
    matches = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    tokens = select_and_cast(docs, doc_id="long", text="string").select(
        "doc_id", matches.alias("run")
    )
    token = F.col("run")
    is_ascii = F.octet_length(token) == F.length(token)
    lowercased = F.when(is_ascii, F.lower(token)).otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    return tokens.select("doc_id", lowercased.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_count_ratio: int = 5,
    max_key_words: int = 32,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and count ``n`` >= ``min_count``.

    Two such words are neighbours if they differ by one code point insertion, deletion or substitution; ``n_near`` is
    the neighbour count. ``form`` is the most frequent neighbour (ties broken by code-point order), provided that its
    count ``form_n`` is at least ``min_count_ratio`` times ``n``. Otherwise both are null. ``root`` is the canonical
    form reached by following ``form`` transitively, or the word itself if ``form`` is null.

    Every row of ``occurrences`` is counted, including duplicates. Null and empty words and all other columns are
    ignored, words are never truncated, and empty input gives an empty result. ``max_key_words`` tunes search
    performance and does not affect the result.
    """
    if min_length < MIN_WORD_LENGTH or min_count_ratio < 2:
        raise ValueError(
            f"Words need at least {MIN_WORD_LENGTH} code points, and a form at least twice their count."
        )
    word_counts = (
        select_and_cast(occurrences, word="string")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    # A single predicate on word and count is not pushed below the aggregation, so it runs once per distinct word.
    words = settle(
        word_counts.filter(
            F.when(F.col("n") >= min_count, F.length("word")) >= min_length
        )
    )

    pairs = find_one_edit_pairs(words, max_key_words)
    symmetric_pairs = F.array(
        F.struct("word", "other"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other")),
    )
    neighbours = pairs.select(F.inline(symmetric_pairs)).join(
        words.toDF("other", "other_n"), "other"
    )
    most_frequent = F.min(F.struct(-F.col("other_n"), "other", "other_n"))
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("best")
    )
    form = F.when(F.col("best.other_n") >= min_count_ratio * F.col("n"), F.col("best"))
    annotated = words.join(neighbour_stats, "word", "left").fillna({"n_near": 0})
    annotated = settle(
        annotated.withColumns({"form": form["other"], "form_n": form["other_n"]}).drop(
            "best"
        )
    )

    with_roots = annotated.join(
        _resolve_canonical_forms(annotated.select("word", "form").dropna()),
        "word",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_canonical_forms(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping. Chains are short because counts grow geometrically along them."""
    roots = forms.toDF("word", "root")
    while True:
        joined = settle(
            lookup_join(roots, roots.toDF("root", "further"), ["root"], "left")
        )
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.dropna(subset="further").isEmpty():
            return roots
