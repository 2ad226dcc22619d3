"""Text quality metrics for separating prose from low-quality content, implemented as Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import bind
from deckmeta.llm.frames import with_non_inlined_columns
from deckmeta.llm.words import has_word, split_lines, or_empty, split_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maps each ratio to its (numerator, denominator) columns.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_REPEAT_WINDOW = 3
_POSITION_BITS = 31


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` metrics for ``text``. All are zero if the text has no words.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, and ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word trigram
    that occurs more than once in the text.
    """
    text = or_empty("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = with_non_inlined_columns(
        documents, words=split_words(text), lines=F.filter(split_lines(text), has_word)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_upper_case": _count_characters(text, r"\p{Lu}"),
        "n_digits": _count_characters(text, "[0-9]"),
        "n_sentence_ends": _count_characters(text, "[.!?]"),
    }
    with_counts = with_non_inlined_columns(
        tokenized, **{name: count.cast("long") for name, count in counts.items()}
    )
    ratios = (
        (F.col(numerator) / F.greatest(denominator, F.lit(1))).alias(name)
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    )
    return with_counts.select(*documents.columns, *COUNT_COLUMNS, *ratios)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, using an O(n log n) sort and no shuffle.

    The first pass sorts integers that pack each n-gram's hash with its position in the low bits. Only the few n-grams
    that share a hash are then sorted by their text, which rules out hash collisions.
    """
    position_mask = 2**_POSITION_BITS - 1

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return F.xxhash64(*get_ngram(start)).bitwiseAND(~position_mask).bitwiseOR(start)

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    encoded_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW), encode_ngram
    )
    candidates = _filter_duplicate_keys(
        encoded_ngrams, lambda encoded: F.shiftright(encoded, _POSITION_BITS)
    )
    starts = _filter_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1))
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. ``key`` must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return bind(F.sort_array(items), keep_duplicates)
