"""Word and line tokenization. Words are delimited by ASCII whitespace, matching ``bytes.split``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text into lines, including blank lines."""
    return F.split(or_empty(text), "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(WORD_PATTERN)
