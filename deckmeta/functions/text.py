"""Clean and cast scraped text. Invalid values become null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def one_line(text: Column) -> Column:
    """Strip the text and replace each remaining CR and LF with a space; null becomes ``""``."""
    return F.translate(strip(null_to_empty(text)), "\r\n", "  ")


def strip_label(text: Column, label: str) -> Column:
    """Remove every occurrence of ``label`` and strip surrounding whitespace; null becomes ``""``."""
    return strip(F.replace(null_to_empty(text), F.lit(label), F.lit("")))


def ascii_only(text: Column) -> Column:
    """Remove all non-ASCII characters."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def to_integer(text: Column) -> Column:
    """Parse ASCII digits, with optional sign and surrounding whitespace, as a 32-bit integer; null if invalid."""
    return F.regexp_extract(text, r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z", 1).try_cast("int")
