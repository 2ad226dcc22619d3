"""Composable field extractors that declare which raw strings to extract from a page.

``first("ul.menu", every("a", record(href=attribute("href"), label=TEXT)))`` defines both the extraction logic
and the Spark type of the result. A selector is a tag, dot-prefixed class names, or both.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from deckmeta.extract.markup import Page


class Field(NamedTuple):
    data_type: DataType
    read: Callable[[Page, int], object]


TEXT = Field(StringType(), Page.text)
TEXT_NODES = Field(ArrayType(StringType()), Page.pieces)
ATTRIBUTES = Field(MapType(StringType(), StringType()), Page.attributes)
POSITION = Field(IntegerType(), lambda page, element: element)


def attribute(name: str) -> Field:
    """Extract an attribute value, or null if the attribute is missing."""
    return Field(StringType(), lambda page, element: page.attributes(element).get(name))


def record(**fields: Field) -> Field:
    """Extract several fields from the same element into a struct."""
    readers = [field.read for field in fields.values()]
    data_type = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    return Field(
        data_type,
        lambda page, element: tuple([read(page, element) for read in readers]),
    )


def first(selector: str, field: Field) -> Field:
    """Extract a field from the first matching descendant, or null if there is no match."""
    read_match = field.read

    def read(page: Page, element: int) -> object:
        match = page.first(element, selector)
        return None if match is None else read_match(page, match)

    return Field(field.data_type, read)


def every(selector: str, field: Field) -> Field:
    """Extract a field from all matching descendants, in document order."""
    read_match = field.read

    def read(page: Page, element: int) -> list:
        return [read_match(page, match) for match in page.every(element, selector)]

    return Field(ArrayType(field.data_type), read)


def parent(field: Field) -> Field:
    """Extract a field from the parent element."""
    read_parent = field.read
    return Field(
        field.data_type, lambda page, element: read_parent(page, page.parent[element])
    )


HREFS = every("a", attribute("href"))
