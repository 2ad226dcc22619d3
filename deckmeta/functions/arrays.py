"""Column expressions for the small, ordered arrays found in pages and documents."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def any_of(conditions: Iterable[Column | str]) -> Column:
    """Return whether at least one condition is true."""
    return F.array_contains(F.array(*conditions), True)


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching the predicate, or null."""
    return F.get(F.filter(items, predicate), 0)


def last_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element matching the predicate, or null."""
    return F.try_element_at(F.filter(items, predicate), F.lit(-1))


def after(items: Column, position: Column | int) -> Column:
    """Return the elements after the zero-based ``position``."""
    return F.slice(items, position + 2, F.size(items))


def drop_last(items: Column) -> Column:
    """Drop the last element; an empty array stays empty."""
    return F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0)))


def deduplicate_consecutive(items: Column, field: str) -> Column:
    """Deduplicate consecutive structs by ``field``, keeping the first of each run."""

    def deduplicate(array: Column) -> Column:
        return F.filter(
            array,
            lambda item, i: (i == 0)
            | ~F.get(array, i - 1)[field].eqNullSafe(item[field]),
        )

    return bind(items, deduplicate)


def total(numbers: Column) -> Column:
    """Sum an integer array as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def collect_in_order(position: Column, value: Column) -> Column:
    """Collect values into an array sorted by their unique positions, regardless of input row order."""
    return F.sort_array(
        F.collect_list(F.struct(position.alias("position"), value.alias("value")))
    )["value"]


def fingerprint(items: Column) -> Column:
    """Compute a 128-bit hash of an array, which is far cheaper to shuffle and sort than the array itself."""
    return F.struct(
        F.xxhash64(F.lit(1), items).alias("high"),
        F.xxhash64(F.lit(2), items).alias("low"),
    )
