"""Column expressions shared across operators, implemented with built-in Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    transform,
)

SCAN_CHUNK = 128


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings, as all operators expect."""
    return coalesce(col(column).cast("string"), lit(""))


def integer_id(column: str = "doc_id") -> Column:
    """Cast an ID column to long, preserving its name."""
    return col(column).cast("long").alias(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array: 0, followed by the cumulative result of `combine` at each element.

    Appending to an array copies it, so long arrays are scanned in chunks, each seeded from a scan of the chunk totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_result(acc: Column, x: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), x)))

        return aggregate(items, array(initial), append_result)

    def split_into_chunks(items: Column) -> Column:
        def get_chunk(start: Column) -> Column:
            indices = sequence(start, least(start + SCAN_CHUNK - 1, size(items)))
            return transform(indices, lambda i: coalesce(get(items, i), lit(0)))

        return transform(sequence(lit(0), size(items), lit(SCAN_CHUNK)), get_chunk)

    def scan_chunks(chunks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 1, size(chunk)),
            )

        totals = transform(
            chunks,
            lambda chunk: aggregate(chunk, lit(0), lambda acc, x: combine(acc, x)),
        )
        return flatten(let(scan(totals, lit(0)), scan_from_prefixes))

    return let(let(values, split_into_chunks), scan_chunks)
