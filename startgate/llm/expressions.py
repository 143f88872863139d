"""Helpers for operators implemented purely as column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
    zip_with,
)

_PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it on each lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def case_when(
    cases: Iterable[tuple[Column, Column]], otherwise: Column | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    (condition, value), *remaining_cases = cases
    expr = when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace all matches of ``pattern``. ``rewrite`` maps the array of matches to an array of replacements."""
    gaps = split(text, pattern)
    matches = regexp_extract_all(text, lit(pattern), 0)
    return array_join(
        zip_with(gaps, rewrite(matches), lambda gap, match: concat_ws("", gap, match)),
        "",
    )


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of all preceding elements for each element of an array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        totals = aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(totals, 1, size(values))

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        block_sums = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        return flatten(zip_with(blocks, scan(block_sums, zero), scan))

    return let(let(numbers, split_into_blocks), scan_blocks)
