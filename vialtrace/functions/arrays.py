"""General-purpose array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    get,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark re-evaluates an expression each time a lambda references it, so iterating over a
    sorted array would otherwise repeat the sort for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum ``func`` over the array's elements as a double. Returns 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(previous, current)`` to each pair of adjacent array elements."""

    def map_pairs(arr: Column) -> Column:
        num_pairs = greatest(array_size(arr) - 1, lit(0))
        return zip_with(F.slice(arr, 1, num_pairs), F.slice(arr, 2, num_pairs), func)

    return bind_once(values, map_pairs)


def find_equal_runs(values: Column) -> Column:
    """Find the maximal runs of consecutive equal elements. The array must not contain nulls.

    Returns an array of ``(start, length)`` structs, where ``start`` is zero-based.
    """

    def find_boundaries(arr: Column) -> Column:
        # Out-of-bounds indices return null, so both ends of a non-empty array also count as boundaries.
        indices = sequence(lit(0), array_size(arr))
        return F.filter(indices, lambda i: ~get(arr, i).eqNullSafe(get(arr, i - 1)))

    return map_adjacent_pairs(
        bind_once(values, find_boundaries),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )


def find_runs_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the maximal runs of consecutive elements that satisfy ``predicate``, as an array of arrays."""

    def slice_runs(arr: Column, match_indices: Column) -> Column:
        # Gaps and islands: within a run, a match's index minus its rank among the matches is constant.
        runs = find_equal_runs(
            transform(match_indices, lambda index, rank: index - rank)
        )
        return transform(
            runs,
            lambda run: F.slice(arr, match_indices[run["start"]] + 1, run["length"]),
        )

    def find_runs(arr: Column) -> Column:
        match_indices = array_remove(
            transform(arr, lambda x, i: when(predicate(x), i).otherwise(-1)), -1
        )
        return bind_once(match_indices, lambda indices: slice_runs(arr, indices))

    return bind_once(values, find_runs)
