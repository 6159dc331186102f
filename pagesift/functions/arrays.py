"""Grouping and aggregation over array elements within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    equal_null,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return get(transform(array(value), body), 0)


def map_runs(
    values: Column,
    key: Callable[[Column], Column],
    summarize: Callable[[Column, Column, Column], Column],
) -> Column:
    """Sort an array and return ``summarize(sorted array, 0-based start, size)`` for each run of equal keys."""

    def map_sorted_runs(sorted_values: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~equal_null(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index))
            )

        def summarize_runs(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, array_size(bounds))
            return transform(
                ends,
                lambda end, i: summarize(
                    sorted_values, get(bounds, i), end - get(bounds, i)
                ),
            )

        return let(
            F.filter(sequence(lit(0), array_size(sorted_values)), is_boundary),
            summarize_runs,
        )

    return let(sort_array(values), map_sorted_runs)


def value_counts(values: Column, field_name: str) -> Column:
    """Return an array of ``(field_name, n)`` structs with each distinct value and its count."""

    def to_value_count(sorted_values: Column, start: Column, size: Column) -> Column:
        return struct(
            get(sorted_values, start).alias(field_name), size.cast("long").alias("n")
        )

    return map_runs(values, key=lambda value: value, summarize=to_value_count)


def array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)
