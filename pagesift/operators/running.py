"""Running aggregates over groups of any size.

A standard window sends a whole group to one task. To avoid skew, each group is split into consecutive slices.
One window runs within each slice, a second runs over the slice totals, and the two values are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, greatest, least, zeroifnull

from pagesift.session import SLICE_ROWS
from pagesift.workspace import checkpoint

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the group's rows strictly before, or strictly after, the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[Column | str], Column]

    def over(
        self, value: Column | str, by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*by).orderBy(*map(self.direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_preceding(value: Column | str) -> RunningAggregate:
    """Build a running sum over preceding rows. The first row gets 0."""
    return RunningAggregate(
        value,
        F.sum,
        lambda partial, carry: zeroifnull(partial) + zeroifnull(carry),
        asc,
    )


def max_preceding(value: Column | str) -> RunningAggregate:
    """Build a running maximum over preceding rows. Acts like ``lag`` on a struct that starts with the sort keys."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_following(value: Column | str) -> RunningAggregate:
    """Build a running minimum over following rows. Acts like ``lead`` on a struct that starts with the sort keys."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates_by_page(
    lines: DataFrame, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per page in line order. Rows must be unique on ``(path, line_no)``."""
    return _with_sliced_aggregates(lines, ["path"], ["line_no"], "line_no", columns)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates in any sort order, slicing groups with a range sort. ``by`` columns must be non-null."""
    return _with_sliced_aggregates(
        rows.orderBy(*by, *order_by),
        by,
        order_by,
        "monotonically_increasing_id()",
        columns,
    )


def _with_sliced_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    row_number_sql: str,
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates within each slice and combine them with the carry-over from other slices.

    ``row_number_sql`` must be an integer expression that increases with ``order_by`` within each group.
    """
    slice_id = expr(f"{row_number_sql} DIV {SLICE_ROWS.of(rows.sparkSession)}")
    sliced_rows = checkpoint(rows.withColumn(_SLICE, slice_id))
    slice_key = [*by, _SLICE]
    slice_totals = sliced_rows.groupBy(*slice_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    carryovers = slice_totals.select(
        *slice_key,
        *(
            agg.over(name, by, [_SLICE]).alias(f"_carried_{name}")
            for name, agg in columns.items()
        ),
    )
    partials = sliced_rows.withColumns(
        {
            name: agg.over(agg.value, slice_key, order_by)
            for name, agg in columns.items()
        }
    )
    combined_cols = [
        agg.combine(col(name), col(f"_carried_{name}")).alias(name)
        for name, agg in columns.items()
    ]
    non_null_carryovers = carryovers.dropna(
        how="all", subset=[f"_carried_{name}" for name in columns]
    )
    return partials.join(non_null_carryovers, slice_key, "left").select(
        *rows.columns, *combined_cols
    )
