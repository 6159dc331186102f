"""Skew-resistant operators for first/last row, top-N, rank and row number. None collects a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    negative,
    row_number,
    spark_partition_id,
    struct,
)

from pagesift.operators.joins import SaltedRows, fits_broadcast
from pagesift.operators.running import with_running_aggregates, sum_preceding
from pagesift.workspace import checkpoint

SortOrder = Sequence[Column | str]


def get_last_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the last row of each group in ``order_by`` order, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, by, order_by, max_by)


def get_first_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group in ``order_by`` order."""
    return _select_row_per_group(df, by, order_by, min_by)


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark pushes a small limit below the shuffle, so large groups stay cheap. If the limit exceeds Spark's
    threshold for that optimization, it is first applied explicitly to each group within each input partition.
    """

    def limit_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn("position", position).filter(f"position <= {limit:d}")

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", spark_partition_id()), *by, "_task"
        ).drop("_task", "position")
    return limit_per_group(df, *by)


def with_rank(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher ``score``.

    Ranks are computed for the distinct scores and joined back. A single search has few distinct scores: scores
    count lines, and ``s`` distinct scores require ``s * s / 2`` lines, so a trillion lines yield at most 1.4
    million. With multiple groups, the distinct scores are broadcast only if they pass a size check.
    """
    results = checkpoint(results) if by else results
    score_key = [*by, "score"]
    score_counts = results.groupBy(*score_key).count()
    if not by or fits_broadcast(score_counts):
        n_higher = F.sum("count").over(
            Window.partitionBy(*by).orderBy(desc("score"))
        ) - col("count")
        ranked = results.join(
            broadcast(score_counts.select(*score_key, n_higher.alias("_higher"))),
            score_key,
        )
    else:
        score_counts = with_running_aggregates(
            score_counts, by, [negative("score")], _higher=sum_preceding("count")
        )
        ranked = SaltedRows.of(results, score_key).join(score_counts.drop("count"))
    return ranked.select(*results.columns, expr("_higher + 1 AS rank"))


def with_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort the rows and add ``position``, a 1-based global row number. ``order_by`` must be a total order.

    Rows are range-partitioned, sorted and numbered within each partition. Only one cumulative offset per
    partition is then computed and broadcast.
    """
    id_cols = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_rows = checkpoint(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted_rows.groupBy("_part").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offset = F.sum("size").over(Window.orderBy("_part")) - col("last_id")
    offsets = broadcast(partition_stats.select("_part", offset.alias("_offset")))
    return sorted_rows.join(offsets, "_part").select(
        *df.columns, expr("_id + _offset AS position")
    )


def _select_row_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in by]
    return (
        df.groupBy(*by)
        .agg(agg_func(struct(*value_cols), struct(*order_by)).alias("_row"))
        .select(*by, "_row.*")
    )
