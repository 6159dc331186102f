"""Tests that iterative graph algorithms use no more partitions than the edge count requires."""

from pagesift.operators.link_graph import _prepare_edges_for_iteration
from pagesift.session import overridden


def test_small_graph_uses_one_partition_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    edges_df = spark.range(30_000 * n_cores).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 10 * n_cores}
    ), _prepare_edges_for_iteration(edges_df) as prepared_edges:
        assert prepared_edges.rows.rdd.getNumPartitions() == n_cores
