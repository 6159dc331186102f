"""Compute ranking signals from the link graph of a crawl.

Nodes are the distinct non-empty links. An edge runs from a page's link to every other node that the page
references in an ``href="..."``. Nodes get IDs up front, so iterations shuffle integers instead of URLs.
Edges are shuffled once per algorithm; each step then shuffles only one value per node.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
)

from pagesift.functions.text import HREF, first_line, has_match
from pagesift.operators.joins import SaltedRows, lookup_join
from pagesift.session import (
    bind_to_session,
    get_shuffle_partitions,
    create_isolated_session,
)
from pagesift.workspace import checkpoint

_STEPS_PER_CHECKPOINT = 8
_LEVELS_PER_PRUNING = 12
_EDGES_WORTH_A_TASK = 10_000
_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LinkGraph:
    """A graph of ``nodes`` ``(id, link, matches)`` and distinct ``edges`` ``(source, target)``, without self-loops."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(
        cls,
        pages: DataFrame,
        keyword: str | None = None,
        *,
        only_matching: bool = False,
    ) -> "LinkGraph":
        """Build the graph in one scan of the content. A node ``matches`` if any of its pages contains the keyword."""
        hrefs = array_distinct(regexp_extract_all("content", lit(HREF), 1)).alias(
            "hrefs"
        )
        link = first_line("content").alias("link")
        matches = has_match("content", keyword).alias("matches")
        parsed = checkpoint(
            pages.select("path", link, matches, hrefs).filter("link != ''")
        )
        nodes = parsed.groupBy("link").agg(bool_or("matches").alias("matches"))
        nodes = nodes.filter("matches") if only_matching else nodes
        nodes = checkpoint(
            nodes.select(monotonically_increasing_id().alias("id"), "link", "matches")
        )
        source_pages = lookup_join(
            parsed, nodes.selectExpr("link", "id AS source"), ["link"]
        )
        outlinks = checkpoint(
            source_pages.select("source", explode("hrefs").alias("href")).distinct()
        )
        edges = lookup_join(
            outlinks, nodes.selectExpr("link AS href", "id AS target"), ["href"]
        )
        return cls(
            nodes,
            checkpoint(edges.filter("source != target").select("source", "target")),
        )


def pagerank(
    graph: LinkGraph, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as ``(link, n_in, n_out, pagerank)``, redistributing the rank of dangling nodes uniformly.

    Dangling nodes contribute equally to every node, so they only scale the solution. Each iteration is
    therefore ``value = 1 + inflow``, with no global aggregation, and the values are normalized at the end.
    Iteration stops once every node's relative error is within approximately ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("the damping must lie between 0 and 1")
    endpoints = graph.edges.selectExpr(
        "posexplode(array(source, target)) AS (incoming, id)"
    )
    degrees = checkpoint(
        endpoints.groupBy("id").agg(
            expr("sum(incoming) AS n_in"), expr("sum(1 - incoming) AS n_out")
        )
    )
    weights = degrees.filter("n_out > 0").select(
        col("id").alias("source"), (damping / col("n_out")).alias("share")
    )
    inflows = _compute_converged_inflows(
        checkpoint(lookup_join(graph.edges, weights, ["source"])), damping, tolerance
    )
    nodes = (
        graph.nodes.join(degrees, "id", "left")
        .join(inflows.toDF("id", "inflow"), "id", "left")
        .fillna(0)
    )
    total_rank = graph.nodes.count() + (inflows.agg(F.sum("inflow")).first()[0] or 0)
    return nodes.select(
        "link", "n_in", "n_out", ((1 + col("inflow")) / total_rank).alias("pagerank")
    )


def compute_hits_scores(graph: LinkGraph, iterations: int = 10) -> DataFrame:
    """Run Kleinberg's HITS and return ``(link, authority, hub)``. Each score column sums to 1 or is all zeros."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    reversed_edges = graph.edges.selectExpr("target AS source", "source AS target")
    hubs = graph.nodes.selectExpr("id AS source", "1D AS value")
    with _prepare_edges_for_iteration(
        graph.edges
    ) as forward, _prepare_edges_for_iteration(reversed_edges) as backward:
        for iteration in range(1, iterations + 1):
            authorities = _sum_incoming_values(forward, hubs)
            if iteration == iterations or 2 * iteration % _STEPS_PER_CHECKPOINT == 0:
                authorities = _normalize_values(authorities)
            hubs = _sum_incoming_values(backward, authorities)
        hubs = _normalize_values(hubs)
    scored_nodes = graph.nodes.join(authorities.toDF("id", "authority"), "id", "left")
    return (
        scored_nodes.join(hubs.toDF("id", "hub"), "id", "left")
        .fillna(0)
        .select("link", "authority", "hub")
    )


def compute_click_depths(graph: LinkGraph, start: str) -> DataFrame:
    """Return ``(link, matches, depth)`` with each node's shortest-path distance from ``start``, or null if unreachable.

    Runs a breadth-first search that expands only the nodes discovered at the previous level. Edges into
    visited nodes are pruned every few levels, which keeps the per-level cost low on long chains of links.
    """
    frontier = checkpoint(
        graph.nodes.filter(col("link") == start).selectExpr(
            "id AS source", "0 AS depth"
        )
    )
    edges, depths = graph.edges, frontier
    while frontier is not None:
        prev_frontier = frontier
        discovered, frontier = _expand_frontier(edges, prev_frontier)
        depths = depths.union(discovered)
        if frontier is not None:
            visited = prev_frontier.union(discovered).selectExpr("source AS target")
            edges = checkpoint(lookup_join(edges, visited, ["target"], "left_anti"))
    return graph.nodes.join(
        depths.withColumnRenamed("source", "id"), "id", "left"
    ).drop("id")


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(source, depth)`` for the next few BFS levels, and the new frontier (``None`` if the search is done)."""
    initial_frontier = frontier
    discovered = frontier.limit(0)
    with _prepare_edges_for_iteration(edges) as cached_edges:
        for _ in range(_LEVELS_PER_PRUNING):
            neighbors = (
                cached_edges.join(frontier)
                .groupBy(_target_as_source())
                .agg(expr("min(depth) + 1 AS depth"))
            )
            frontier = checkpoint(
                neighbors.join(
                    initial_frontier.union(discovered).hint("merge"),
                    "source",
                    "left_anti",
                )
            )
            if not frontier.count():
                return discovered, None
            discovered = discovered.union(frontier)
    return checkpoint(discovered.hint("rebalance")), bind_to_session(
        edges.sparkSession, frontier
    )


@contextmanager
def _prepare_edges_for_iteration(edges: DataFrame) -> Iterator[SaltedRows]:
    """Yield the edges salted, partitioned by source and cached, in an isolated session tuned for iteration.

    Every step uses the same partition count, derived from the edge count, so AQE has nothing to optimize.
    Disabling it lets several steps run as one job and preserves partitioning across checkpoints. Every task adds
    driver overhead, so there are more tasks than cores only when each has at least ``_EDGES_PER_TASK`` edges.
    """
    spark, n_edges = edges.sparkSession, edges.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + n_edges // _EDGES_WORTH_A_TASK
    )
    n_partitions = min(
        get_shuffle_partitions(spark), max(parallelism, n_edges // _EDGES_PER_TASK)
    )
    session = create_isolated_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": n_partitions,
        },
    )
    with SaltedRows.of(
        bind_to_session(session, edges), ["source"]
    ).pinned() as cached_edges:
        yield cached_edges


def _compute_converged_inflows(
    weighted_edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate to convergence and return ``(source, inflow)`` for the nodes with incoming edges.

    At each checkpoint, values are extrapolated along their last update by the factor that minimizes the residual
    (Anderson acceleration). This roughly halves the iteration count on graphs with cycles. The factor is
    capped so that the error always decreases. ``gain`` is a value's increase since the last checkpoint, and
    ``change`` is its relative increase from the iterations alone, excluding extrapolation.
    """
    decay = damping**_STEPS_PER_CHECKPOINT
    error_bound_factor = decay / (1 - decay)
    max_step_size = min(error_bound_factor, 0.25 / error_bound_factor)
    inflow_agg = expr("sum(share * (1 + coalesce(inflow, 0))) AS inflow")
    with _prepare_edges_for_iteration(weighted_edges) as edges:
        state = edges.rows.groupBy(_target_as_source()).agg(
            F.sum("share").alias("inflow")
        )
        state, step_size, max_change = (
            state.selectExpr("*", "0D AS gain", "0D AS change"),
            0.0,
            math.inf,
        )
        while max_change * error_bound_factor > tolerance:
            extrapolated = state.selectExpr(
                "source",
                f"inflow + {step_size}D * gain AS start",
                "inflow AS last",
                "change AS last_change",
            )
            inflows = extrapolated.selectExpr("source", "start AS inflow")
            for _ in range(_STEPS_PER_CHECKPOINT):
                inflows = (
                    edges.join(inflows, "left")
                    .groupBy(_target_as_source())
                    .agg(inflow_agg)
                )
            delta_exprs = (
                "inflow - last AS gain",
                "(inflow - start) / (1 + inflow) AS change",
                "last_change",
            )
            state = checkpoint(
                inflows.join(extrapolated.hint("merge"), "source").selectExpr(
                    "source", "inflow", *delta_exprs
                )
            )
            optimal_step = "try_divide(sum(change * (last_change - change)), sum(pow(last_change - change, 2)))"
            max_change, step_size = state.selectExpr(
                "zeroifnull(max(abs(change)))", f"greatest({optimal_step}, 0D)"
            ).first()
            step_size = min(step_size, max_step_size)
    return state.select("source", "inflow")


def _target_as_source() -> Column:
    return expr("target AS source")


def _sum_incoming_values(edges: SaltedRows, values: DataFrame) -> DataFrame:
    return (
        edges.join(values).groupBy(_target_as_source()).agg(expr("sum(value) AS value"))
    )


def _normalize_values(values: DataFrame) -> DataFrame:
    values = checkpoint(values)
    return values.withColumn(
        "value", col("value") / values.agg(F.sum("value")).first()[0]
    )
