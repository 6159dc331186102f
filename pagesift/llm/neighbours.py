"""Approximate maximum inner product search (MIPS) with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies its cell. The distance from
a query to a centroid is their negated inner product, and the distance to a cell is the sum over its two centroids. Cells
are partitioned into pages of bounded size, with large cells spanning several pages. Each query is routed only to the pages
of the cells it probes, where it is scored against the original vectors in those cells.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    assert_true,
    avg,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from pagesift.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    broadcast_model,
)
from pagesift.operators.joins import lookup_join
from pagesift.operators.ordering import get_top_n_per_group
from pagesift.session import get_shuffle_partitions
from pagesift.workspace import checkpoint

_ROWS_PER_CELL = 16
_MOST_CENTROIDS = 1024
_KMEANS_STEPS = 12
_PAGES_PER_CORE = 3
_QUERIES_PER_TASK = 4096
_ROWS_PER_PRODUCT = 256
_TILE = 8
_TILE_OFFSETS = np.argwhere(np.ones((_TILE, _TILE)))
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Codebooks:
    left: np.ndarray
    right: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, [self.left.shape[1]])
        return _nearest_centroids(left, self.left) * len(
            self.right
        ) + _nearest_centroids(right, self.right)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            -self.left @ query[: self.left.shape[1]],
            -self.right @ query[self.left.shape[1] :],
        )

    def traverse(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield cell ids in ascending order of distance to the query, in batches of increasing size.

        The two sorted distance arrays form a tiled grid. A min-heap holds the frontier tiles, keyed by nearest corner.
        Cells from popped tiles are emitted once their distance is no greater than that of the next tile in the heap.
        """
        distances = self.distances(query)
        left_order, right_order = (
            np.argsort(half, kind="stable") for half in distances
        )
        left_dists, right_dists = map(np.sort, distances)
        frontier = [(left_dists[0] + right_dists[0], 0, 0)]
        pending = np.empty((0, 2), np.int64)
        n_tiles = 1
        while frontier:
            corners, n_tiles = [], 4 * n_tiles
            while frontier and len(corners) < n_tiles:
                _, i, j = heapq.heappop(frontier)
                corners.append((i, j))
                if j == 0 and i + _TILE < len(left_order):
                    heapq.heappush(
                        frontier, (left_dists[i + _TILE] + right_dists[0], i + _TILE, 0)
                    )
                if j + _TILE < len(right_order):
                    heapq.heappush(
                        frontier, (left_dists[i] + right_dists[j + _TILE], i, j + _TILE)
                    )
            pairs = (np.array(corners)[:, None] + _TILE_OFFSETS).reshape(-1, 2)
            pairs = np.vstack(
                [
                    pending,
                    pairs[
                        (pairs[:, 0] < len(left_order))
                        & (pairs[:, 1] < len(right_order))
                    ],
                ]
            )
            cell_dists = left_dists[pairs[:, 0]] + right_dists[pairs[:, 1]]
            is_ready = cell_dists <= (frontier[0][0] if frontier else np.inf)
            (i, j), pending = (
                pairs[is_ready][np.argsort(cell_dists[is_ready], kind="stable")].T,
                pairs[~is_ready],
            )
            yield left_order[i] * len(right_order) + right_order[j]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` holds ``(vec_id, embedding, cell)`` for every valid vector."""

    entries: DataFrame
    codebooks: Codebooks
    dimensions: int


def split_by_dimension(embeddings: DataFrame) -> list[DataFrame]:
    """Split valid rows into one DataFrame per embedding dimension, since inner products require equal dimensions."""
    vectors = _filter_valid_vectors(embeddings)
    dims = sorted(
        dim for (dim,) in vectors.select(F.size("embedding")).distinct().collect()
    )
    return [vectors.filter(F.size("embedding") == dim) for dim in dims] or [vectors]


def build_index(embeddings: DataFrame, *, sample_rows: int = 2**15) -> MultiIndex:
    """Build an index over ``(vec_id, embedding)`` rows, fitting the codebooks on at most ``sample_rows`` of them.

    Rows with a null id, a null or all-zero vector, or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the lexicographically largest vector. Mixed dimensions raise ``ValueError``; see ``split_by_dimension``.
    """
    vectors = checkpoint(_deduplicate_valid_vectors(embeddings))
    dim_col = F.size("embedding")
    min_dimensions, dimensions, n_rows = (
        vectors.agg(F.min(dim_col), F.max(dim_col), count("*")).fillna(1).first()
    )
    if min_dimensions != dimensions:
        raise ValueError(
            f"one index cannot hold vectors of the lengths {min_dimensions} and {dimensions}"
        )
    sample = (
        _to_matrix(_sample(vectors, n_rows, sample_rows, seed=0)["embedding"])
        if n_rows
        else np.ones((1, 1))
    )
    n_centroids = min(math.isqrt(n_rows // _ROWS_PER_CELL) + 1, _MOST_CENTROIDS)
    codebooks = Codebooks(
        *(_kmeans(half, n_centroids) for half in np.hsplit(sample, [dimensions // 2]))
    )
    codebooks_bc = broadcast_model(embeddings.sparkSession, codebooks)

    @arrow_udf("long")
    def assign_cell(embedding: pa.Array) -> pa.Array:
        return pa.array(codebooks_bc.value.cells(_to_matrix(embedding)))

    return MultiIndex(
        checkpoint(vectors.withColumn("cell", assign_cell("embedding"))),
        codebooks,
        dimensions,
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    trials: int = 256,
    page_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours per query as ``(query_id, rank, vec_id, score)``, or all if fewer exist.

    Queries ``(vec_id, embedding)`` are filtered and deduplicated as in ``build_index``, and never match their own id.
    ``score`` is the double-precision inner product, with ties broken by smaller id. The candidate budget per query is
    calibrated to reach ``recall`` against brute-force results for a sample of ``trials`` queries. Pages hold about
    ``page_rows`` entries, or fewer if needed to keep all cores busy.
    """
    queries = _prepare_queries(index, queries)
    # Duplicate vectors have equal scores, so only the k + 1 with the smallest ids can appear in any result.
    entries = checkpoint(
        get_top_n_per_group(index.entries, ["embedding"], ["vec_id"], k + 1).drop(
            "position"
        )
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(
        len(index.codebooks.left) * len(index.codebooks.right), np.int64
    )
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    depths = _measure_search_depths(
        index.codebooks,
        cell_sizes,
        entries,
        _sample(queries, queries.count(), trials, seed=1),
        k,
    )
    budget = (
        max(k, int(np.quantile(depths, recall, method="higher")) if depths else 0) + 1
    )
    target_pages = (
        _PAGES_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    page_rows = min(page_rows, int(cell_sizes.sum()) // target_pages + 1)
    layout_bc = broadcast_model(
        queries.sparkSession,
        _PageLayout(index.codebooks, cell_sizes, page_rows, budget),
    )

    @arrow_udf("long")
    def assign_page(cell: pa.Array, salt: pa.Array) -> pa.Array:
        return pa.array(layout_bc.value.pages(cell.to_numpy(), salt.to_numpy()))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            layout_bc.value.visits(chunk)
            for batch in batches
            for chunk in _iter_row_chunks(batch)
        )

    # These stages are compute-heavy on small inputs, so AQE must not coalesce their partitions.
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    probe_schema = f"{queries.schema.toDDL()}, page long, cells array<int>"
    probes = checkpoint(
        queries.repartition(n_partitions, "vec_id").mapInArrow(
            route_queries, probe_schema
        )
    )
    # Replicate hot pages and salt the queries to bound the number of queries per replica.
    replica_counts = checkpoint(
        probes.groupBy("page").agg(ceil(count("*") / _QUERIES_PER_TASK).alias("copies"))
    )
    probes = lookup_join(probes, replica_counts, ["page"]).withColumn(
        "copy", pmod(xxhash64("vec_id"), "copies")
    )
    pages = lookup_join(
        entries.withColumn("page", assign_page("cell", xxhash64("vec_id"))),
        replica_counts,
        ["page"],
    )
    pages = pages.withColumn("copy", explode(expr("sequence(0, copies - 1)")))
    probes, pages = (
        df.repartition(n_partitions, "page", "copy").groupBy("page", "copy")
        for df in (probes, pages)
    )
    return _rank_neighbours(
        probes.cogroup(pages).applyInArrow(
            lambda left, right: _rerank(left, right, k), _NEIGHBOURS_SCHEMA
        ),
        k,
    )


def measure_recall(
    index: MultiIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    *,
    trials: int = 256,
) -> float:
    """Estimate recall@k of ``results`` against brute-force search on an independent sample of ``trials`` queries."""
    queries = _prepare_queries(index, queries)
    ground_truth = _brute_force(
        index.entries, _sample(queries, queries.count(), trials, seed=2), k
    )
    joined_df = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class _PageLayout:
    """Maps cells contiguously to pages. Each query probes its nearest cells until it has covered ``budget`` entries."""

    def __init__(
        self, codebooks: Codebooks, cell_sizes: np.ndarray, page_rows: int, budget: int
    ):
        self._codebooks = codebooks
        self._sizes = cell_sizes
        self._page_rows = page_rows
        self._budget = budget
        self._starts = sizes_to_offsets(cell_sizes)

    def pages(self, cells: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
        return (self._starts[cells] + salt % self._sizes[cells]) // self._page_rows

    def visits(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per query and page, listing the cells to probe in that page."""
        probed_cells = [
            self._nearest_cells(vector) for vector in _to_matrix(queries["embedding"])
        ]
        query_idx = np.repeat(
            np.arange(len(probed_cells)), list(map(len, probed_cells))
        )
        cell = np.concatenate(probed_cells)
        n_pages = self.pages(cell, -1) - self.pages(cell, 0) + 1
        query_idx, cell, page = (
            np.repeat(query_idx, n_pages),
            np.repeat(cell, n_pages),
            concat_ranges(self.pages(cell, 0), n_pages),
        )
        starts = np.flatnonzero(
            np.diff(query_idx, prepend=-1) | np.diff(page, prepend=-1)
        )
        cells = to_list_array(pa.array(cell, pa.int32()), np.append(starts, len(cell)))
        return (
            queries.take(query_idx[starts])
            .append_column("page", pa.array(page[starts]))
            .append_column("cells", cells)
        )

    def _nearest_cells(self, query: np.ndarray) -> np.ndarray:
        remaining, probed_cells = self._budget, []
        for cells in self._codebooks.traverse(query):
            cell_sizes = self._sizes[cells]
            probed_cells.append(
                cells[
                    (cell_sizes > 0) & (np.cumsum(cell_sizes) - cell_sizes < remaining)
                ]
            )
            if (remaining := remaining - cell_sizes.sum()) <= 0:
                break
        return np.sort(np.concatenate(probed_cells))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_valid}"
    )


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(df)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _prepare_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    dim_check = assert_true(
        F.size("embedding") == index.dimensions,
        f"a query's length is not {index.dimensions}",
    )
    return checkpoint(_deduplicate_valid_vectors(queries).filter(dim_check.isNull()))


def _sample(df: DataFrame, n_rows: int, limit: int, seed: int) -> pa.Table:
    """Sample at most ``limit`` rows by hash, pre-filtering to about twice that many during the scan."""
    hash_bucket = pmod(xxhash64(lit(seed), "vec_id"), lit(max(n_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * limit + 32)
        .orderBy(hash_bucket, "vec_id")
        .limit(limit)
        .toArrow()
    )


def _measure_search_depths(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    entries: DataFrame,
    trials: pa.Table,
    k: int,
) -> list[int]:
    """For each true neighbour of the sampled queries, return the maximum number of entries scanned before its cell."""
    ground_truth = broadcast(_brute_force(entries, trials, k)).join(entries, "vec_id")
    cells_by_query = dict(
        ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
    )
    depths = []
    for query_id, query in zip(
        trials["vec_id"].to_pylist(), _to_matrix(trials["embedding"])
    ):
        cell_dists = np.add.outer(*codebooks.distances(query)).ravel()
        depths += [
            cell_sizes.sum(where=cell_dists <= cell_dists[cell]) - cell_sizes[cell]
            for cell in cells_by_query.get(query_id, ())
        ]
    return depths


def _brute_force(entries: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    queries_bc = broadcast_model(entries.sparkSession, queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["embedding"])
            for chunk in _iter_row_chunks(queries_bc.value):
                yield _select_top_k(
                    chunk, ids, vectors, _to_matrix(chunk["embedding"]) @ vectors.T, k
                )

    return _rank_neighbours(entries.mapInArrow(scan_partition, _NEIGHBOURS_SCHEMA), k)


def _rerank(probes: pa.Table, page: pa.Table, k: int) -> pa.Table:
    """Score each cell in a page against all queries that probe it, using one matrix multiplication per cell and chunk."""
    page, result_batches = page.sort_by("cell"), []
    ids = page["vec_id"].to_numpy()
    vectors = _to_matrix(page["embedding"])
    cells, starts, cell_sizes = np.unique(
        page["cell"].to_numpy(), return_index=True, return_counts=True
    )
    for chunk in _iter_row_chunks(probes) if len(page) else ():
        cell_lists = chunk["cells"].combine_chunks()
        queries = _to_matrix(chunk["embedding"])
        order = np.argsort(cell_lists.flatten().to_numpy(), kind="stable")
        probed_cells = cell_lists.flatten().to_numpy()[order]
        query_idx = cell_lists.value_parent_indices().to_numpy()[order]
        scores = np.full((len(chunk), len(page)), -np.inf)
        for start, size, probe_start, probe_end in zip(
            starts, cell_sizes, *np.searchsorted(probed_cells, [cells, cells + 1])
        ):
            rows = query_idx[probe_start:probe_end]
            columns = slice(start, start + size)
            scores[rows, columns] = queries[rows] @ vectors[columns].T
        result_batches.append(_select_top_k(chunk, ids, vectors, scores, k))
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_batches(result_batches, schema)


def _select_top_k(
    queries: pa.Table, ids: np.ndarray, vectors: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Select the top ``k`` entries from each row of ``scores``.

    Floating-point rounding in matrix multiplication is not reproducible. Candidates above the cutoff or within its error
    tolerance are rescored by summing in component order, so scores and ties are consistent across tasks.
    """
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"])
    scores[query_ids[:, None] == ids] = -np.inf
    kth = max(len(ids) - k, 0)
    tolerance = (
        4
        * query_vectors.shape[1]
        * np.finfo(float).eps
        * np.abs(query_vectors).sum(axis=1)
        * np.abs(vectors).max()
    )
    cutoff = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
    )
    query_idx, entry_idx = np.nonzero(scores >= cutoff[:, None])
    exact_scores = sum(
        q[query_idx] * v[entry_idx] for q, v in zip(query_vectors.T, vectors.T)
    )
    top_k = np.lexsort((ids[entry_idx], -exact_scores, query_idx))[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[entry_idx[top_k]],
            "score": exact_scores[top_k],
        }
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    top_k_df = get_top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_k_df.selectExpr("query_id", "int(position) AS rank", "vec_id", "score")


def _iter_row_chunks(rows: pa.Table | pa.RecordBatch | np.ndarray) -> Iterator:
    return (
        rows[start : start + _ROWS_PER_PRODUCT]
        for start in range(0, len(rows), _ROWS_PER_PRODUCT)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (chunk @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in _iter_row_chunks(vectors)
        ]
    )


def _kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    vectors = np.random.default_rng(0).permutation(np.unique(vectors, axis=0))
    centroids = vectors[:n_clusters].copy()
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centroids(vectors, centroids)
        cluster_ids, sizes = np.unique(labels, return_counts=True)
        centroids[cluster_ids] = (
            np.add.reduceat(vectors[np.argsort(labels)], sizes_to_offsets(sizes)[:-1])
            / sizes[:, None]
        )
    return centroids
