"""Tests that multi-index nearest-neighbour search has high recall, exact scores and deterministic tie-breaking."""

import math

import numpy as np
import pandas as pd
import pytest

from pagesift.llm.neighbours import Codebooks, build_index, measure_recall, search
from pagesift.llm.queries import nearest_neighbours
from tests.brute_force import table
from tests.comparison import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    results_pdf: pd.DataFrame, vectors: np.ndarray, k: int
) -> float:
    """Validate each query's scores and ranking, and return mean recall@k. IDs are row indices into ``vectors``."""
    recalls = []
    assert sorted(set(results_pdf.query_id)) == list(range(0, len(vectors), 20))
    for query_id, neighbours_pdf in results_pdf.sort_values("rank").groupby("query_id"):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert list(neighbours_pdf["rank"]) == list(range(1, k + 1)) and list(
            neighbours_pdf.score
        ) == list(scores[neighbours_pdf.vec_id])
        assert list(neighbours_pdf.vec_id) == sorted(
            neighbours_pdf.vec_id, key=exact_ranking.index
        )
        recalls.append(len(set(neighbours_pdf.vec_id) & set(exact_ranking[:k])) / k)
    return np.mean(recalls)


def test_traversal_visits_all_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(70, 2)), rng.normal(size=(45, 3)))
    query = rng.normal(size=5)
    batches = list(codebooks.traverse(query))
    assert list(np.concatenate(batches)) == list(
        np.argsort(np.add.outer(*codebooks.distances(query)).ravel())
    )
    assert len(batches[0]) <= 256


def test_query_recall(spark, larger_dir):
    vectors = np.stack(
        pd.DataFrame(table(larger_dir, "embeddings")).sort_values("vec_id").embedding
    )
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, larger_dir).toPandas(), vectors, 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_duplicate_vectors_and_many_pages(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 9)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    index = build_index(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), sample_rows=500
    )
    queries_df = index.entries.where("vec_id % 20 = 0")
    results_pdf = search(index, queries_df, 10, trials=60, page_rows=16).toPandas()
    recall = validate_and_compute_recall(results_pdf, vectors, 10)
    assert index.entries.count() == 3000 and 0.9 <= recall < 1
    assert measure_recall(
        index, queries_df, spark.createDataFrame(results_pdf), 10
    ) == pytest.approx(recall)


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (3, [-9.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS cell", "2 AS page", "3 AS score"
    )
    results_df = search(
        build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0"), 20
    )
    assert_rows(results_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


def test_vectors_of_different_dimensions_are_searched_separately(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [3.0, 1.0]),
        (20, [1.0, 2.0, 3.0]),
        (21, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_rows(
        nearest_neighbours(spark, str(tmp_path)),
        [(0, 1, 2, 3.0), (0, 2, 1, 2.0), (20, 1, 21, 6.0)],
    )
    with pytest.raises(ValueError, match="lengths 2 and 3"):
        build_index(embeddings_df)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    assert search(
        build_index(embeddings_df), embeddings_df.where("vec_id = 0"), 20
    ).isEmpty()
