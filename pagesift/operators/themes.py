"""Cluster pages by topic using k-means on their TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, struct
from pyspark.sql.types import StructType

from pagesift.functions.arrays import array_sum, map_runs
from pagesift.operators.term_weights import tf_idf
from pagesift.sources.tables import read_parquet, write_parquet
from pagesift.workspace import new_scratch_folder

_DIMENSIONS = 2**15


def cluster_pages(
    pages: DataFrame,
    n_clusters: int = 20,
    min_doc_freq: int = 5,
    max_iterations: int = 10,
) -> DataFrame:
    """Return ``(path, cluster)`` for every page, using the words that occur in at least ``min_doc_freq`` pages.

    Pages without any such word are excluded from training: as an initial centroid, the zero vector would be
    closer to every page than any other page is.
    """
    vectors = Normalizer(inputCol="vector", outputCol="features").transform(
        _build_hashed_vectors(pages, min_doc_freq)
    )
    training_data = vectors.filter("has_terms")
    if training_data.isEmpty():
        return vectors.select("path", lit(0).alias("cluster"))
    # The block solver fails when duplicate pages leave fewer distinct initial centroids than clusters.
    kmeans = KMeans(
        k=n_clusters,
        initMode="random",
        solver="row",
        maxIter=max_iterations,
        predictionCol="cluster",
        seed=1,
    )
    return kmeans.fit(training_data).transform(vectors).select("path", "cluster")


def _build_hashed_vectors(pages: DataFrame, min_doc_freq: int) -> DataFrame:
    """Return ``(path, has_terms, vector)`` with a hashed TF-IDF vector for each page.

    Signed feature hashing keeps every word and approximately preserves distances, while the centroids, which
    each task holds in memory, stay the same size regardless of vocabulary size. The vectors are written in
    the sparse vector storage format and read back as ``VectorUDT``, which avoids serializing them to Python.
    """
    entry_expr = f"struct(pmod(hash(word), {_DIMENSIONS}) AS index, if(xxhash64(word) < 0, -weight, weight) AS value)"
    page_entries = (
        tf_idf(pages, min_doc_freq)
        .filter("weight > 0")
        .groupBy("path")
        .agg(expr(f"collect_list({entry_expr}) AS cells"))
    )
    page_entries = page_entries.withColumn(
        "cells",
        map_runs(
            col("cells"), key=lambda entry: entry["index"], summarize=_sum_vector_entry
        ),
    )
    vector_expr = (
        f"struct(0Y AS type, {_DIMENSIONS} AS size, "
        "coalesce(cells.index, array()) AS indices, coalesce(cells.value, array()) AS values) AS vector"
    )
    vector_structs = (
        pages.select("path")
        .join(page_entries, "path", "left")
        .selectExpr("path", "cells IS NOT NULL has_terms", vector_expr)
    )
    folder = new_scratch_folder(pages.sparkSession, "vectors")
    write_parquet(vector_structs, folder)
    schema = (
        StructType()
        .add("path", "string")
        .add("has_terms", "boolean")
        .add("vector", VectorUDT())
    )
    return read_parquet(pages.sparkSession, schema, folder)


def _sum_vector_entry(cells: Column, start: Column, size: Column) -> Column:
    total = array_sum(F.slice(cells, start + 1, size)["value"], "double")
    return struct(get(cells, start)["index"].alias("index"), total.alias("value"))
