"""Tests that check graph algorithms against linear algebra solutions and ML models against held-out ground truth."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pagesift.operators import link_graph
from pagesift.operators.link_graph import (
    LinkGraph,
    compute_click_depths,
    compute_hits_scores,
    pagerank,
)
from pagesift.operators.related import find_related_terms
from pagesift.operators.themes import cluster_pages
from tests.brute_force import page_lines, split_page_words, table
from tests.comparison import assert_rows, collect_rows


def build_graph(spark, adjacency: dict[str, str]) -> LinkGraph:
    """Build a link graph from an adjacency list in which each URL is a single character."""
    pages = {
        link: link
        + "\n"
        + "".join(f'<a href="{target}">' for target in adjacency[link])
        for link in adjacency
    }
    return LinkGraph.of(
        spark.createDataFrame(pages.items(), "path string, content string")
    )


def test_pagerank_handles_spider_trap_isolated_node_and_skewed_source(
    spark, large_data_plans
):
    graph = build_graph(
        spark, {"a": "bcdeaz", "b": "c", "c": "bb", "d": "", "e": "", "f": ""}
    )
    raw_ranks = np.array([1, 2.25, 2.25, 1.125, 1.125, 1])
    expected = zip(
        "abcdef",
        [0, 2, 2, 1, 1, 0],
        [4, 1, 1, 0, 0, 0],
        (raw_ranks / raw_ranks.sum()).tolist(),
    )
    assert_rows(pagerank(graph, damping=0.5, tolerance=1e-6), expected, tolerance=1e-6)


def test_click_depth_handles_long_chain_with_back_edges(spark):
    chain = "abcdefghijklmnopqrstuvwxyz"
    adjacency = {
        link: "a" + chain[max(depth - 1, 0) : depth + 2]
        for depth, link in enumerate(chain)
    }
    depths_df = compute_click_depths(
        build_graph(spark, {**adjacency, "?": "z"}), "a"
    ).drop("matches")
    assert_rows(depths_df, [*zip(chain, range(26)), ("?", None)])


def test_graph_without_edges(spark):
    graph = build_graph(spark, {"a": "a", "b": "z"})
    assert_rows(pagerank(graph), [("a", 0, 0, 0.5), ("b", 0, 0, 0.5)])
    assert_rows(
        compute_hits_scores(graph, iterations=2), [("a", 0.0, 0.0), ("b", 0.0, 0.0)]
    )
    assert_rows(
        compute_click_depths(graph, "z").drop("matches"), [("a", None), ("b", None)]
    )


def test_clustering_handles_mostly_duplicate_pages(spark):
    texts = ["a b", "c d", "e"] * 10 + ["unique", None]
    pages_df = spark.createDataFrame(
        [(str(path), text) for path, text in enumerate(texts)],
        "path string, content string",
    )
    clusters = dict(collect_rows(cluster_pages(pages_df)))
    assert len(clusters) == len(texts)
    assert (
        len({(texts[path], clusters[str(path)]) for path in range(30)})
        == len(set(clusters.values()))
        == 3
    )


def test_related_terms_recover_synthetic_topics(spark):
    # Each synthetic page mixes one topic's vocabulary with stop words shared by all pages.
    rng = random.Random(1)
    topics = [[f"t{topic}w{word}" for word in range(8)] for topic in range(20)]
    texts = [
        " ".join(rng.choices([*topic, "the", "of"], k=150))
        for topic in topics
        for _ in range(4)
    ]
    pages_df = spark.createDataFrame(
        [(f"link\n<p>{text}.</p>",) for text in texts] + [(None,), ("",)],
        "content string",
    )
    keywords = [(0, "t0w0"), (1, "t1w0 t1w1"), (2, None), (3, ""), (4, "unheard")]
    results = find_related_terms(
        pages_df,
        spark.createDataFrame(keywords, "keyword_id bigint, keyword string"),
        limit=5,
    ).collect()
    assert sorted((row.keyword_id, row.position) for row in results) == [
        (key, n) for key in (0, 1) for n in range(1, 6)
    ]
    for row in results:
        assert (
            row.term in topics[row.keyword_id] and row.term not in row.keyword.split()
        )
        assert row.similarity == pytest.approx(0.85, abs=0.15)


def compute_cosine_matrix(tables_dir: str) -> pd.DataFrame:
    pages = {
        row["path"]: row["content"]
        for row in table(tables_dir, "crawl_pages")
        if split_page_words(row["content"])
    }
    term_counts = (
        pd.DataFrame([Counter(split_page_words(content)) for content in pages.values()])
        .fillna(0)
        .to_numpy()
    )
    tfidf = term_counts * np.log(
        len(term_counts) / np.count_nonzero(term_counts, axis=0)
    )
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
    link_ids, _ = pd.factorize(
        pd.Series([page_lines(content)[0] for content in pages.values()])
    )
    return pd.DataFrame(
        tfidf @ tfidf.T * (link_ids[:, None] != link_ids), list(pages), list(pages)
    )


def test_graph_iterations_do_not_modify_caller_session_config(spark, monkeypatch):
    pages_df = spark.createDataFrame(
        [("p", 'a\nhref="b"'), ("q", 'b\nhref="a"')], "path string, content string"
    )
    original_conf = spark.conf.getAll
    conf_snapshots = []
    original_checkpoint = link_graph.checkpoint
    monkeypatch.setattr(
        link_graph,
        "checkpoint",
        lambda df: conf_snapshots.append(spark.conf.getAll) or original_checkpoint(df),
    )
    ranks_df = link_graph.pagerank(link_graph.LinkGraph.of(pages_df), tolerance=0.1)
    assert (
        ranks_df.sparkSession is spark
        and conf_snapshots
        and all(conf == original_conf for conf in conf_snapshots)
    )
