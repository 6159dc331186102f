"""Tests that importance weights are the likelihood ratio of two n-gram models and that sampling is proportional to weight."""

import math
import re
from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest

from pagesift.llm.quality import gumbel_top_k, importance_weights, resample
from pagesift.llm.queries import quality_resampling
from tests.brute_force import table
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def features(text: str | None) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    return [*tokens, *pairwise(tokens)]


def test_weights_match_unhashed_counts(spark):
    rows = list(
        enumerate(
            ["The cat sat.", "the cat ran", "$$$ BUY $$$ buy", "the cat ran", "", None]
        )
    )
    raw_counts, target_counts = (
        Counter(ngram for _, text in subset for ngram in features(text))
        for subset in (rows, rows[:2])
    )

    def compute_log_ratio(ngram: str | tuple) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + 2**16)
        return math.log(
            (target_counts[ngram] + 2**16 * raw_prob)
            / (target_counts.total() + 2**16)
            / raw_prob
        )

    weights_df = importance_weights(
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[:2]),
        bucket_bits=16,
    ).drop("row_key")
    assert_rows(
        weights_df,
        [
            (doc_id, sum(map(compute_log_ratio, features(text))))
            for doc_id, text in rows
        ],
    )


def test_samples_rows_in_proportion_to_weight(spark):
    log_weight_expr = "ln(1 + id % 2 * 2) AS log_weight"
    weights_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "string(id) AS row_key", log_weight_expr
    )
    sample_pdf, other_sample_pdf = (
        gumbel_top_k(weights_df, 2000, seed=seed).where("selected").toPandas()
        for seed in (0, 1)
    )
    assert len(sample_pdf) == 2000 and (sample_pdf.doc_id % 2).mean() == pytest.approx(
        0.75, abs=0.03
    )
    assert len(set(sample_pdf.doc_id) & set(other_sample_pdf.doc_id)) < 200


def test_resample_keeps_text_similar_to_target_and_drops_noisy_text(spark):
    clean_rows = [(seed, generate_text(seed, 200)) for seed in range(60)]
    noisy_rows = [
        (seed, generate_text(seed, 100).replace(" ", " ### ")) for seed in range(60, 90)
    ]
    corpus_df = make_documents_df(spark, clean_rows + noisy_rows)
    sample_df = resample(
        corpus_df, make_documents_df(spark, [(0, generate_text(1000, 20_000))]), 60
    )
    assert sample_df.columns == corpus_df.columns
    assert_rows(sample_df.select("doc_id", "text"), clean_rows)


def test_query_selects_high_quality_documents(spark, sample_dir):
    results_pdf = quality_resampling(spark, sample_dir).toPandas()
    labels_pdf = pd.DataFrame(table(sample_dir, "labels"))
    assert len(results_pdf) == 1000 and results_pdf.selected.sum() == round(
        1000 * labels_pdf.quality.mean()
    )
    assert (
        results_pdf.priority[results_pdf.selected].min()
        > results_pdf.priority[~results_pdf.selected].max()
    )
    selection_rates = results_pdf.merge(labels_pdf).groupby("quality").selected.mean()
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.15


def test_selects_held_out_high_quality_documents(spark, sample_dir):
    corpus_df = make_documents_df(
        spark, [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    )
    labels_pdf = pd.DataFrame(table(sample_dir, "labels"))
    target_df = corpus_df.where(
        corpus_df.doc_id.isin(
            labels_pdf.query("quality == 1 and doc_id % 2 == 0").doc_id.tolist()
        )
    )
    results_pdf = gumbel_top_k(
        importance_weights(corpus_df, target_df),
        round(1000 * labels_pdf.quality.mean()),
    ).toPandas()
    selection_rates = (
        results_pdf.merge(labels_pdf.query("doc_id % 2 == 1"))
        .groupby("quality")
        .selected.mean()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.3


def test_edge_case_rows_are_weighted_and_resampled_towards_target(spark, each_plan):
    corpus_df = make_documents_df(spark, make_edge_case_rows())
    target_df = make_documents_df(spark, [(0, generate_text(1000, 5000, "east"))])
    weights_pdf = importance_weights(corpus_df, target_df).toPandas()
    assert (
        weights_pdf.log_weight.map(math.isfinite).all()
        and weights_pdf.query("doc_id in [7, 8]").log_weight.nunique() == 1
    )
    assert list(weights_pdf.query("doc_id in [1, 2, 3]").log_weight) == [0, 0, 0]
    assert_rows(
        resample(corpus_df, target_df, 1).select("doc_id", "lang", "_slot"),
        [(9, "east", "_slot")],
    )


@pytest.mark.parametrize("k", [0, 5, 99])
def test_handles_edge_case_rows_with_empty_target(spark, k):
    actual = gumbel_top_k(
        importance_weights(
            make_documents_df(spark, make_edge_case_rows()),
            make_documents_df(spark, []),
        ),
        k,
    ).toArrow()
    assert_rows(
        actual.select(["doc_id", "log_weight"]),
        [(row[0], 0.0) for row in make_edge_case_rows()],
    )
    assert sum(actual["selected"].to_pylist()) == min(k, len(make_edge_case_rows()))


def test_handles_empty_input(spark):
    assert resample(
        make_documents_df(spark, []), make_documents_df(spark, make_edge_case_rows()), 3
    ).isEmpty()
