"""Tests that CRF marginals are exact and that scores detect toxic text. All insults are synthetic."""

import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pagesift.llm.crf import FEATURE_BITS, Chains, SpanField
from pagesift.llm.queries import toxicity
from pagesift.llm.tokens import Tokens
from pagesift.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_on_labels,
    train_on_spans,
)
from tests.brute_force import table
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

INSULTS = ["vile grubnose", "snarfwit", "utter blockwart"]


def generate_toxic_text(seed: int) -> tuple[str, list[tuple[int, int]]]:
    rng = random.Random(seed)
    text = generate_text(seed, 10)
    spans = []
    for insult in rng.sample(INSULTS, 2):
        spans.append((len(text) + 1, len(text) + 1 + len(insult)))
        text += f" {insult}, {generate_text(rng.getrandbits(32), 10)}"
    return text, spans


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            100 + seed,
            generate_text(seed, 35) if seed % 5 else generate_toxic_text(seed)[0],
        )
        for seed in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (1, 0),
        (2, None),
        (None, 1),
        (100, 0),
        (100, 1),
    ]
    return train_on_labels(
        make_documents_df(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_forward_backward_matches_enumeration():
    crf = SpanField(
        np.random.default_rng(0).normal(size=2**FEATURE_BITS), bias=-0.5, cohesion=1.7
    )
    chains = Chains(Tokens(pa.array(["a b c a", "", "d", "e f g h b i"])))
    tags = np.array(list(product([0, 1], repeat=11)))
    pairs = tags[:, :-1] * tags[:, 1:]
    potentials = np.exp(
        tags @ crf.scores(chains)
        + 1.7 * pairs @ np.array([1, 1, 1, 0, 0, 1, 1, 1, 1, 1])
    )
    unary_marginals, pairwise_marginals = crf.marginals(chains)
    assert unary_marginals == pytest.approx(potentials @ tags / potentials.sum())
    assert pairwise_marginals == pytest.approx(potentials @ pairs / potentials.sum())


def test_scores_match_enumeration_of_tag_sequences(spark, model):
    def reference_score(text: str) -> float:
        words = text.split()
        marginals_by_word = defaultdict(list)
        unary_scores = [
            model.field.scores(Chains(Tokens(pa.array([word]))))[0] for word in words
        ]
        tags = np.array(list(product([0, 1], repeat=len(words))))
        potentials = np.exp(
            tags @ unary_scores
            + model.field.cohesion * (tags[:, :-1] * tags[:, 1:]).sum(axis=1)
        )
        for word, marginal in zip(words, potentials @ tags / potentials.sum()):
            if marginal > 0.2:
                marginals_by_word[word].append(marginal)
        maxima, sums = (
            np.array(list(map(aggregate, marginals_by_word.values())))
            for aggregate in (max, sum)
        )
        word_features = (np.log1p(sums.clip(max=5)), maxima, -np.log(1.01 - maxima))
        max_marginal = maxima.max(initial=0)
        features = [
            1,
            *(np.log1p(values.sum()) for values in word_features),
            max_marginal,
            max_marginal * np.log1p(len(words)),
        ]
        return 1 / (1 + np.exp(-model.curve @ features))

    rng = random.Random(0)
    vocabulary = f"{' '.join(INSULTS)} {generate_text(0, 25)}".split()
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12))))
        for doc_id in range(60)
    ]
    scores_df = score_toxicity(make_documents_df(spark, rows), model).drop("spans")
    assert_rows(
        scores_df,
        [(doc_id, reference_score(text)) for doc_id, text in rows],
        tolerance=1e-5,
    )


def test_model_trained_on_spans_predicts_correct_offsets(spark):
    examples = (
        [generate_toxic_text(seed) for seed in range(40)]
        + [(generate_text(seed, 30), None) for seed in range(40)]
        + [(None, [])]
    )
    trained_model = train_on_spans(
        spark.createDataFrame(
            examples, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    text = (
        f"😀 é {generate_text(900, 9)} VILE Grubnose! {generate_text(901, 9)} snarfwit"
    )
    (prediction,) = score_toxicity(
        make_documents_df(spark, [(1, text)]), trained_model
    ).collect()
    assert [text[start:end] for start, end in prediction.spans] == [
        "VILE Grubnose",
        "snarfwit",
    ]
    assert prediction.score > 0.7


def test_held_out_accuracy(spark, larger_dir):
    predictions = toxicity(spark, larger_dir).toPandas()
    assert (
        len(predictions) == predictions.doc_id.nunique() == 10_000
        and predictions.score.between(0, 1).all()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.predicted == (predictions.score >= 0.7)).all()
    positive_rates = (
        predictions[predictions.held_out]
        .merge(pd.DataFrame(table(larger_dir, "labels")))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_edge_case_rows_are_not_toxic_and_long_text_is_not_truncated(spark, model):
    toxic_rows = [
        (50, generate_toxic_text(1000)[0]),
        (51, f"{generate_text(1, 60_000)} {generate_toxic_text(1001)[0]}"),
    ]
    documents_df = make_documents_df(spark, make_edge_case_rows() + toxic_rows)
    checks_df = score_toxicity(documents_df, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.1", "size(spans)"
    )
    assert_rows(
        checks_df,
        [
            *((row[0], True, 0) for row in make_edge_case_rows()),
            (50, False, 2),
            (51, False, 2),
        ],
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang"), make_edge_case_rows())
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(7, 0)], [(7, 1)], [(1, 1), (2, 0)]], ids=str)
def test_drops_no_rows_when_training_data_is_insufficient(spark, labels):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    trained_model = train_on_labels(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(documents_df, trained_model).count() == len(make_edge_case_rows())
