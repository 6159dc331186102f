"""Tests that suffix automata match greedy longest-substring parsing and that phrase counts identify the language."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.batches import sizes_to_offsets
from pagesift.llm.language_id import (
    ReferenceAutomaton,
    count_phrases,
    identify_languages,
    filter_by_language,
    suffix_automaton,
    train_language_id_model,
)
from pagesift.llm.queries import language_id
from tests.brute_force import table
from tests.comparison import assert_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def count_greedy_phrases(reference: bytes, text: bytes) -> int:
    n_phrases, start = bool(text), 0
    for end in range(1, len(text)):
        if text[start : end + 1] not in reference:
            n_phrases, start = n_phrases + 1, end
    return n_phrases


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 110)
    ]
    return train_language_id_model(
        make_documents_df(
            spark, [*rows, (1, None, "silent"), (2, "12", "digits"), (3, "abc", None)]
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=3
    ),
    st.lists(st.text("abcé", max_size=40).map(str.encode), max_size=5),
)
def test_phrase_counts_match_substring_search(references, texts):
    automata = [
        ReferenceAutomaton("", len(reference), suffix_automaton(reference))
        for reference in references
    ]
    actual = count_phrases(
        automata,
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets(list(map(len, texts))),
    )
    assert actual.tolist() == [
        [count_greedy_phrases(reference, text) for text in texts]
        for reference in references
    ]


def test_held_out_accuracy(spark, sample_dir):
    predictions_pdf = (
        language_id(spark, sample_dir)
        .toPandas()
        .merge(pd.DataFrame(table(sample_dir, "documents")))
    )
    assert len(predictions_pdf) == 1000 and predictions_pdf.score.between(0, 1).all()
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.99


def test_predictions_and_scores_match_substring_search(spark):
    training_texts = {
        lang: generate_text(0, 40, lang)[: 25 + 15 * i].strip()
        for i, lang in enumerate(sorted(SYLLABLES))
    }
    small_model = train_language_id_model(
        make_documents_df(
            spark, [(0, text, lang) for lang, text in training_texts.items()]
        )
    )
    references = [f" {text} ".encode() for text in training_texts.values()]
    bits_per_phrase = np.log2([len(reference) + 1 for reference in references])
    expected = []
    texts = [
        f"{generate_text(seed, seed, lang).title()}, 12 {generate_text(-seed, 3)}!"
        for lang in training_texts
        for seed in range(1, 9)
    ]
    for doc_id, text in enumerate(texts):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ").encode()
        phrase_counts = np.array(
            [count_greedy_phrases(reference, normalized) for reference in references]
        )
        likelihoods = np.exp(-phrase_counts * bits_per_phrase / bits_per_phrase.mean())
        best = likelihoods.argmax()
        expected.append(
            (
                doc_id,
                list(training_texts)[best],
                likelihoods[best]
                / likelihoods.sum()
                * (1 - phrase_counts[best] / len(normalized)),
            )
        )
    assert_rows(
        identify_languages(
            make_documents_df(spark, list(enumerate(texts))), small_model
        ),
        expected,
    )


def test_trains_on_text_larger_than_sample_and_enforces_max_languages(spark):
    large_text = f"{generate_text(1, 10_000, 'east')} " * 90
    assert len(large_text.encode()) > 9 * 2**20
    labelled_df = make_documents_df(
        spark, [(1, large_text, "east"), (2, generate_text(2, 500), "south")]
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [(3, generate_text(3, 20, "east"))]),
        train_language_id_model(labelled_df),
    )
    assert_rows(predictions_df.drop("score"), [(3, "east")])
    with pytest.raises(ValueError, match="3 languages"):
        train_language_id_model(
            make_documents_df(spark, make_edge_case_rows()), max_languages=2
        )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions_df = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), model
    )
    checks_df = predictions_df.selectExpr(
        "doc_id", "lang_pred = 'und' AND score = 0", "score BETWEEN 0 AND 1"
    )
    assert_rows(
        checks_df,
        [
            (doc_id, not has_letter(text), True)
            for doc_id, text, _ in make_edge_case_rows()
        ],
    )
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_filter_uses_full_text_and_rejects_unknown_scripts(spark, model):
    texts = [
        f"{generate_text(1, 2000, 'north')} {generate_text(2, 60_000)}",
        generate_text(3, 9, "east").upper(),
        "漢字のテキスト",
        None,
    ]
    corpus_df = make_documents_df(
        spark, [(doc_id, text, "north") for doc_id, text in enumerate(texts)]
    )
    assert filter_by_language(corpus_df, model).columns == corpus_df.columns
    assert_rows(filter_by_language(corpus_df, model).select("doc_id"), [(0,), (1,)])
    assert_rows(
        filter_by_language(corpus_df, model, ["south"]).select("doc_id"), [(0,)]
    )


def test_breaks_ties_alphabetically_by_language(spark):
    corpus_df = make_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")]
    )
    assert_rows(
        identify_languages(corpus_df, train_language_id_model(corpus_df)).drop("score"),
        [(1, "a"), (2, "a")],
    )


def test_model_without_labels_predicts_und_and_keeps_text_with_letters(spark):
    corpus_df = make_documents_df(spark, [(1, "words"), (2, "12")])
    empty_model = train_language_id_model(corpus_df)
    assert_rows(
        identify_languages(corpus_df, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows(filter_by_language(corpus_df, empty_model).select("doc_id"), [(1,)])
