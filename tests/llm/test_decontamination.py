"""Tests that verbatim and edited benchmark items are detected and chance overlaps are ignored. All items are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakRule,
    decontaminate,
    find_leaks,
    smith_waterman,
)
from pagesift.llm.queries import benchmark_decontamination
from tests.brute_force import table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

RULE = LeakRule()
ITEMS = {
    1: generate_text(1001, 30),
    2: generate_text(1002, 40, "east"),
    3: generate_text(1003, 1000, "north"),
    4: "what is six times seven",
}


def local_alignment_score(item: list, passage: list) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for column, passage_word in enumerate(passage):
            diagonal_score = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(
                max(0, diagonal_score, prev_row[column + 1] + GAP, row[-1] + GAP)
            )
        best_score = max(best_score, *row)
    return best_score


def find_leaks_brute_force(texts: dict, item_texts: dict) -> set[tuple]:
    """Return ``(doc_id, item_id)`` for every leak by aligning each item against each full document."""
    vocab = defaultdict(lambda: len(vocab))

    def encode_words(text: str) -> list[int]:
        return [vocab[word] for word in re.findall(r"[^\W_]+", text.lower())]

    encoded_items = list(map(encode_words, item_texts.values()))
    lengths = np.array(list(map(len, encoded_items)))
    padded_items = np.array(
        [item + [-1] * (lengths.max() - len(item)) for item in encoded_items]
    )
    leak_pairs = set()
    for doc_id, text in texts.items():
        scores = smith_waterman(
            padded_items, np.tile(encode_words(text), (len(padded_items), 1))
        )[0]
        leak_pairs |= {
            (doc_id, item_id)
            for item_id, is_leak in zip(
                item_texts, scores >= RULE.required_scores(lengths)
            )
            if is_leak
        }
    return leak_pairs


def find_leak_pairs(spark, texts: dict, item_texts: dict) -> set[tuple]:
    benchmark_df = spark.createDataFrame(
        item_texts.items(), "item_id long, text string"
    )
    leaks_df = find_leaks(make_documents_df(spark, list(texts.items())), benchmark_df)
    return set(collect_rows(leaks_df.selectExpr("doc_id", "explode(leaks.item_id)")))


def mutate_item(item_id: int, interval: int, replacement: str) -> str:
    words = ITEMS[item_id].split()
    return " ".join(
        word if position % interval else replacement.format(word)
        for position, word in enumerate(words, start=1)
    )


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{generate_text(seed, seed % 97)} {passage} {generate_text(-seed, 50)}"


@pytest.fixture(scope="module")
def items(spark):
    edge_case_rows = [
        (5, None),
        (6, ""),
        (7, "ma"),
        (8, ITEMS[1]),
        (1, ITEMS[1]),
        (None, generate_text(1004, 20)),
    ]
    return spark.createDataFrame(
        [*ITEMS.items(), *edge_case_rows], "item_id long, text string"
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), min_size=1, max_size=25)] * 2)
def test_smith_waterman_matches_reference(item, passage):
    (score,), (first,), (last,) = smith_waterman(np.array([item]), np.array([passage]))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[first : last + 1])
    )


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(block_bytes=3000)],
    ids=["one block", "several blocks"],
)
def test_removes_edited_copies_and_keeps_clean_edge_case_rows(spark, items, rule):
    passages = [
        (ITEMS[1].upper().replace(" ", ",\n"), [1]),
        (mutate_item(1, 3, "other"), [1]),
        (mutate_item(2, 4, ""), [2]),
        (mutate_item(2, 2, "{} also"), [2]),
        (" ".join(ITEMS[3].split()[500:515]), [3]),
        (f"What is “six” times seven? {mutate_item(1, 5, 'x')}", [4, 1]),
        (generate_text(1004, 20), [None]),
        (" ".join(ITEMS[1].split()[:7]), []),
        (" ".join(reversed(ITEMS[2].split())), []),
    ]
    rows = [
        (100 + seed, embed_in_prose(100 + seed, passage), leaks)
        for seed, (passage, leaks) in enumerate(passages)
    ]
    rows += [(*row[:2], []) for row in make_edge_case_rows()] + [
        (None, f"{generate_text(1, 60_000)} {ITEMS[2]}", [2]),
        rows[0],
    ]
    corpus_df = make_documents_df(spark, [row[:2] for row in rows])
    assert_rows(
        find_leaks(corpus_df, items, rule).select("doc_id", "leaks.item_id"),
        [(row[0], row[2]) for row in rows],
    )
    clean_df = decontaminate(corpus_df, items, rule)
    assert clean_df.columns == corpus_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [row[:2] for row in rows if not row[2]]
    )


def test_reports_offsets_and_similarity_for_frequent_leak(spark, items):
    passage = mutate_item(1, 4, "😀😀")
    texts = [embed_in_prose(seed, passage) for seed in range(300)]
    for doc_id, leaks in find_leaks(
        make_documents_df(spark, list(enumerate(texts))), items
    ).collect():
        ((item_id, similarity, start, end),) = leaks
        assert (item_id, texts[doc_id][start:end]) == (1, passage)
        assert similarity == local_alignment_score(
            ITEMS[1].split(), re.findall(r"\w+", passage)
        ) / (MATCH * 30)


def test_detects_verbatim_excerpt_regardless_of_word_frequency(spark, items):
    excerpt = " ".join(ITEMS[2].split()[5:18])
    assert decontaminate(
        make_documents_df(spark, [(doc_id, excerpt) for doc_id in range(3000)]), items
    ).isEmpty()


@pytest.mark.parametrize("n_items", [16, 1000])
def test_detects_all_verbatim_leaks_when_items_share_a_prefix(spark, n_items):
    shared_prefix = generate_text(2000, 20)
    item_texts = {
        item_id: f"{shared_prefix} {generate_text(3000 + item_id, 25, 'north')}"
        for item_id in range(n_items)
    }
    excerpts = [
        " ".join(shared_prefix.split()[start : start + 13 - start % 2])
        for start in range(8)
    ]
    texts = {
        seed: embed_in_prose(seed, passage)
        for seed, passage in enumerate([shared_prefix, ""] * 6 + excerpts)
    }
    expected = find_leaks_brute_force(texts, item_texts)
    assert (
        len(expected) >= 10 * n_items
        and find_leak_pairs(spark, texts, item_texts) == expected
    )


@pytest.mark.parametrize(
    "edit",
    [
        lambda word, filler_word, position, random_bits: f"{word} {filler_word}",
        lambda word, filler_word, position, random_bits: (
            filler_word if position % 2 else word
        ),
        lambda word, filler_word, position, random_bits: "" if position % 2 else word,
        lambda word, filler_word, position, random_bits: (
            filler_word,
            "",
            f"{word} {filler_word}",
            word,
            word,
            word,
        )[random_bits % 6],
    ],
    ids=["inserted", "alternating", "thinned", "random"],
)
def test_recall_of_edited_copies_against_brute_force(spark, sample_dir, edit):
    item_texts = {
        row["item_id"]: row["text"] for row in table(sample_dir, "benchmark")[:100]
    }
    background_texts = {
        row["doc_id"]: row["text"] for row in table(sample_dir, "documents")
    }
    rng = random.Random(0)
    filler_words = " ".join(background_texts.values()).split()

    def make_edited_copy(text: str) -> str:
        words = (
            edit(word, rng.choice(filler_words), position, rng.getrandbits(16))
            for position, word in enumerate(text.split())
        )
        return " ".join(
            [
                *rng.sample(filler_words, rng.randint(0, 40)),
                *words,
                *rng.sample(filler_words, 9),
            ]
        )

    edited_copies = {
        -1 - item_id: make_edited_copy(text) for item_id, text in item_texts.items()
    }
    expected = find_leaks_brute_force(edited_copies, item_texts)
    actual = {
        leak
        for leak in find_leak_pairs(spark, background_texts | edited_copies, item_texts)
        if leak[0] in edited_copies
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 10


def test_handles_empty_corpus_and_empty_benchmark(spark, items):
    assert find_leaks(make_documents_df(spark, []), items).isEmpty()
    assert decontaminate(
        make_documents_df(spark, make_edge_case_rows()), items.limit(0)
    ).count() == len(make_edge_case_rows())


def test_query_flags_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[shift:] for shift in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in table(sample_dir, "benchmark"))
    )
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in table(sample_dir, "documents")
    ]
    assert any(flagged for _, flagged in expected)
    assert_rows(
        benchmark_decontamination(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
