"""Tests that iterative frequent n-gram mining matches a brute-force count of all n-grams."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import udf

from pagesift.functions.text import words as split_words
from pagesift.operators.words import find_frequent_ngrams
from pagesift.session import SEGMENT_BYTES, overridden
from tests.comparison import assert_rows

LINES_SCHEMA = "path string, line string"


def count_phrases_brute_force(
    lines: list[tuple[str, str | None]], min_count: int, max_words: int
) -> list[tuple]:
    paths_by_ngram = defaultdict(list)
    for path, line in lines:
        words = (line or "").split()
        for n_words in range(2, max_words + 1):
            for start in range(len(words) - n_words + 1):
                paths_by_ngram[
                    " ".join(words[start : start + n_words]), n_words
                ].append(path)
    return [
        (*ngram, len(paths), len(set(paths)))
        for ngram, paths in paths_by_ngram.items()
        if len(paths) >= min_count
    ]


@pytest.mark.parametrize(("min_count", "max_words"), [(1, 2), (3, 4)])
def test_frequent_ngrams_match_brute_force(spark, each_plan, min_count, max_words):
    rng = random.Random(1)
    lines = [
        (f"page-{n % 7}", " \t".join(rng.choices("abcd", k=rng.randrange(9))))
        for n in range(120)
    ]
    lines += [("stuffed", "a " * 500), ("blank", ""), ("unreadable", None)]
    result_df = find_frequent_ngrams(
        spark.createDataFrame(lines, LINES_SCHEMA), min_count, max_words
    )
    assert_rows(result_df, count_phrases_brute_force(lines, min_count, max_words))


def test_empty_input_returns_no_ngrams(spark):
    assert find_frequent_ngrams(
        spark.createDataFrame([], LINES_SCHEMA), max_words=3
    ).isEmpty()


def test_rejects_max_words_below_two(spark):
    with pytest.raises(ValueError, match="two words"):
        find_frequent_ngrams(spark.createDataFrame([], LINES_SCHEMA), max_words=1)


def test_page_split_across_segments_is_counted_once(spark):
    lines = [("huge", "a b c")] * 50 + [("small", "a b"), ("other", "b c a b")]
    with overridden(spark, {SEGMENT_BYTES.name: 100}):
        result_df = find_frequent_ngrams(
            spark.createDataFrame(lines, LINES_SCHEMA), 2, 3
        )
    assert_rows(result_df, count_phrases_brute_force(lines, 2, 3))


@pytest.mark.parametrize("segment_bytes", [100, SEGMENT_BYTES.default])
def test_each_line_is_tokenized_once_for_all_ngram_lengths(
    spark, monkeypatch, segment_bytes
):
    lines = [("huge", "a b c d e")] * 20 + [("small", "a b c d e f")]
    split_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda line: split_count.add(1) or line, useArrow=False)
    monkeypatch.setattr(
        "pagesift.operators.words.words", lambda line: split_words(counting_udf(line))
    )
    with overridden(spark, {SEGMENT_BYTES.name: segment_bytes}):
        result_df = find_frequent_ngrams(spark.createDataFrame(lines, LINES_SCHEMA), 2)
    assert_rows(result_df, count_phrases_brute_force(lines, 2, 5))
    assert split_count.value == len(lines)


def test_page_count_excludes_null_paths_and_frequency_includes_duplicate_lines(spark):
    lines = [
        (None, "a\vb c d"),
        ("p", " a\vb\fc\td "),
        ("p", " a\vb\fc\td "),
        ("p", None),
        ("q", ""),
        ("q", "c"),
    ]
    result_df = find_frequent_ngrams(spark.createDataFrame(lines, LINES_SCHEMA), 3, 4)
    assert_rows(
        result_df, [("a\vb c", 2, 3, 1), ("c d", 2, 3, 1), ("a\vb c d", 3, 3, 1)]
    )
