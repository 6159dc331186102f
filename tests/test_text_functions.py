"""Test column expressions against Python string methods on all short combinations of edge-case fragments."""

import re
import unicodedata
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import coalesce, lit, when

from pagesift.functions import pairs, paths, text, times
from tests import brute_force
from tests.comparison import assert_rows, collect_rows

FRAGMENTS = [
    "cat",
    "Cat",
    " ",
    "\n",
    "\r",
    "\ufeff",
    "\x0b",
    "\f",
    "😀",
    "𠮷",
    "\u0301",
]
TEXTS = [
    None,
    *(
        "".join(fragments)
        for size in range(4)
        for fragments in product(FRAGMENTS, repeat=size)
    ),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(
        [(content,) for content in TEXTS], "content string"
    ).cache()


def evaluate(spark, expressions, values, data_type="string") -> list[tuple]:
    return collect_rows(
        spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).select(*expressions)
    )


def test_extracts_lines_links_and_words(texts):
    link = when(text.has_lines("content"), text.first_line("content"))
    result_df = texts.dropna().select(
        "content", text.split_lines("content"), link, text.page_words("content")
    )
    lines = {content: brute_force.page_lines(content) for content in TEXTS[1:]}
    assert_rows(
        result_df,
        [
            (
                content,
                lines[content],
                next(iter(lines[content]), None),
                brute_force.split_page_words(content),
            )
            for content in lines
        ],
    )


@pytest.mark.parametrize(
    "keyword",
    [
        "cat",
        "cat cat",
        "c.t",
        "",
        None,
        " ",
        "\ufeff",
        "\ufeffcat",
        "t\nc",
        "😀",
        "\\E",
    ],
)
def test_hits_count_lines_containing_keyword(texts, keyword):
    result_df = texts.select(
        "content",
        text.count_hits("content", keyword),
        text.count_hits_per_row("content", text.literal(keyword)),
        coalesce(text.has_match("content", keyword), lit(False)),
    )
    expected_hits = [
        sum(
            keyword is not None and keyword in line
            for line in brute_force.page_lines(page)
        )
        for page in TEXTS
    ]
    assert_rows(
        result_df,
        [
            (content, count, count, count > 0)
            for content, count in zip(TEXTS, expected_hits)
        ],
    )


def test_whole_word_match_requires_no_adjacent_letter_mark_or_number(texts):
    def has_whole_word(line: str) -> bool:
        adjacent_chars = (
            line[: match.start()][-1:] + line[match.end() :][:1]
            for match in re.finditer("[Cc]at", line)
        )
        return any(
            all(unicodedata.category(char)[0] not in "LMN" for char in pair)
            for pair in adjacent_chars
        )

    expected = [
        (content, sum(map(has_whole_word, brute_force.page_lines(content))))
        for content in TEXTS
    ]
    assert_rows(
        texts.select("content", text.count_whole_word_hits("content", "cat")), expected
    )


def test_snippets_count_code_points(spark):
    snippets = [text.snippet("value", lit(keyword), 2) for keyword in ("cat", "")]
    actual = evaluate(spark, snippets, ["😀😀😀cat😀é cat", "cat", "xcat"])
    assert actual == [("😀😀cat😀é", "😀😀"), ("cat", "ca"), ("xcat", "xc")]


def test_path_functions(spark):
    expressions = [
        paths.path_prefixes("value"),
        paths.parent_folders("value"),
        paths.normalize_folder("value"),
    ]
    assert evaluate(spark, expressions, ["a/b/c", "a", "/a//", "/"]) == [
        (["a", "a/b", "a/b/c"], ["", "a/", "a/b/"], "a/b/c"),
        (["a"], [""], "a"),
        (["", "/a", "/a/", "/a//"], ["", "/", "/a/", "/a//"], "/a"),
        (["", "/"], ["", "/"], None),
    ]
    under_folder_flags = evaluate(
        spark,
        [paths.is_under_folder("value", lit("a/b"))],
        ["a/b", "a/b/c", "a/bc", "a"],
    )
    assert under_folder_flags == [(True,), (True,), (False,), (False,)]


def test_parse_pair_splits_on_last_separator(spark):
    expected = {
        "a:::///1": ("a", 1, None),
        "x:::///y:::///-02": ("x:::///y", -2, None),
        ":::///+3": ("", 3, None),
        "a:::///": (None, None, "bad_count"),
        "a:::///1 ": (None, None, "bad_count"),
        "a:::///1\n": (None, None, "bad_count"),
        "a:::///" + "1" * 19: (None, None, "bad_count"),
        "12": (None, None, "no_separator"),
        None: (None, None, "no_separator"),
    }
    assert evaluate(
        spark, pairs.parse_pair("value", pairs.HITS_SEPARATOR), expected
    ) == list(expected.values())


def test_days_and_hours_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 10, tzinfo=UTC),
    ]
    expressions = [
        times.utc_day("value"),
        times.period_start("value", timedelta(hours=1)),
    ]
    assert evaluate(spark, expressions, timestamps, "timestamp") == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC)),
        (date(2024, 3, 10), timestamps[1]),
    ]
