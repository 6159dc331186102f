"""Test that skew-safe operators match their built-in equivalents and distribute hot keys across partitions."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, spark_partition_id, zeroifnull

from pagesift.operators import standing
from pagesift.operators.joins import SaltedRows, lookup_join, prefilter, split_by_keys
from pagesift.operators.matching import match_keywords
from pagesift.operators.ordering import get_top_n_per_group, with_position, with_rank
from pagesift.operators.running import (
    with_running_aggregates_by_page,
    with_running_aggregates,
    max_preceding,
    min_following,
    sum_preceding,
)
from pagesift.operators.spelling import suggest_spellings
from pagesift.session import BROADCAST_BYTES, overridden
from tests.brute_force import edit_distance
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, two thirds of which have the path "hot"."""
    path_expr = "if(id % 3 > 0, 'hot', string(id % 100)) AS path"
    return spark.range(3000).selectExpr(
        path_expr, "id * 2 - 50 AS line_no", "nullif(pmod(hash(id), 9), 0) AS value"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, each_plan, how):
    df = skewed.replace("6", None, "path")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
        "path string, n int",
    )
    assert_rows(
        lookup_join(df, lookup_df, ["path"], how),
        collect_rows(df.join(lookup_df, "path", how)),
    )


def test_salting_distributes_hot_key(skewed, large_data_plans):
    lookup_df = skewed.groupBy("path").agg(F.max("value").alias("best"))
    assert largest_partition_fraction(skewed.join(lookup_df, "path")) > 0.66
    assert (
        largest_partition_fraction(SaltedRows.of(skewed, ["path"]).join(lookup_df))
        < 0.5
    )


def test_salting_distributes_identical_rows(spark, large_data_plans):
    df = spark.range(3000, numPartitions=12).selectExpr("id DIV 3000 AS key")
    assert (
        largest_partition_fraction(SaltedRows.of(df, ["key"]).join(df.distinct())) < 0.7
    )


def test_top_n_per_group_above_limit_pushdown_threshold(skewed):
    position = row_number().over(Window.partitionBy("path").orderBy("line_no"))
    expected_df = skewed.withColumn("position", position).filter("position <= 1001")
    assert_rows(
        get_top_n_per_group(skewed, ["path"], ["line_no"], 1001),
        collect_rows(expected_df),
    )


def test_split_by_keys_preserves_all_rows(spark, skewed, each_plan):
    candidate_df, unmatched_df = split_by_keys(
        skewed, spark.createDataFrame([("3",), ("3",), (None,)], "path string")
    )
    assert_rows(candidate_df.union(unmatched_df), collect_rows(skewed))
    assert unmatched_df.filter("path = '3'").isEmpty()


def test_prefilter_drops_most_unmatched_rows_with_small_broadcast_limit(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    with overridden(spark, {BROADCAST_BYTES.name: 4096}):
        filtered_df = prefilter(df, keys_df)
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 2500


@pytest.mark.parametrize("by", [[], ["path"]], ids=str)
def test_rank_matches_window_rank(skewed, each_plan, by):
    scored_df = skewed.dropna().withColumnRenamed("value", "score")
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc("score")))
    assert_rows(
        with_rank(scored_df, by), collect_rows(scored_df.withColumn("rank", rank))
    )


def test_position_matches_window_row_number(skewed, large_data_plans):
    order_cols = [desc("value"), "line_no"]
    numbered_df = with_position(skewed, order_cols)
    assert_rows(
        numbered_df,
        collect_rows(
            skewed.withColumn(
                "position", row_number().over(Window.orderBy(*order_cols))
            )
        ),
    )
    assert largest_partition_fraction(numbered_df) < 0.5


def test_running_aggregates_match_window_aggregates(skewed, large_data_plans):
    window = Window.partitionBy("path").orderBy("line_no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    flagged_line = expr("if(value = 1, line_no, NULL)")
    window_aggs = (
        zeroifnull(F.sum("value").over(preceding)),
        F.max(flagged_line).over(preceding),
        F.min(flagged_line).over(following),
    )
    running_aggs = {
        "total": sum_preceding("value"),
        "above": max_preceding(flagged_line),
        "below": min_following(flagged_line),
    }
    expected = collect_rows(skewed.select("*", *window_aggs))
    assert_rows(with_running_aggregates_by_page(skewed, **running_aggs), expected)
    assert_rows(
        with_running_aggregates(skewed, ["path"], ["line_no"], **running_aggs), expected
    )
    assert (
        largest_partition_fraction(
            with_running_aggregates_by_page(skewed, **running_aggs).filter("total >= 0")
        )
        < 0.5
    )


def test_multi_keyword_matching_equals_per_keyword_matching(spark, each_plan):
    rng = random.Random(1)

    def generate_random_string(max_length: int) -> str:
        return "".join(rng.choices("aab😀\u2028 \t", k=rng.randint(0, max_length)))

    texts = [
        None,
        [],
        [""],
        *([generate_random_string(30) for _ in range(4)] for _ in range(40)),
    ]
    keywords = [
        None,
        "",
        " ",
        "a",
        "a",
        "a\nb",
        *(generate_random_string(4) for _ in range(40)),
    ]
    keywords += [lines[0][3:15] for lines in texts[3:]]
    result_df = match_keywords(
        spark.createDataFrame(enumerate(texts), "text int, lines array<string>"),
        spark.createDataFrame(enumerate(keywords), "id int, keyword string"),
    )
    expected = [
        (text_id, keyword_id, keyword, hits)
        for (text_id, lines), (keyword_id, keyword) in product(
            enumerate(texts), enumerate(keywords)
        )
        if keyword is not None
        and (hits := sum(keyword in line for line in lines or []))
    ]
    assert_rows(result_df, expected)


def test_keyword_overlap_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(standing, "_KEYWORDS_PER_TILE", 2)
    lines = {"p": "abcde", "q": "ae", "r": "b", "s": "z"}
    page_sets = [
        {path for path, line in lines.items() if keyword in line} for keyword in "abcde"
    ]
    result_df = standing.compute_keyword_overlap(
        spark.createDataFrame(lines.items(), "path string, line string"),
        spark.createDataFrame(enumerate("abcde"), "keyword_id bigint, keyword string"),
    )
    pairs = [
        (a, b, len(page_sets[a] & page_sets[b]), len(page_sets[a] | page_sets[b]))
        for b in range(5)
        for a in range(b)
    ]
    assert_rows(
        result_df,
        [(a, b, n_shared, n_shared / n_union) for a, b, n_shared, n_union in pairs],
    )


def assert_best_suggestions(
    spark, keywords: set[str], word_counts: dict[str, int]
) -> None:
    expected = []
    for keyword in keywords:
        similar_length_words = (
            word for word in word_counts if abs(len(word) - len(keyword)) <= 2
        )
        candidates = [
            (edit_distance(keyword, word), -word_counts[word], word)
            for word in similar_length_words
        ]
        distance, _, word = min(candidates, default=(3, 0, None))
        expected.append(
            (keyword, 1, word, distance) if distance <= 2 else (keyword, 1, None, None)
        )
    requests_df = spark.createDataFrame(
        enumerate(keywords), "request_id bigint, keyword string"
    )
    assert_rows(
        suggest_spellings(
            requests_df,
            spark.createDataFrame(word_counts.items(), "word string, n bigint"),
        ),
        expected,
    )


def test_suggestions_cover_all_words_within_edit_distance_two(spark):
    rng, alphabet = random.Random(1), "abcdefgé😀"

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "z", rng.choice(alphabet)])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    word_counts = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 15))): rng.randint(1, 3)
        for _ in range(200)
    }
    keywords = {add_typos(word) for word in word_counts for _ in range(6)} - {
        "",
        *word_counts,
    }
    assert_best_suggestions(spark, keywords, word_counts)


def test_suggestions_for_serial_numbers_with_shared_prefix(spark):
    rng = random.Random(1)
    word_counts = {
        f"article-{number:04d}": rng.randint(1, 3)
        for number in rng.sample(range(10_000), 200)
    }
    keywords = {
        f"article-{number:04d}" for number in rng.sample(range(12_000), 250)
    } - word_counts.keys()
    assert_best_suggestions(
        spark,
        {*keywords, "articel-" + min(word_counts)[-4:], "article-xyzw"},
        word_counts,
    )
