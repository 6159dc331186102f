"""Approximate statistics from sketches whose size is bounded regardless of crawl size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from pagesift.functions.text import is_word, line_sizes
from pagesift.functions.times import utc_day
from pagesift.operators.matching import match_pages
from pagesift.operators.words import tokenize_pages

# 2**14 HyperLogLog registers take at most 16 KiB and have a standard error of 0.8%.
_HLL_BITS = 14
# A count-min row overcounts by more than N / 10,000 with probability at most 10,000 / 65,536. The probability
# that all four rows do so is below 0.06%.
_COUNT_MIN_WIDTH = 2**16
_COUNT_MIN_DEPTH = 4
# Maximum relative rank error of the approximate quantiles.
_RANK_ERROR = 0.001
_MERGE_GROUPS = 256


def estimate_vocabulary_sizes(pages: DataFrame) -> DataFrame:
    """Return ``(is_total, host, n_words, approx_distinct)`` for each host with words, plus a grand total row."""
    tokens = tokenize_pages(pages.fillna({"host": ""}))
    host_sketches = tokens.groupBy("host").agg(
        count("*").alias("n"), hll_sketch_agg("word", _HLL_BITS).alias("sketch")
    )
    total_sketch = host_sketches.agg(
        zeroifnull(F.sum("n")).alias("n"), hll_union_agg("sketch").alias("sketch")
    )
    all_sketches = host_sketches.selectExpr("false AS is_total", "*").union(
        total_sketch.selectExpr("true", "''", "*")
    )
    return all_sketches.selectExpr(
        "is_total",
        "host",
        "n AS n_words",
        "hll_sketch_estimate(sketch) AS approx_distinct",
    )


def build_daily_link_sketches(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword_id, day, sketch)`` with a mergeable HyperLogLog sketch of each day's matching links."""
    dated_pages = pages.filter("fetched_at IS NOT NULL").select(
        utc_day("fetched_at").alias("day"), "content"
    )
    # Hash the links first because the sketch ignores the empty string, which is a valid link.
    sketch = hll_sketch_agg(xxhash64("link"), _HLL_BITS).alias("sketch")
    return match_pages(dated_pages, keywords).groupBy("keyword_id", "day").agg(sketch)


def estimate_cumulative_links(sketches: DataFrame) -> DataFrame:
    """Estimate cumulative distinct link counts as ``(keyword_id, day, approx_links)``.

    Each keyword's window partition holds only one sketch per calendar day.
    """
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("keyword_id").orderBy("day")
    )
    return sketches.select(
        "keyword_id",
        "day",
        hll_sketch_estimate(cumulative_sketch).alias("approx_links"),
    )


def find_heavy_hitters(tokens: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return ``(word, approx_n, n_total)``, including every word with relative frequency above ``1 / inverse_support``.

    The frequent-items sketch never undercounts, and at this size it overcounts by less than a third of the
    threshold. Per-task sketches are merged in two stages, so no single task receives all of them.
    """
    max_items_tracked = 12 * inverse_support
    partial_sketches = tokens.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows. Without a key, Spark fails when combining zero sketches.
    total_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("n_total"),
    )
    top_words = total_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))", "n_total"
    )
    return top_words.filter(f"count > n_total / {inverse_support}").selectExpr(
        "item AS word", "count AS approx_n", "n_total"
    )


def build_count_min_sketch(tokens: DataFrame) -> DataFrame:
    """Build a count-min sketch of the words as at most 262,144 ``(cell, n)`` rows. Sketches merge by summing."""
    return (
        tokens.select(explode(_hash_to_cells("word")).alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias("n"))
    )


def estimate_counts(sketch: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword, approx_n)`` for each distinct keyword. Count-min estimates are never below the true count."""
    keyword_cells = (
        keywords.select("keyword")
        .dropna()
        .distinct()
        .withColumn("cell", explode(_hash_to_cells("keyword")))
    )
    by_keyword = keyword_cells.join(broadcast(sketch), "cell", "left").groupBy(
        "keyword"
    )
    return by_keyword.agg(
        when(is_word("keyword"), F.min(zeroifnull("n"))).otherwise(0).alias("approx_n")
    )


def estimate_line_size_quantiles(
    pages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``(host, percent, approx_bytes, n_lines, max_bytes)``. Each estimate is an observed line size."""
    quantiles = percentile_approx(
        "n_bytes",
        [percentile / 100 for percentile in percentiles],
        int(1 / _RANK_ERROR),
    )
    by_host = (
        pages.fillna({"host": ""})
        .withColumn("n_bytes", explode(line_sizes("content")))
        .groupBy("host")
    )
    by_host = by_host.agg(
        quantiles.alias("sizes"),
        count("*").alias("n_lines"),
        F.max("n_bytes").alias("max_bytes"),
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "sizes")).alias(
        "percent", "approx_bytes"
    )
    return by_host.select("host", estimates, "n_lines", "max_bytes")


def _hash_to_cells(word_col: str) -> Column:
    """Hash the word to one cell index per row of the count-min sketch."""
    width = _COUNT_MIN_WIDTH
    cell_exprs = [
        f"{row * width} + pmod(xxhash64({row}, {word_col}), {width})"
        for row in range(_COUNT_MIN_DEPTH)
    ]
    return expr(f"array({', '.join(cell_exprs)})")
