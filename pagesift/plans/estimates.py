"""Approximate queries based on sketches, for when exact counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import sketches
from pagesift.operators.search import deduplicate_lines
from pagesift.operators.words import tokenize, tokenize_pages
from pagesift.sources.tables import read_table, write_table
from pagesift.workspace import new_scratch_folder


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct words per site and overall, for sizing a word count or an index."""
    return sketches.estimate_vocabulary_sizes(_pages(spark, tables_dir))


def approx_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each standing keyword's cumulative count of matching links by day from stored daily sketches."""
    daily_sketches = sketches.build_daily_link_sketches(
        _pages(spark, tables_dir), read_table(spark, tables_dir, "watch_keywords")
    )
    return sketches.estimate_cumulative_links(
        write_table(daily_sketches, new_scratch_folder(spark, "link-sketches"))
    )


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the heavy hitters, words that make up over 0.1% of the feed, without counting every word."""
    return sketches.find_heavy_hitters(
        tokenize(
            deduplicate_lines(read_table(spark, tables_dir, "crawl_lines", spread=True))
        )
    )


def approx_word_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how often each requested keyword occurs as a word, using a stored fixed-size count-min sketch."""
    sketch = sketches.build_count_min_sketch(tokenize_pages(_pages(spark, tables_dir)))
    stored_sketch = write_table(sketch, new_scratch_folder(spark, "count-min"))
    return sketches.estimate_counts(
        stored_sketch, read_table(spark, tables_dir, "search_requests")
    )


def approx_line_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate line size quantiles per site, for choosing a line size limit for searches."""
    return sketches.estimate_line_size_quantiles(_pages(spark, tables_dir))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_pages", spread=True)
