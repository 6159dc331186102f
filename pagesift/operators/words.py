"""Word counts and derived statistics.

Counts are partially aggregated before the shuffle, so a common word costs only one row per task.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    contains,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    left,
    length,
    lit,
    negative,
    posexplode,
    sequence,
    size,
    split,
    try_divide,
    xxhash64,
)

from pagesift.functions.text import page_words, words
from pagesift.functions.times import utc_day
from pagesift.operators.joins import prefilter
from pagesift.operators.ordering import get_top_n_per_group
from pagesift.operators.running import with_running_aggregates, sum_preceding
from pagesift.session import SEGMENT_BYTES
from pagesift.workspace import checkpoint


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per word, keeping the other columns."""
    return lines.withColumn("word", explode(words("line"))).drop("line")


def tokenize_pages(pages: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per word, keeping the other columns."""
    return pages.withColumn("word", explode(page_words("content"))).drop("content")


def word_counts(tokens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return word counts per group as ``(*group_cols, word, n)``."""
    return tokens.groupBy(*group_cols, "word").agg(count("*").alias("n"))


def compute_document_frequencies(pages: DataFrame) -> DataFrame:
    """Return ``(word, n, n_docs)``: each word's total count and the number of rows that contain it.

    Each page's words are concatenated with its distinct words, so both counts come from one shuffle by word.
    """
    word_arrays = pages.select(page_words("content").alias("words"))
    tokens = word_arrays.select(
        size("words").alias("size"),
        posexplode(concat("words", array_distinct("words"))),
    )
    return tokens.groupBy(col("col").alias("word")).agg(
        expr("count_if(pos < size) AS n"), expr("count_if(pos >= size) AS n_docs")
    )


def frequency_sort_order() -> list[Column]:
    return [negative("n"), col("word")]


def compute_cumulative_coverage(counts: DataFrame) -> DataFrame:
    """Return ``(word, n, position, coverage)``, with the cumulative share of all tokens at each frequency rank."""
    counts = checkpoint(counts)
    ranked = with_running_aggregates(
        counts,
        [],
        frequency_sort_order(),
        ahead=sum_preceding(lit(1)),
        covered=sum_preceding("n"),
    )
    coverage = (col("covered") + col("n")) / counts.agg(F.sum("n")).scalar()
    return ranked.select(
        "word", "n", expr("ahead + 1 AS position"), coverage.alias("coverage")
    )


def get_top_words_per_host(pages: DataFrame, limit: int = 20) -> DataFrame:
    """Return ``(host, position, word, n, share)`` for each host's top words. Null hosts become empty strings."""
    counts = word_counts(tokenize_pages(pages.fillna({"host": ""})), ["host"])
    totals = counts.groupBy("host").agg(F.sum("n").alias("total"))
    top_words = get_top_n_per_group(counts, ["host"], frequency_sort_order(), limit)
    return top_words.join(totals, "host").selectExpr(
        "host", "position", "word", "n", "n / total AS share"
    )


def get_prefix_completions(
    counts: DataFrame, max_prefix_length: int = 4, limit: int = 5
) -> DataFrame:
    """Return ``(prefix, position, word, n)`` for the most frequent words that start with each short prefix."""
    prefix_lengths = sequence(lit(1), length(left("word", lit(max_prefix_length))))
    prefixes = counts.withColumn("size", explode(prefix_lengths)).selectExpr(
        "left(word, size) AS prefix", "word", "n"
    )
    return get_top_n_per_group(
        prefixes, ["prefix"], frequency_sort_order(), limit
    ).select("prefix", "position", "word", "n")


def compute_cooccurrence_lift(lines: DataFrame, keyword: str) -> DataFrame:
    """Return ``(word, n_near, n_all, lift)`` for words that co-occur with the keyword.

    ``lift`` is the word's relative frequency on lines with the keyword divided by that on all lines.
    """
    tokens = tokenize(
        lines.select("line", contains("line", lit(keyword)).alias("near"))
    )
    counts = checkpoint(
        tokens.groupBy("word").agg(
            count_if("near").alias("n_near"), count("*").alias("n_all")
        )
    )
    total_near, total = counts.agg(F.sum("n_near"), F.sum("n_all")).first()
    lift = try_divide("n_near", lit(total_near)) / (col("n_all") / total)
    return counts.filter("n_near > 0").withColumn("lift", lift)


def find_frequent_ngrams(
    lines: DataFrame, min_count: int = 10, max_words: int = 5
) -> DataFrame:
    """Return ``(phrase, n_words, n, n_pages)`` for frequent n-grams of two or more words within a line.

    The lines are computed, partitioned by page and tokenized once. Each task can then count both an n-gram's
    occurrences and its pages, and only those counts are shuffled. Candidates are pruned Apriori-style: an
    n-gram's leading and trailing (n-1)-grams must both be frequent.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    frequent_ngrams = []
    with _partition_by_page(lines.select("path", "line")) as line_dfs:
        for n_words in range(2, max_words + 1):
            previous_ngrams = frequent_ngrams[-1] if frequent_ngrams else None
            per_page_counts = (
                _runs(df, n_words, previous_ngrams).groupBy("path", "phrase").count()
                for df in line_dfs
            )
            agg_exprs = (
                lit(n_words).alias("n_words"),
                F.sum("count").alias("n"),
                count("path").alias("n_pages"),
            )
            ngram_counts = (
                reduce(DataFrame.union, per_page_counts)
                .groupBy("phrase")
                .agg(*agg_exprs)
            )
            frequent_ngrams.append(
                checkpoint(ngram_counts.filter(col("n") >= min_count))
            )
    return reduce(DataFrame.union, frequent_ngrams)


@contextmanager
def _partition_by_page(lines: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield persisted DataFrames with ``(path, words)`` for each line, partitioned by ``path``.

    Pages too large for one task go in a separate DataFrame that keeps its original partitioning.
    """
    spark = lines.sparkSession
    bytes_per_task = max(SEGMENT_BYTES.of(lines.sparkSession) // 2, 1)
    with ExitStack() as cleanup:
        cleanup.callback(lines.persist(StorageLevel.DISK_ONLY).unpersist)
        page_sizes = lines.groupBy("path").agg(
            expr("sum(octet_length(concat_ws('', path, line))) AS size")
        )
        total_bytes, oversized_paths = page_sizes.selectExpr(
            "sum(size)", f"collect_list(path) FILTER (WHERE size > {bytes_per_task})"
        ).first()
        is_oversized = col("path").isin(oversized_paths).eqNullSafe(True)
        n_partitions = max(
            spark.sparkContext.defaultParallelism, (total_bytes or 0) // bytes_per_task
        )
        partitioned_lines = (
            lines.filter(~is_oversized)
            .repartition(n_partitions, "path")
            .sortWithinPartitions("path")
        )
        line_dfs = (
            [partitioned_lines, lines.filter(is_oversized)]
            if oversized_paths
            else [partitioned_lines]
        )
        # Tokenize after the shuffle, since an array of words is larger than the original line.
        line_dfs = [df.select("path", words("line").alias("words")) for df in line_dfs]
        for df in line_dfs:
            cleanup.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
            # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
            df.count()
        lines.unpersist()
        yield line_dfs


def _runs(
    lines: DataFrame, n_words: int, previous_ngrams: DataFrame | None
) -> DataFrame:
    """Return ``(path, phrase)`` for each n-gram in ``words``.

    If given, the frequent (n-1)-grams in ``previous_ngrams`` are used to prune candidates. The prefilter is
    approximate, so some n-grams that could be ruled out may remain.
    """
    start_positions = lines.select("*", posexplode("words")).filter(
        f"pos + {n_words:d} <= size(words)"
    )
    ngram = [get("words", col("pos") + offset) for offset in range(n_words)]
    if previous_ngrams is not None:
        frequent_keys = previous_ngrams.select(split("phrase", " ").alias("words"))
        frequent_keys = frequent_keys.select(
            xxhash64(*(get("words", offset) for offset in range(n_words - 1))).alias(
                "key"
            )
        )
        for subgram in (ngram[:-1], ngram[1:]):
            start_positions = prefilter(
                start_positions.withColumn("key", xxhash64(*subgram)), frequent_keys
            )
    return start_positions.select("path", concat_ws(" ", *ngram).alias("phrase"))


def compute_daily_vocabulary(pages: DataFrame) -> DataFrame:
    """Return ``(day, n_words, n_distinct, n_new, vocabulary)`` for each UTC day with pages.

    Both windows have at most one row per day in each partition, so their size is bounded by the date range.
    """
    dated_pages = pages.filter("fetched_at IS NOT NULL").select(
        utc_day("fetched_at").alias("day"), "content"
    )
    tokens = dated_pages.select(
        "day", explode_outer(page_words("content")).alias("word")
    )
    daily_counts = tokens.groupBy("word", "day").agg(count("word").alias("n"))
    daily_stats = daily_counts.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("word"))
    ).groupBy("day")
    daily_stats = daily_stats.agg(
        F.sum("n").alias("n_words"),
        count("word").alias("n_distinct"),
        expr("count_if(day = first_day AND word IS NOT NULL) AS n_new"),
    )
    return daily_stats.withColumn(
        "vocabulary", F.sum("n_new").over(Window.orderBy("day"))
    )
