"""Word count queries and derived text statistics."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.jobs.index import PageIndex
from pagesift.operators import words
from pagesift.operators.search import deduplicate_lines
from pagesift.operators.term_weights import key_terms
from pagesift.plans import sql
from pagesift.sources.tables import read_table
from pagesift.workspace import new_scratch_folder


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each word."""
    documents = read_table(spark, tables_dir, "documents", spread=True)
    return words.compute_document_frequencies(
        documents.withColumnRenamed("text", "content")
    )


WORD_COUNT_SQL = f"""
    SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
    FROM (SELECT doc_id, unnest({sql.split_words_sql(sql.strip_bom_sql("text"))}) AS word FROM documents) GROUP BY word"""


def word_rank_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative coverage of the text."""
    return words.compute_cumulative_coverage(
        words.word_counts(words.tokenize(_lines(spark, tables_dir)))
    )


WORD_RANK_COVERAGE_SQL = f"""
    SELECT word, n, row_number() OVER by_count AS position, sum(n) OVER by_count / sum(n) OVER () AS coverage
    FROM (SELECT word, count(*) AS n FROM {sql.FEED_WORDS} GROUP BY word)
    WINDOW by_count AS (ORDER BY n DESC, word)"""


def top_words_by_host(
    spark: SparkSession, tables_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent words for each host."""
    return words.get_top_words_per_host(_pages(spark, tables_dir), limit)


TOP_WORDS_BY_HOST_SQL = f"""
    SELECT host, row_number() OVER (PARTITION BY host ORDER BY n DESC, word)::int AS position, word, n,
           n / sum(n) OVER (PARTITION BY host) AS share
    FROM (SELECT host, word, count(*) AS n FROM {sql.PAGE_WORDS} GROUP BY ALL) QUALIFY position <= 20"""


def words_near_keyword(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Compute the lift of each word that co-occurs with the keyword on the same line."""
    return words.compute_cooccurrence_lift(_lines(spark, tables_dir), keyword)


WORDS_NEAR_KEYWORD_SQL = f"""
    SELECT word, n_near, n_all, (n_near / sum(n_near) OVER ()) / (n_all / sum(n_all) OVER ()) AS lift
    FROM (
        SELECT word, count(*) FILTER (contains(line, 'cat')) AS n_near, count(*) AS n_all
        FROM {sql.FEED_WORDS} GROUP BY word)
    QUALIFY n_near > 0"""


def frequent_phrases(
    spark: SparkSession, tables_dir: str, min_count: int = 10
) -> DataFrame:
    """Find frequent n-grams of two to five words as candidates for phrase searches."""
    return words.find_frequent_ngrams(_lines(spark, tables_dir), min_count)


FREQUENT_PHRASES_SQL = f"""
    WITH sized AS (SELECT path, {sql.split_words_sql("line")} AS words, unnest([2, 3, 4, 5]) AS n_words FROM {sql.FEED_LINES})
    SELECT phrase, n_words, count(*) AS n, count(DISTINCT path) AS n_pages
    FROM (
        SELECT path, n_words, unnest(list_transform(
            range(len(words) - n_words + 1), lambda i: array_to_string(words[i + 1 : i + n_words], ' '))) AS phrase
        FROM sized)
    GROUP BY phrase, n_words HAVING n >= 10"""


def prefix_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return autocomplete suggestions: the five most frequent words for each prefix of up to four characters."""
    return words.get_prefix_completions(
        words.word_counts(words.tokenize_pages(_pages(spark, tables_dir)))
    )


PREFIX_COMPLETIONS_SQL = f"""
    SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, word)::int AS position, word, n
    FROM (SELECT DISTINCT left(word, unnest([1, 2, 3, 4])) AS prefix, word, n FROM {sql.PAGE_WORD_COUNTS})
    QUALIFY position <= 5"""


def page_key_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five words for each page by TF-IDF."""
    return key_terms(_pages(spark, tables_dir))


PAGE_KEY_TERMS_SQL = f"""
    WITH counts AS (SELECT path, word, count(*) AS n FROM {sql.PAGE_WORDS} GROUP BY ALL),
    weighed AS (
        SELECT *, n * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight
        FROM counts)
    SELECT * FROM weighed QUALIFY row_number() OVER (PARTITION BY path ORDER BY round(weight, 9) DESC, word) <= 5"""


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total, distinct and new words for each day of the crawl."""
    return words.compute_daily_vocabulary(_pages(spark, tables_dir))


VOCABULARY_GROWTH_SQL = f"""
    WITH uses AS (
        SELECT {sql.utc_day_sql("fetched_at")} AS day, word, min(day) OVER (PARTITION BY word) AS first_day
        FROM {sql.PAGE_WORDS}),
    days AS (
        SELECT day, count(word) AS n_words, count(DISTINCT word) AS n_distinct,
               count(DISTINCT word) FILTER (day = first_day) AS n_new
        FROM (SELECT DISTINCT {sql.utc_day_sql("fetched_at")} AS day FROM crawl_pages WHERE fetched_at IS NOT NULL)
        LEFT JOIN uses USING (day) GROUP BY day)
    SELECT *, sum(n_new) OVER (ORDER BY day)::bigint AS vocabulary FROM days"""


def inverted_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an inverted index mapping each word to its pages and lines, and return the postings."""
    return (
        PageIndex(spark, new_scratch_folder(spark, "page-index"))
        .build(_pages(spark, tables_dir))
        .postings()
    )


INVERTED_INDEX_BUILD_SQL = f"""
    SELECT word, path, count(*) AS n, list(DISTINCT line_no ORDER BY line_no) AS line_nos
    FROM (SELECT path, line_no, unnest({sql.split_words_sql("line")}) AS word FROM {sql.PAGE_LINES}) GROUP BY word, path"""


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_pages", spread=True)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_lines(read_table(spark, tables_dir, "crawl_lines", spread=True))
