"""Batch search queries over all watched keywords."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.text import HREF
from pagesift.jobs.index import LineIndex
from pagesift.jobs.search import write_saved_search_results
from pagesift.operators import standing
from pagesift.operators.line_search import count_phrase_occurrences
from pagesift.operators.ordering import with_rank
from pagesift.operators.term_weights import bm25_results
from pagesift.plans import sql
from pagesift.sources.tables import read_table
from pagesift.workspace import new_scratch_folder


def keyword_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the matching lines, pages and links for each keyword."""
    return standing.count_keyword_matches(
        *_read_texts_and_keywords(spark, tables_dir, "crawl_pages")
    )


KEYWORD_MATCH_COUNTS_SQL = f"""
    SELECT keyword_id, coalesce(sum(hits), 0)::bigint AS n_lines, count(path) AS n_pages,
           count(DISTINCT link) AS n_links
    FROM watch_keywords LEFT JOIN {sql.scores(sql.PAGE_LINES, "watch_keywords")} USING (keyword_id)
    GROUP BY keyword_id"""


def batch_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full ranked results for all keywords so that each keyword's results can be read independently."""
    return write_saved_search_results(
        *_read_texts_and_keywords(spark, tables_dir, "crawl_pages"),
        new_scratch_folder(spark, "results"),
    )


BATCH_KEYWORD_SEARCH_SQL = f"""
    SELECT keyword_id, link, path, score, rank FROM {sql.results(sql.PAGE_LINES, "watch_keywords")}"""


def top_results_with_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten links per keyword, each with a snippet around its first match."""
    return standing.get_top_results(
        *_read_texts_and_keywords(spark, tables_dir, "crawl_lines")
    )


TOP_RESULTS_WITH_SNIPPETS_SQL = f"""
    WITH best AS (
        SELECT *, row_number() OVER (PARTITION BY keyword_id ORDER BY score DESC, link)::int AS position
        FROM {sql.results(sql.FEED_LINES, "watch_keywords")} QUALIFY position <= 10)
    SELECT keyword_id, position, best.link, score,
           line[greatest(instr(line, keyword) - 30, 1) : instr(line, keyword) + length(keyword) + 29] AS snippet
    FROM best JOIN {sql.FEED_LINES} lines ON best.path = lines.path AND line_no = first_line_no"""


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find phrase matches for multi-word keywords, including matches that span line breaks."""
    return count_phrase_occurrences(
        *(
            read_table(spark, tables_dir, name)
            for name in ("crawl_lines", "watch_keywords")
        )
    )


PHRASE_SEARCH_SQL = f"""
    WITH texts AS (
        SELECT path, flatten(list(words ORDER BY line_no)) AS words,
               flatten(list(list_transform(words, lambda word: line_no) ORDER BY line_no)) AS line_nos
        FROM (SELECT path, line_no, {sql.split_words_sql("line")} AS words FROM {sql.FEED_LINES}) GROUP BY path),
    phrases AS (SELECT keyword_id, {sql.split_words_sql("keyword")} AS phrase FROM watch_keywords WHERE len(phrase) >= 2),
    found AS (
        SELECT keyword_id, path,
               list_filter(line_nos, lambda line_no, i: if(words[i] = phrase[1],
                   words[i : i + len(phrase) - 1] = phrase, false)) AS starts
        FROM texts JOIN phrases ON list_has_all(words, phrase))
    SELECT keyword_id, path, len(starts) AS n, starts[1] AS first_line_no FROM found WHERE n > 0"""


def bm25_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten pages per keyword by BM25, which keeps long pages and common words from dominating."""
    return bm25_results(*_read_texts_and_keywords(spark, tables_dir, "crawl_pages"))


BM25_SEARCH_SQL = f"""
    WITH counts AS (
        SELECT path, word, count(*) AS tf, sum(count(*)) OVER (PARTITION BY path) AS size,
               count(*) OVER (PARTITION BY word) AS df
        FROM {sql.PAGE_WORDS} GROUP BY path, word),
    crawl AS (SELECT count(DISTINCT path) AS n, sum(tf) / count(DISTINCT path) AS mean_size FROM counts),
    terms AS (SELECT DISTINCT keyword_id, unnest({sql.split_words_sql("keyword")}) AS word FROM watch_keywords)
    SELECT keyword_id, path,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM counts JOIN terms USING (word), crawl GROUP BY keyword_id, path
    QUALIFY row_number() OVER (PARTITION BY keyword_id ORDER BY round(score, 9) DESC, path) <= 10"""


def indexed_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the feed, then search for single-word keywords using only the stored index."""
    feed, keywords = _read_texts_and_keywords(spark, tables_dir, "crawl_lines")
    return (
        LineIndex(spark, new_scratch_folder(spark, "line-index"))
        .build(feed)
        .search(keywords)
    )


INDEXED_KEYWORD_SEARCH_SQL = f"""
    SELECT keyword_id, path, hits FROM {sql.scores(sql.FEED_LINES, "watch_keywords")}
    WHERE {sql.split_words_sql("keyword")} = [keyword]"""


def anchor_text_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank link targets per keyword by the number of pages linking to them with that keyword in the anchor text."""
    return with_rank(
        standing.score_anchor_targets(
            *_read_texts_and_keywords(spark, tables_dir, "crawl_pages")
        ),
        ["keyword_id"],
    )


ANCHOR_TEXT_SEARCH_SQL = f"""
    WITH anchors AS (
        SELECT {sql.extract_link_sql("content")} AS link, unnest(regexp_extract_all(content, '{standing.ANCHOR}', 2)) AS text,
               regexp_extract(unnest(regexp_extract_all(content, '{standing.ANCHOR}', 1)), '{HREF}', 1) AS target
        FROM crawl_pages)
    SELECT keyword_id, target, count(DISTINCT link) AS score,
           rank() OVER (PARTITION BY keyword_id ORDER BY score DESC) AS rank
    FROM anchors JOIN watch_keywords ON contains(text, keyword)
    WHERE target NOT IN ('', link) GROUP BY keyword_id, target"""


def keyword_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each keyword's frequency in newly fetched pages, daily and over a rolling seven-day window."""
    return standing.compute_daily_trend(
        *_read_texts_and_keywords(spark, tables_dir, "crawl_pages")
    )


KEYWORD_DAILY_TREND_SQL = f"""
    WITH dated AS (SELECT path, {sql.utc_day_sql("fetched_at")} AS day FROM crawl_pages WHERE fetched_at IS NOT NULL),
    daily AS (
        SELECT keyword_id, day, count(*) AS n_pages, count(hits) AS n_matching, coalesce(sum(hits), 0)::bigint AS hits
        FROM (SELECT * FROM watch_keywords, dated)
        LEFT JOIN {sql.scores(sql.PAGE_LINES, "watch_keywords")} USING (keyword_id, path)
        GROUP BY keyword_id, day)
    SELECT keyword_id, day, n_matching, hits, sum(n_matching) OVER week / sum(n_pages) OVER week AS week_share
    FROM daily WINDOW week AS (PARTITION BY keyword_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)"""


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur on at least one page, with their Jaccard similarity."""
    return standing.compute_keyword_overlap(
        *_read_texts_and_keywords(spark, tables_dir, "crawl_lines")
    )


KEYWORD_COOCCURRENCE_SQL = f"""
    WITH found AS (
        SELECT keyword_id, path, count(*) OVER (PARTITION BY keyword_id) AS n
        FROM {sql.scores(sql.FEED_LINES, "watch_keywords")})
    SELECT a.keyword_id AS keyword_a, b.keyword_id AS keyword_b, count(*) AS n_both,
           count(*) / (a.n + b.n - count(*)) AS overlap
    FROM found a JOIN found b ON a.path = b.path AND a.keyword_id < b.keyword_id
    GROUP BY a.keyword_id, b.keyword_id, a.n, b.n"""


def _read_texts_and_keywords(
    spark: SparkSession, tables_dir: str, text_table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, text_table, spread=True), read_table(
        spark, tables_dir, "watch_keywords"
    )
