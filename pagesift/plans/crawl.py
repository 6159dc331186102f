"""Queries on the state of the crawl, and incremental updates of stored data after a recrawl."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagesift.jobs.recrawl import (
    PageStore,
    PostingStore,
    SearchResultStore,
    WordCountStore,
    write_line_diffs,
    write_frontier,
)
from pagesift.operators.changes import changed_pages, hit_history, results_as_of
from pagesift.operators.crawl import catalog_links, line_limit_costs, long_lines
from pagesift.operators.ordering import with_rank
from pagesift.operators.standing import scored_pages
from pagesift.plans import sql
from pagesift.sources.tables import read_table, write_table
from pagesift.streaming.replay import build_arrival_batch_filters
from pagesift.workspace import new_scratch_folder

_LINE_LIMITS = (100, 200, 500, 1000, 10_000, 100_000)
_PAST_INSTANT = "2024-04-05T00:00:00Z"


def link_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the page count, version count, and first and last fetch times for each link."""
    return catalog_links(read_table(spark, tables_dir, "crawl_pages"))


LINK_CATALOG_SQL = f"""
    SELECT {sql.extract_link_sql("content")} AS link, count(*) AS n_pages, count(DISTINCT content) AS n_versions,
           max(path) AS last_path, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
    FROM crawl_pages WHERE {sql.strip_bom_sql("content")} != '' GROUP BY link"""


def skipped_long_lines(
    spark: SparkSession, tables_dir: str, max_line_bytes: int = 200
) -> DataFrame:
    """Return the size and byte offset of each line that the line size limit would skip."""
    return long_lines(
        read_table(spark, tables_dir, "crawl_pages", spread=True), max_line_bytes
    )


SKIPPED_LONG_LINES_SQL = f"""
    WITH marked AS (SELECT path, content, if(starts_with(content, chr(65279)), 3, 0) AS bom FROM crawl_pages)
    SELECT path, line_no,
           (bom + sum(n_bytes) OVER (PARTITION BY path ORDER BY line_no) - n_bytes)::bigint AS byte_offset, n_bytes
    FROM {sql.explode_lines_sql("marked")} QUALIFY n_bytes >= 200"""


def line_limit_impact(
    spark: SparkSession,
    tables_dir: str,
    keyword: str = "cat",
    limits: Sequence[int] = _LINE_LIMITS,
) -> DataFrame:
    """Report the lines and bytes skipped, and the search hits and pages lost, for each line size limit."""
    return line_limit_costs(
        read_table(spark, tables_dir, "crawl_pages", spread=True), keyword, limits
    )


LINE_LIMIT_IMPACT_SQL = f"""
    WITH limits AS (SELECT unnest({list(_LINE_LIMITS)}) AS max_line_bytes),
    per_page AS (
        SELECT max_line_bytes, count(*) FILTER (n_bytes >= max_line_bytes) AS n_lines,
               sum(if(n_bytes >= max_line_bytes, n_bytes, 0)) AS total_bytes,
               count(*) FILTER (contains(line, 'cat')) AS hits,
               count(*) FILTER (contains(line, 'cat') AND n_bytes >= max_line_bytes) AS lost
        FROM limits, crawl_pages LEFT JOIN {sql.PAGE_LINES} USING (path) GROUP BY max_line_bytes, path)
    SELECT max_line_bytes, sum(n_lines)::bigint AS lines_skipped, sum(total_bytes)::bigint AS bytes_skipped,
           sum(lost)::bigint AS hits_lost, count(*) FILTER (hits > 0 AND lost = hits) AS pages_lost
    FROM per_page GROUP BY max_line_bytes"""


def crawl_frontier(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Write the URLs that are linked but not yet crawled, prioritizing links from pages that match the keyword."""
    pages = read_table(spark, tables_dir, "crawl_pages", spread=True)
    return write_frontier(pages, keyword, new_scratch_folder(spark, "frontier"))


def recrawl_line_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines added and removed by each page change, and return their counts."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    changes = read_table(spark, tables_dir, "crawl_changes")
    return write_line_diffs(pages, changes, new_scratch_folder(spark, "line-edits"))


def recrawl_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the snapshot into a page table and merge the change batches in arrival order."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    changes = read_table(spark, tables_dir, "crawl_changes")
    store = PageStore(spark, new_scratch_folder(spark, "page-store"))
    store.load(pages)
    for batch_id, batch_filter in enumerate(
        build_arrival_batch_filters(changes), start=1
    ):
        store.merge(batch_id, changes.filter(batch_filter))
    store.compact()
    return store.pages()


RECRAWL_UPSERT_SQL = f"SELECT * FROM {sql.RECRAWLED_PAGES}"


def refresh_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the standing keywords' results, refresh them incrementally, and return the scores that changed."""
    keywords = read_table(spark, tables_dir, "watch_keywords")
    store = SearchResultStore(
        spark,
        new_scratch_folder(spark, "result-store"),
        partial(scored_pages, keywords=keywords),
    )
    store.load(read_table(spark, tables_dir, "crawl_pages", spread=True))
    store.refresh(1, read_table(spark, tables_dir, "crawl_changes"))
    return store.movements(1)


REFRESH_SEARCH_RESULTS_SQL = f"""
    SELECT keyword_id, link, earlier.score AS old_score, later.score AS new_score
    FROM {sql.results(sql.PAGE_LINES, "watch_keywords")} earlier
    FULL JOIN {sql.results(sql.explode_lines_sql(sql.RECRAWLED_PAGES), "watch_keywords")} later USING (keyword_id, link)
    WHERE earlier.score IS DISTINCT FROM later.score"""


def refresh_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot's word counts, then update them by counting only the pages that changed."""
    pages = read_table(spark, tables_dir, "crawl_pages", spread=True)
    store = WordCountStore(spark, new_scratch_folder(spark, "count-store"))
    store.load(pages)
    store.refresh(
        1, *changed_pages(pages, read_table(spark, tables_dir, "crawl_changes"))
    )
    store.compact()
    return store.movements(1)


REFRESH_WORD_COUNTS_SQL = f"""
    WITH recounted AS (
        SELECT word, count(*) AS n
        FROM (SELECT unnest({sql.split_words_sql(sql.strip_bom_sql("content"))}) AS word FROM {sql.RECRAWLED_PAGES})
        GROUP BY word)
    SELECT word, coalesce(recounted.n, 0) AS n, coalesce(recounted.n, 0) - coalesce(earlier.n, 0) AS delta
    FROM {sql.PAGE_WORD_COUNTS} earlier FULL JOIN recounted USING (word)"""


def refresh_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot's inverted index, then update it by reindexing only the pages changed in each batch."""
    pages = read_table(spark, tables_dir, "crawl_pages", spread=True)
    changes = read_table(spark, tables_dir, "crawl_changes")
    folder = new_scratch_folder(spark, "live-index")
    store = PageStore(spark, f"{folder}/pages")
    index = PostingStore(spark, f"{folder}/postings")
    n_bytes = store.load(pages)
    index.load(pages, n_bytes)
    for batch_id, batch_filter in enumerate(
        build_arrival_batch_filters(changes), start=1
    ):
        store.merge(batch_id, changes.filter(batch_filter))
        index.refresh(batch_id, *store.effect_of(batch_id))
    return index.postings()


REFRESH_INVERTED_INDEX_SQL = f"""
    SELECT word, path, count(*) AS n, list(DISTINCT line_no ORDER BY line_no) AS line_nos
    FROM (SELECT path, line_no, unnest({sql.split_words_sql("line")}) AS word FROM {sql.explode_lines_sql(sql.RECRAWLED_PAGES)})
    GROUP BY word, path"""


def search_as_of(
    spark: SparkSession,
    tables_dir: str,
    keyword: str = "cat",
    instant: str = _PAST_INSTANT,
) -> DataFrame:
    """Return ranked search results as of ``instant``, an ISO 8601 timestamp with a UTC offset."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    changes = read_table(spark, tables_dir, "crawl_changes")
    return with_rank(
        results_as_of(pages, changes, keyword, datetime.fromisoformat(instant))
    )


SEARCH_AS_OF_SQL = f"""
    WITH so_far AS (SELECT * FROM crawl_changes WHERE changed_at <= '{_PAST_INSTANT}'::timestamptz),
    past_pages AS {sql.apply_changes_sql("so_far")}
    SELECT link, path, score, rank FROM {sql.results(sql.explode_lines_sql("past_pages"), sql.single_keyword_sql("cat"))}"""


def page_hit_history(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Write each page's hit count history (SCD Type 2) to support point-in-time searches."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    changes = read_table(spark, tables_dir, "crawl_changes")
    return write_table(
        hit_history(pages, changes, keyword), new_scratch_folder(spark, "hit-history")
    )


PAGE_HIT_HISTORY_SQL = rf"""
    WITH states AS (
        SELECT path, fetched_at AS valid_from, false AS changed, NULL AS change_id, false AS deleted, content
        FROM crawl_pages
        UNION SELECT path, changed_at, true, change_id, deleted, content FROM crawl_changes),
    counted AS (
        SELECT path, valid_from, row_number() OVER (PARTITION BY path ORDER BY changed, valid_from, change_id) AS step,
               if(deleted, NULL, len(list_filter(
                   regexp_split_to_array(coalesce(content, ''), '[\r\n]'), lambda line: contains(line, 'cat')))) AS hits
        FROM states),
    starts AS (
        SELECT * FROM counted
        QUALIFY step = 1 OR hits IS DISTINCT FROM lag(hits) OVER (PARTITION BY path ORDER BY step))
    SELECT path, row_number() OVER steps AS version, hits, valid_from, lead(valid_from) OVER steps AS valid_to
    FROM starts WINDOW steps AS (PARTITION BY path ORDER BY step)"""
