"""Queries that replay a stored log through a streaming job in micro-batches and return its final stored output."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import sql
from pagesift.sources.packed_files import unpack_files
from pagesift.sources.tables import read_table
from pagesift.streaming.changes import FirstMentionAlerts, RecrawlSearch
from pagesift.streaming.files import LiveWordCount
from pagesift.streaming.lines import HourlyHits, LineIngest, LiveSearch
from pagesift.streaming.replay import build_arrival_batch_filters, replay
from pagesift.streaming.requests import FreshResults, TrendingKeywords
from pagesift.workspace import new_scratch_folder


def stream_keyword_search(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Update a keyword's ranked results as lines arrive from a live crawl."""
    job = LiveSearch(spark, new_scratch_folder(spark, "live-search"), keyword)
    return replay(job, read_table(spark, tables_dir, "crawl_lines"))


STREAM_KEYWORD_SEARCH_SQL = f"SELECT link, path, score, rank FROM {sql.results(sql.FEED_LINES, sql.single_keyword_sql('cat'))}"


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update word counts as crawl files arrive in a landing directory."""
    files = read_table(spark, tables_dir, "crawl_files")
    landing_dir = new_scratch_folder(spark, "crawl")
    job = LiveWordCount(spark, new_scratch_folder(spark, "live-counts"))
    for batch_filter in build_arrival_batch_filters(files, by="modified_at"):
        job.watch(unpack_files(files.filter(batch_filter), landing_dir))
    return job.results()


def stream_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest a live crawl's lines exactly once, and report which pages are still missing lines or their link."""
    return replay(
        LineIngest(spark, new_scratch_folder(spark, "live-lines")),
        read_table(spark, tables_dir, "crawl_lines"),
    )


STREAM_LINE_INGEST_SQL = """
    SELECT path, count(*) AS n_lines, count(*) - count(line) AS n_unreadable, max(line_no) - count(*) AS n_missing,
           max(line) FILTER (line_no = 1) AS link, max(read_at) AS last_read_at
    FROM (SELECT DISTINCT * FROM crawl_lines) GROUP BY path"""


def stream_hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each watched keyword's matching lines per hour, with a separate count for late-arriving lines."""
    job = HourlyHits(
        spark,
        new_scratch_folder(spark, "hourly-hits"),
        read_table(spark, tables_dir, "watch_keywords"),
    )
    return replay(job, read_table(spark, tables_dir, "crawl_lines"))


STREAM_HOURLY_HITS_SQL = f"""
    SELECT keyword_id, to_timestamp(floor(epoch(read_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER (arrived_at <= read_at + INTERVAL 1 HOUR) AS on_time_hits,
           count(*) FILTER (arrived_at > read_at + INTERVAL 1 HOUR) AS late_hits
    FROM {sql.FEED_LINES} JOIN watch_keywords ON contains(line, keyword) GROUP BY ALL"""


def stream_keyword_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert when a recrawled link mentions a watched keyword for the first time."""
    snapshot = read_table(spark, tables_dir, "crawl_pages", spread=True)
    keywords = read_table(spark, tables_dir, "watch_keywords")
    job = FirstMentionAlerts(
        spark, new_scratch_folder(spark, "alerts"), snapshot, keywords
    )
    return replay(job, read_table(spark, tables_dir, "crawl_changes"))


STREAM_KEYWORD_ALERTS_SQL = f"""
    WITH fetched AS (SELECT DISTINCT * FROM crawl_changes WHERE NOT deleted),
    mentions AS (
        SELECT keyword_id, link, change_id, arrived_at, count(*) AS hits
        FROM {sql.explode_lines_sql("fetched")} JOIN watch_keywords ON contains(line, keyword) GROUP BY ALL)
    SELECT * FROM mentions ANTI JOIN {sql.scores(sql.PAGE_LINES, "watch_keywords")} USING (keyword_id, link)
    QUALIFY row_number() OVER (PARTITION BY keyword_id, link ORDER BY arrived_at, change_id) = 1"""


def stream_recrawl_search(
    spark: SparkSession, tables_dir: str, keyword: str = "dog"
) -> DataFrame:
    """Update a keyword's results as pages are recrawled or deleted."""
    snapshot = read_table(spark, tables_dir, "crawl_pages")
    job = RecrawlSearch(
        spark, new_scratch_folder(spark, "recrawl-search"), snapshot, keyword
    )
    return replay(job, read_table(spark, tables_dir, "crawl_changes"))


STREAM_RECRAWL_SEARCH_SQL = f"""
    SELECT link, path, score FROM {sql.results(sql.explode_lines_sql(sql.RECRAWLED_PAGES), sql.single_keyword_sql("dog"))}"""


def stream_trending_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most requested keywords per 24-hour window, sliding every six hours."""
    job = TrendingKeywords(spark, new_scratch_folder(spark, "trending"))
    return replay(job, read_table(spark, tables_dir, "search_requests"))


STREAM_TRENDING_KEYWORDS_SQL = f"""
    WITH placed AS (
        SELECT to_timestamp((floor(epoch(requested_at) / 21600) - unnest(range(4))) * 21600) AS window_start, keyword
        FROM {sql.REQUESTS} WHERE keyword != '')
    SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword)::int AS position,
           keyword, count(*) AS n_requests
    FROM placed GROUP BY window_start, keyword QUALIFY position <= 5"""


def stream_fresh_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first matching page crawled within 24 hours after each search request."""
    requests = read_table(spark, tables_dir, "search_requests")
    changes = read_table(spark, tables_dir, "crawl_changes")
    return replay(
        FreshResults(spark, new_scratch_folder(spark, "fresh-results")),
        requests,
        changes,
    )


STREAM_FRESH_RESULTS_SQL = f"""
    SELECT DISTINCT ON (request_id) request_id, change_id, path, changed_at
    FROM {sql.REQUESTS} JOIN {sql.explode_lines_sql("crawl_changes")}
      ON changed_at > requested_at AND changed_at <= requested_at + INTERVAL 24 HOURS
    WHERE NOT deleted AND contains(line, keyword) AND {sql.is_under_folder_sql("path", "folder")}
    ORDER BY request_id, changed_at, change_id"""
