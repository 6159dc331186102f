"""Queries on the search request log."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.requests import (
    answer_requests,
    check_requests,
    find_reusable_runs,
)
from pagesift.operators.spelling import suggest_spellings
from pagesift.operators.words import tokenize_pages, word_counts
from pagesift.plans import sql
from pagesift.sources.tables import read_table


def validate_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each request's arguments, in particular that overwriting its output cannot delete its input."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    return check_requests(read_table(spark, tables_dir, "search_requests"), pages)


VALIDATE_SEARCH_REQUESTS_SQL = f"""
    SELECT request_id,
           CASE WHEN keyword IS NULL OR folder IS NULL OR output IS NULL THEN 'missing_argument'
                WHEN {sql.is_under_folder_sql("folder", "output")} OR {sql.is_under_folder_sql("output", "folder")} THEN 'overlap'
                WHEN n_files = 0 THEN 'input_not_found'
                ELSE 'ok' END AS status,
           n_files
    FROM (
        SELECT *, nullif(rtrim(output_dir, '/'), '') AS output,
               (SELECT count(*) FROM crawl_pages WHERE {sql.is_under_folder_sql("path", "folder")}) AS n_files
        FROM {sql.REQUESTS})"""


def serve_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the matching link count and top link for each request's keyword and folder."""
    pages = read_table(spark, tables_dir, "crawl_pages", spread=True)
    return answer_requests(read_table(spark, tables_dir, "search_requests"), pages)


SERVE_SEARCH_REQUESTS_SQL = f"""
    WITH requests AS {sql.REQUESTS},
    keywords AS (SELECT DISTINCT 0 AS keyword_id, keyword FROM requests),
    results AS (
        SELECT request_id, link, arg_max(score, path) AS score
        FROM requests JOIN {sql.scores(sql.PAGE_LINES, "keywords")} USING (keyword)
        WHERE {sql.is_under_folder_sql("path", "folder")} GROUP BY request_id, link)
    SELECT request_id, count(link) AS n_links, first(link ORDER BY score DESC, link) AS top_link,
           max(score) AS top_score
    FROM requests LEFT JOIN results USING (request_id) GROUP BY request_id"""


def reusable_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find requests that can reuse an earlier run's results because nothing under their folder has changed."""
    table_names = ("search_requests", "crawl_pages", "crawl_changes")
    return find_reusable_runs(
        *(read_table(spark, tables_dir, name) for name in table_names)
    )


REUSABLE_SEARCHES_SQL = f"""
    WITH updates AS (
        SELECT path, fetched_at AS updated_at FROM crawl_pages
        UNION ALL SELECT path, changed_at FROM (SELECT DISTINCT * FROM crawl_changes)),
    paired AS (
        SELECT *, lag(request_id) OVER turn AS previous_id, lag(requested_at) OVER turn AS since
        FROM {sql.REQUESTS} WHERE keyword IS NOT NULL AND folder IS NOT NULL
        WINDOW turn AS (PARTITION BY folder, keyword ORDER BY requested_at, request_id)),
    counted AS (
        SELECT *, if(previous_id IS NULL, NULL, (
            SELECT count(*) FROM updates
            WHERE updated_at > since AND updated_at <= requested_at
              AND {sql.is_under_folder_sql("path", "folder")})) AS n_updates
        FROM paired)
    SELECT request_id, previous_id, n_updates,
           last_value(if(n_updates = 0, NULL, request_id) IGNORE NULLS)
               OVER (PARTITION BY folder, keyword ORDER BY requested_at, request_id) AS source_id
    FROM counted"""


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a spelling correction for each requested keyword that is not in the crawl's vocabulary."""
    vocabulary = word_counts(
        tokenize_pages(read_table(spark, tables_dir, "crawl_pages", spread=True))
    )
    return suggest_spellings(
        read_table(spark, tables_dir, "search_requests"), vocabulary
    )


def _remap_to_ascii(text: str) -> str:
    """Return SQL that maps each keyword character to a single byte, since DuckDB measures edit distance in bytes."""
    alphabet = "list_sort(list_distinct(string_split(keyword, '')))"
    ascii_char = f"chr(1 + coalesce(list_position({alphabet}, letter), 0))"
    return f"array_to_string(list_transform(string_split({text}, ''), lambda letter: {ascii_char}), '')"


SPELLING_SUGGESTIONS_SQL = f"""
    WITH vocabulary AS {sql.PAGE_WORD_COUNTS},
    misspelt AS (
        SELECT keyword, count(DISTINCT request_id) AS n_requests FROM search_requests
        WHERE {sql.split_words_sql("keyword")} = [keyword] AND keyword NOT IN (SELECT word FROM vocabulary) GROUP BY keyword),
    distances AS (
        SELECT keyword, word, n,
               if(strlen(keyword || word) = length(keyword || word), levenshtein(keyword, word),
                  levenshtein({_remap_to_ascii("keyword")}, {_remap_to_ascii("word")})) AS distance
        FROM misspelt JOIN vocabulary ON length(word) BETWEEN length(keyword) - 2 AND length(keyword) + 2)
    SELECT keyword, n_requests, first(word ORDER BY distance, n DESC, word) AS suggestion,
           min(distance)::int AS distance
    FROM misspelt LEFT JOIN (SELECT * FROM distances WHERE distance <= 2) USING (keyword) GROUP BY ALL"""
