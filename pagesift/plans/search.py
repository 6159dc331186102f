"""Search queries for a single keyword or a single combination of keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagesift.jobs.search import write_report
from pagesift.operators import line_search, page_search
from pagesift.operators.ordering import with_rank
from pagesift.operators.search import search_feed, search_pages
from pagesift.plans import sql
from pagesift.sources.tables import read_table
from pagesift.workspace import new_scratch_folder

_CAT = sql.single_keyword_sql("cat")
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WEB_PAGE = [
    "'pages/' || page_id AS path",
    "coalesce(url, '') || chr(10) || coalesce(html, '') AS content",
]


def keyword_search(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Rank the links of the raw web pages by the number of lines containing the keyword."""
    pages = read_table(spark, tables_dir, "pages").selectExpr(*_WEB_PAGE)
    return with_rank(search_pages(pages, keyword).drop("path"))


KEYWORD_SEARCH_SQL = f"""
    WITH web_pages AS (SELECT {", ".join(_WEB_PAGE)} FROM pages)
    SELECT link, score, rank FROM {sql.results(sql.explode_lines_sql("web_pages"), sql.single_keyword_sql("the"))}"""


def search_report(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Write all search results as a sorted text report with the link count as its footer."""
    results = search_feed(read_table(spark, tables_dir, "crawl_lines"), keyword)
    return write_report(results, new_scratch_folder(spark, "report"))


SEARCH_REPORT_SQL = f"""
    WITH results AS {sql.results(sql.FEED_LINES, sql.single_keyword_sql("the"))}
    SELECT row_number() OVER (ORDER BY score DESC, link) AS position, link || ' / ' || score AS line FROM results
    UNION ALL
    SELECT count(*) + 1, 'Match link count: ' || count(*) FROM results"""


def shadowed_results(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Return the matching pages dropped when search results are deduplicated by link."""
    return page_search.find_superseded_pages(
        read_table(spark, tables_dir, "crawl_pages"), keyword
    )


SHADOWED_RESULTS_SQL = f"""
    SELECT page.path, link, page.score, winner.path AS winner_path, winner.score AS winner_score
    FROM {sql.scores(sql.PAGE_LINES, _CAT)} page JOIN {sql.results(sql.PAGE_LINES, _CAT)} winner USING (link)
    WHERE page.path != winner.path"""


def search_host_facets(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Aggregate search results by host."""
    return page_search.compute_host_facets(
        read_table(spark, tables_dir, "crawl_pages"), keyword
    )


SEARCH_HOST_FACETS_SQL = f"""
    SELECT coalesce(host, '') AS host, count(*) AS n_links, sum(score)::bigint AS total_score,
           first(link ORDER BY score DESC, link) AS best_link, max(score) AS best_score
    FROM {sql.results(sql.PAGE_LINES, _CAT)} JOIN crawl_pages USING (path)
    GROUP BY 1"""


def hits_by_directory(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Roll up keyword hits at each level of the crawl's directory tree."""
    return page_search.count_hits_by_folder(
        read_table(spark, tables_dir, "crawl_pages"), keyword
    )


HITS_BY_DIRECTORY_SQL = f"""
    WITH placed AS (
        SELECT path, unnest(range(len(string_split(path, '/'))))::int AS depth, coalesce(hits, 0) AS hits
        FROM crawl_pages LEFT JOIN {sql.scores(sql.PAGE_LINES, _CAT)} USING (path))
    SELECT if(depth = 0, '', array_to_string(string_split(path, '/')[:depth], '/') || '/') AS folder, depth,
           count(*) AS n_pages, count(*) FILTER (hits > 0) AS n_matching, sum(hits)::bigint AS hits
    FROM placed GROUP BY 1, 2"""


def whole_word_search(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Count case-insensitive whole-word hits and plain substring hits for each page."""
    return page_search.whole_word_hits(
        read_table(spark, tables_dir, "crawl_pages", spread=True), keyword
    )


WHOLE_WORD_SEARCH_SQL = rf"""
    SELECT path,
           count(*) FILTER (regexp_matches(line, '(^|[^\pL\pM\pN])[Cc][Aa][Tt]($|[^\pL\pM\pN])')) AS word_hits,
           count(*) FILTER (contains(line, 'cat')) AS substring_hits
    FROM {sql.PAGE_LINES} GROUP BY path HAVING word_hits + substring_hits > 0"""


def grep_with_context(
    spark: SparkSession, tables_dir: str, keyword: str = "cat", context: int = 2
) -> DataFrame:
    """Return each matching line with up to ``context`` lines before and after it."""
    return line_search.lines_with_context(
        read_table(spark, tables_dir, "crawl_lines"), keyword, context
    )


GREP_WITH_CONTEXT_SQL = f"""
    WITH shown AS (
        SELECT path, line_no, line, contains(line, 'cat') AS is_match FROM {sql.FEED_LINES}
        QUALIFY bool_or(is_match) OVER (PARTITION BY path ORDER BY line_no RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
    blocks AS (SELECT *, line_no - row_number() OVER (PARTITION BY path ORDER BY line_no) AS block FROM shown)
    SELECT path, line_no, line, is_match, min(line_no) OVER (PARTITION BY path, block) AS block_start FROM blocks"""


def boolean_search(
    spark: SparkSession,
    tables_dir: str,
    required: Sequence[str] = ("cat", "dog"),
    excluded: Sequence[str] = ("fish",),
) -> DataFrame:
    """Return the links of pages that contain all required keywords and no excluded ones across their lines."""
    return line_search.boolean_results(
        read_table(spark, tables_dir, "crawl_lines"), required, excluded
    )


BOOLEAN_SEARCH_SQL = f"""
    SELECT link, path, count(*) FILTER (contains(line, 'cat') OR contains(line, 'dog')) AS score
    FROM {sql.FEED_LINES} WHERE link IS NOT NULL GROUP BY link, path
    HAVING bool_or(contains(line, 'cat')) AND bool_or(contains(line, 'dog')) AND NOT bool_or(contains(line, 'fish'))
    QUALIFY path = max(path) OVER (PARTITION BY link)"""


def proximity_search(
    spark: SparkSession, tables_dir: str, first: str = "cat", second: str = "dog"
) -> DataFrame:
    """Measure the distance in lines between two keywords on each page."""
    return line_search.keyword_proximity(
        read_table(spark, tables_dir, "crawl_lines"), first, second
    )


PROXIMITY_SEARCH_SQL = f"""
    WITH lines AS {sql.FEED_LINES},
    nearest AS (
        SELECT path, cat.link, cat.line_no, min(abs(cat.line_no - dog.line_no)) AS distance
        FROM lines cat JOIN lines dog USING (path)
        WHERE contains(cat.line, 'cat') AND contains(dog.line, 'dog') GROUP BY ALL)
    SELECT path, link, min(distance) AS min_distance, count(*) FILTER (distance <= 3) AS near_hits
    FROM nearest GROUP BY ALL"""


def pattern_match_counts(
    spark: SparkSession, tables_dir: str, pattern: str = _DATE_PATTERN
) -> DataFrame:
    """Count occurrences of each distinct regex match. The default pattern matches dates."""
    return line_search.count_pattern_matches(
        read_table(spark, tables_dir, "crawl_lines"), pattern
    )


PATTERN_MATCH_COUNTS_SQL = f"""
    SELECT matched, count(*) AS n, count(DISTINCT (path, line_no)) AS n_lines, count(DISTINCT path) AS n_pages
    FROM (SELECT path, line_no, unnest(regexp_extract_all(line, '{_DATE_PATTERN}')) AS matched FROM {sql.FEED_LINES})
    GROUP BY matched"""
