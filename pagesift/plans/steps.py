"""Individual steps of the search and word count pipelines, run on the feed of crawled lines."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.pairs import HITS_SEPARATOR
from pagesift.operators import search, words
from pagesift.operators.ordering import with_position
from pagesift.plans import sql
from pagesift.sources.saved_text import read_saved_lines, write_pairs
from pagesift.sources.tables import read_table
from pagesift.workspace import new_scratch_folder

_SCORES = sql.scores(sql.FEED_LINES, sql.single_keyword_sql("the"))
_RESULTS = sql.results(sql.FEED_LINES, sql.single_keyword_sql("the"))


def filter_contains(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Return the deduplicated lines that contain the keyword."""
    return search.deduplicate_lines(
        search.filter_matching_lines(
            read_table(spark, tables_dir, "crawl_lines"), keyword
        )
    )


FILTER_CONTAINS_SQL = (
    f"SELECT path, line_no, line FROM {sql.FEED_LINES} WHERE contains(line, 'the')"
)


def keyword_hits(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Count matching lines per page, omitting pages with no matches."""
    return search.count_hits_by_path(
        search.deduplicate_lines(read_table(spark, tables_dir, "crawl_lines")), keyword
    )


KEYWORD_HITS_SQL = f"SELECT path, hits FROM {_SCORES}"


def path_bonus(
    spark: SparkSession, tables_dir: str, keyword: str = "saved as crawl/index.txt"
) -> DataFrame:
    """Compute hits and scores for snapshot pages, adding a bonus when the keyword contains the page's path."""
    lines = search.page_lines(read_table(spark, tables_dir, "crawl_pages"))
    return search.with_score(search.count_hits_by_path(lines, keyword), keyword)


PATH_BONUS_SQL = f"""
    SELECT path, hits, score FROM {sql.scores(sql.PAGE_LINES, sql.single_keyword_sql("saved as crawl/index.txt"))}"""


def first_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's first line as its link."""
    return search.extract_feed_links(read_table(spark, tables_dir, "crawl_lines"))


FIRST_LINE_SQL = f"SELECT path, link FROM {sql.FEED_LINES} WHERE line_no = 1"


def resolve_links(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Return the link and score of each matching page."""
    scored_pages = search.with_score(keyword_hits(spark, tables_dir, keyword), keyword)
    return search.with_links(scored_pages, first_line(spark, tables_dir)).select(
        "path", "link", "score"
    )


RESOLVE_LINKS_SQL = f"SELECT path, link, score FROM {_SCORES} WHERE link IS NOT NULL"


def dedup_links(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Deduplicate results by link, keeping the score of the matching page with the greatest path."""
    return search.search_feed(
        read_table(spark, tables_dir, "crawl_lines"), keyword
    ).drop("path")


DEDUP_LINKS_SQL = f"SELECT link, score FROM {_RESULTS}"


def match_count(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Count the distinct links with hits."""
    return search.count_links(dedup_links(spark, tables_dir, keyword))


MATCH_COUNT_SQL = f"SELECT count(*) AS n_links FROM {_RESULTS}"


def rank_results(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Assign row numbers to all results, ordered by descending score and then by link."""
    return with_position(
        dedup_links(spark, tables_dir, keyword), search.result_sort_order()
    )


RANK_RESULTS_SQL = f"SELECT link, score, row_number() OVER (ORDER BY score DESC, link) AS position FROM {_RESULTS}"


def format_results(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Format each result as ``link / score``."""
    return dedup_links(spark, tables_dir, keyword).select(search.format_result_line())


FORMAT_RESULTS_SQL = f"SELECT link || ' / ' || score AS line FROM {_RESULTS}"


def write_delimited(
    spark: SparkSession, tables_dir: str, keyword: str = "the"
) -> DataFrame:
    """Write per-page hit counts as delimited text and return the written lines."""
    output_dir = new_scratch_folder(spark, "hits")
    write_pairs(keyword_hits(spark, tables_dir, keyword), output_dir, HITS_SEPARATOR)
    return read_saved_lines(spark, output_dir)


WRITE_DELIMITED_SQL = f"""
    SELECT row_number() OVER (ORDER BY path) AS position, path || ':::///' || hits AS line FROM {_SCORES}"""


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each line into one row per word."""
    return words.tokenize(
        search.deduplicate_lines(
            read_table(spark, tables_dir, "crawl_lines", spread=True)
        )
    )


TOKENIZE_SQL = f"SELECT path, line_no, word FROM {sql.FEED_WORDS}"


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all word counts with row numbers, ordered bytewise by word."""
    return with_position(words.word_counts(tokenize(spark, tables_dir)), ["word"])


SORT_BY_KEY_SQL = f"""
    SELECT word, count(*) AS n, row_number() OVER (ORDER BY word) AS position FROM {sql.FEED_WORDS} GROUP BY word"""
