"""Ranked search for a single keyword.

A page's *hits* are its lines that contain the keyword. Its *score* is its hit count, plus a bonus if the
keyword contains the page's path. Several stored pages can share a link, so results are deduplicated by link:
the matching page with the greatest path is retained and determines the link's score.

Three input schemas are supported: whole pages ``(path, content)``, file blocks
``(path, whole, link, content)``, and a line feed ``(path, line_no, line)`` that may contain duplicates or nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    concat_ws,
    contains,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    negative,
    posexplode,
    size,
    struct,
    when,
)

from pagesift.functions.pairs import REPORT_SEPARATOR, format_pair
from pagesift.functions.text import (
    count_hits,
    decode,
    first_line,
    has_match,
    literal,
    split_lines,
    split_records,
)
from pagesift.operators.ordering import get_last_row_per_group, with_position

# Score bonus applied when the keyword contains the page's path, and the label of the report's footer line.
PATH_BONUS = 5
REPORT_FOOTER = "Match link count: "
_FILE_COUNT_COLUMNS = ("hits", "n_records", "n_skipped")


def page_lines(pages: DataFrame) -> DataFrame:
    """Split whole pages into ``(path, line_no, line)``."""
    lines = pages.select("path", posexplode(split_lines("content")))
    return lines.selectExpr("path", "pos + 1L AS line_no", "col AS line")


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Drop null and duplicate lines from a feed. Shuffling by line keeps very large pages from causing skew."""
    return feed.filter("line IS NOT NULL").select("path", "line_no", "line").distinct()


def filter_matching_lines(lines: DataFrame, keyword: str | None) -> DataFrame:
    """Return the lines that contain the keyword. An empty keyword matches every line; a null keyword matches none."""
    return lines.filter(contains("line", literal(keyword)))


def count_hits_by_path(lines: DataFrame, keyword: str | None) -> DataFrame:
    """Return ``(path, hits)`` from already deduplicated lines. Paths without hits are omitted."""
    return (
        filter_matching_lines(lines, keyword)
        .groupBy("path")
        .agg(count("*").alias("hits"))
    )


def count_block_hits(
    blocks: DataFrame,
    keyword: str | None,
    delimiter: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Return ``(path, link, hits, n_records, n_skipped)`` for each binary file block.

    Single-block (``whole``) files that do not contain the keyword are filtered out before counting.
    """
    decoded = blocks.withColumn("text", decode("content")).filter(
        ~col("whole") | contains("text", literal(keyword))
    )
    if delimiter is None and max_bytes is None:
        counts = count_hits("text", keyword), count_hits("text", ""), lit(0)
    else:
        decoded = decoded.withColumn(
            "records", split_records("content", delimiter, max_bytes)
        )
        matching_records = F.filter(
            "records", lambda record: contains(record, literal(keyword))
        )
        n_records = size(array_compact("records"))
        counts = size(matching_records), n_records, size("records") - n_records
    return decoded.select("path", "link", *counts).toDF(
        "path", "link", *_FILE_COUNT_COLUMNS
    )


def count_line_hits(lines: DataFrame, keyword: str | None) -> DataFrame:
    """Compute the same counts as ``count_block_hits`` from individual lines. Null lines count as skipped."""
    flags = contains("line", literal(keyword)), isnotnull("line"), isnull("line")
    return lines.groupBy("path", "link").agg(
        *(count_if(flag).alias(name) for flag, name in zip(flags, _FILE_COUNT_COLUMNS))
    )


def aggregate_file_hits(partial_counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_block_hits`` and ``count_line_hits`` for each file with hits.

    No page text is sorted or shuffled.
    """
    link = get(collect_set("link"), 0).alias("link")
    return (
        partial_counts.groupBy("path")
        .agg(link, *(F.sum(name).alias(name) for name in _FILE_COUNT_COLUMNS))
        .filter("hits > 0")
    )


def extract_feed_links(feed: DataFrame) -> DataFrame:
    """Return ``(path, link)`` for each page whose first line is present in the feed."""
    return deduplicate_lines(feed.filter("line_no = 1")).selectExpr(
        "path", "line AS link"
    )


def with_links(hits: DataFrame, links: DataFrame) -> DataFrame:
    """Add each page's link. Both sides have one row per path, so the join cannot be skewed."""
    return hits.join(links, "path")


def count_page_hits(pages: DataFrame, keyword: str | None) -> DataFrame:
    """Return the matching pages with ``content`` replaced by ``link`` and ``hits``. Requires no shuffle."""
    result_cols = {
        "link": first_line("content"),
        "hits": count_hits("content", keyword),
    }
    return (
        pages.filter(has_match("content", keyword))
        .withColumns(result_cols)
        .drop("content")
    )


def get_flagged_lines(feed: DataFrame, **flags: Column) -> DataFrame:
    """Return distinct ``(path, line_no, link, *flags)`` rows for first lines and lines with any flag set.

    Deduplication runs after filtering and dropping the line text, which keeps the shuffle small.
    """
    flag_cols = [flag.alias(name) for name, flag in flags.items()]
    lines = feed.select(
        "path", "line_no", expr("if(line_no = 1, line, NULL) AS link"), *flag_cols
    )
    return lines.filter(" OR ".join(["link IS NOT NULL", *flags])).distinct()


def count_feed_hits(feed: DataFrame, keyword: str | None) -> DataFrame:
    """Return ``(path, link, hits)`` for pages with a link and at least one hit in a batch or streaming feed."""
    lines = get_flagged_lines(feed, matches=contains("line", literal(keyword)))
    page_hits = lines.groupBy("path").agg(
        F.max("link").alias("link"), count_if("matches").alias("hits")
    )
    return page_hits.filter("hits > 0 AND link IS NOT NULL")


def with_score(hits: DataFrame, keyword: Column | str | None) -> DataFrame:
    """Add ``score``. Pass the keyword as a constant, or as a column when rows belong to different searches."""
    keyword = keyword if isinstance(keyword, Column) else literal(keyword)
    return hits.withColumn(
        "score", col("hits") + when(contains(keyword, "path"), PATH_BONUS).otherwise(0)
    )


def deduplicate_by_link(scored_pages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the page with the greatest path for each link, within each search identified by the ``by`` columns."""
    return get_last_row_per_group(scored_pages, [*by, "link"], ["path"])


def search_pages(pages: DataFrame, keyword: str | None) -> DataFrame:
    """Search whole pages and return ``(link, path, score)``."""
    return deduplicate_by_link(
        with_score(count_page_hits(pages, keyword), keyword).select(
            "link", "path", "score"
        )
    )


def search_feed(feed: DataFrame, keyword: str | None) -> DataFrame:
    """Search a line feed and return ``(link, path, score)``."""
    return deduplicate_by_link(
        with_score(count_feed_hits(feed, keyword), keyword).select(
            "link", "path", "score"
        )
    )


def result_sort_order() -> list[Column]:
    """Return ascending sort keys that order results by score descending, then link ascending."""
    return [negative("score"), col("link")]


def top_result_agg() -> Column:
    """Return an aggregate expression for the ``(link, score)`` of the group's top-ranked result."""
    return min_by(struct("link", "score"), struct(*result_sort_order()))


def count_links(results: DataFrame) -> DataFrame:
    return results.agg(count("*").alias("n_links"))


def format_result_line() -> Column:
    return format_pair("link", "score", REPORT_SEPARATOR).alias("line")


def build_report_lines(results: DataFrame) -> DataFrame:
    """Return sorted ``(position, line)`` rows: each result as ``link / score``, best first, then a link count footer."""
    footer_row = results.sparkSession.sql(
        "SELECT string(NULL) AS link, bigint(NULL) AS score"
    )
    numbered_rows = with_position(
        results.select("link", "score").union(footer_row),
        [isnull("link"), *result_sort_order()],
    )
    footer_text = concat_ws("", lit(REPORT_FOOTER), col("position") - 1)
    return numbered_rows.select(
        "position",
        when(isnull("link"), footer_text).otherwise(format_result_line()).alias("line"),
    )
