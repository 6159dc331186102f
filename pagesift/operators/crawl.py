"""Profile and normalize crawled pages: links, content versions and line sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    lit,
    octet_length,
    rtrim,
    struct,
    transform,
    when,
    zeroifnull,
)

from pagesift.functions.arrays import array_sum, let
from pagesift.functions.text import (
    BOM_BYTES,
    digest,
    first_line,
    has_bom,
    has_lines,
    line_sizes,
    split_lines,
)


def catalog_links(pages: DataFrame) -> DataFrame:
    """Summarize each link as ``(link, n_pages, n_versions, last_path, first_fetched, last_fetched)``.

    Versions are identified by SHA-256 digest to avoid shuffling page content.
    """
    link = first_line("content").alias("link")
    version = digest("content").alias("version")
    page_versions = pages.filter(has_lines("content")).select(
        link, version, "path", "fetched_at"
    )
    return page_versions.groupBy("link").agg(
        count("*").alias("n_pages"),
        count_distinct("version").alias("n_versions"),
        F.max("path").alias("last_path"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def normalized_pages(pages: DataFrame) -> DataFrame:
    """Return ``(path, link, n_lines, content)`` for non-empty pages, with every line terminated by a single LF."""
    page_lines = pages.filter(has_lines("content")).select(
        "path", split_lines("content").alias("lines")
    )
    content = concat(array_join("lines", "\n"), lit("\n")).alias("content")
    return page_lines.select(
        "path",
        expr("lines[0] AS link"),
        F.size("lines").cast("long").alias("n_lines"),
        content,
    )


def long_lines(pages: DataFrame, max_line_bytes: int) -> DataFrame:
    """Return ``(path, line_no, byte_offset, n_bytes)`` for the lines that a reader with this limit would skip.

    The byte distance between the ends of consecutive long lines is computed before exploding, so only long lines
    are shuffled for the running sum. Each window partition is bounded because a page fits in a single row.
    """

    def find_long_lines(sizes: Column) -> Column:
        def build_line_struct(
            line_nos: Column, line_no: Column, index: Column
        ) -> Column:
            prev_line_no = zeroifnull(get(line_nos, index - 1))
            byte_delta = array_sum(
                F.slice(sizes, prev_line_no + 1, line_no - prev_line_no), "long"
            )
            return struct(line_no.cast("long"), get(sizes, line_no - 1), byte_delta)

        flagged = transform(
            sizes, lambda size, index: when(size >= max_line_bytes, index + 1)
        )
        return let(
            array_compact(flagged),
            lambda line_nos: transform(
                line_nos, lambda n, i: build_line_struct(line_nos, n, i)
            ),
        )

    bom_size = when(has_bom("content"), BOM_BYTES).otherwise(0).alias("lead")
    lines = inline(let(line_sizes("content"), find_long_lines)).alias(
        "line_no", "n_bytes", "advance"
    )
    offset = F.sum("advance").over(
        Window.partitionBy("path").orderBy("line_no")
    ) + expr("lead - n_bytes")
    oversized_lines = pages.select("path", bom_size, "content").select(
        "path", "lead", lines
    )
    return oversized_lines.select(
        "path", "line_no", offset.alias("byte_offset"), "n_bytes"
    )


def line_limit_costs(
    pages: DataFrame, keyword: str, limits: Sequence[int]
) -> DataFrame:
    """Compute ``(max_line_bytes, lines_skipped, bytes_skipped, hits_lost, pages_lost)`` for each limit in one pass.

    A page counts as lost if it has matching lines and the limit skips all of them.
    """
    lines = split_lines("content", keep_ends=True)
    hit_lines = F.filter(lines, lambda line: rtrim(line, lit("\r\n")).contains(keyword))
    sizes = pages.select(
        line_sizes("content").alias("sizes"),
        transform(hit_lines, octet_length).alias("hit_sizes"),
    )
    cost_exprs = [
        f"struct({limit:d}, filter(sizes, n -> n >= {limit:d}), filter(hit_sizes, n -> n >= {limit:d}), "
        f"array_min(hit_sizes) >= {limit:d})"
        for limit in sorted(set(limits))
    ]
    costs = sizes.selectExpr(
        f"inline(array({', '.join(cost_exprs)})) AS (max_line_bytes, skipped, lost, all_lost)"
    )
    return costs.groupBy("max_line_bytes").agg(
        zeroifnull(F.sum(array_size("skipped"))).alias("lines_skipped"),
        zeroifnull(F.sum(array_sum(col("skipped"), "long"))).alias("bytes_skipped"),
        zeroifnull(F.sum(array_size("lost"))).alias("hits_lost"),
        count_if("all_lost").alias("pages_lost"),
    )
