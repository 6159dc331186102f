"""Breakdowns of a single-keyword search over whole pages: superseded pages, host and folder totals, whole-word hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, inline, max_by, struct

from pagesift.functions.paths import path_depth, parent_folders
from pagesift.functions.text import count_hits, count_whole_word_hits
from pagesift.operators.joins import lookup_join
from pagesift.operators.search import (
    top_result_agg,
    count_page_hits,
    deduplicate_by_link,
    with_score,
)
from pagesift.workspace import checkpoint


def find_superseded_pages(pages: DataFrame, keyword: str | None) -> DataFrame:
    """Return ``(path, link, score, winner_path, winner_score)`` for matching pages dropped by link deduplication."""
    scored_pages = checkpoint(
        with_score(count_page_hits(pages, keyword), keyword).select(
            "path", "link", "score"
        )
    )
    link_stats = scored_pages.groupBy("link").agg(
        F.max("path").alias("winner_path"),
        max_by("score", "path").alias("winner_score"),
        count("*").alias("n"),
    )
    duplicates = lookup_join(
        scored_pages, link_stats.filter("n > 1").drop("n"), ["link"]
    )
    return duplicates.filter("path != winner_path").select(
        *scored_pages.columns, "winner_path", "winner_score"
    )


def compute_host_facets(pages: DataFrame, keyword: str | None) -> DataFrame:
    """Return ``(host, n_links, total_score, best_link, best_score)`` for each host in the results.

    Each link is attributed to the host of the page retained by deduplication.
    """
    results = deduplicate_by_link(
        with_score(count_page_hits(pages, keyword), keyword).select(
            "link", "path", "host", "score"
        )
    )
    by_host = results.fillna({"host": ""}).groupBy("host")
    facets = by_host.agg(
        count("*").alias("n_links"),
        F.sum("score").alias("total_score"),
        top_result_agg().alias("best"),
    )
    return facets.selectExpr(
        "host",
        "n_links",
        "total_score",
        "best.link AS best_link",
        "best.score AS best_score",
    )


def count_hits_by_folder(pages: DataFrame, keyword: str | None) -> DataFrame:
    """Return ``(folder, depth, n_pages, n_matching, hits)`` for every folder, including pages in its subfolders."""
    page_hits = pages.select("path", count_hits("content", keyword).alias("hits"))
    by_folder = page_hits.select(
        explode(parent_folders("path")).alias("folder"), "hits"
    ).groupBy("folder")
    totals = by_folder.agg(
        count("*").alias("n_pages"),
        expr("count_if(hits > 0) AS n_matching"),
        F.sum("hits").alias("hits"),
    )
    return totals.select(
        "folder", path_depth("folder").alias("depth"), "n_pages", "n_matching", "hits"
    )


def whole_word_hits(pages: DataFrame, word: str) -> DataFrame:
    """Return ``(path, word_hits, substring_hits)`` for pages with either kind of hit.

    ``word_hits`` counts lines with a case-insensitive whole-word match. ``substring_hits`` is the regular hit count.
    """
    counts = struct(
        count_whole_word_hits("content", word).alias("word_hits"),
        count_hits("content", word).alias("substring_hits"),
    )
    # The generator blocks predicate pushdown, which would copy the expressions into the filter and search each page twice.
    return pages.select("path", inline(array(counts))).filter(
        "word_hits > 0 OR substring_hits > 0"
    )
