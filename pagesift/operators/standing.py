"""Search for a whole table of standing keywords ``(keyword_id, keyword)`` in a single pass over the text."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    unix_date,
)

from pagesift.functions.text import HREF, digest, first_line, snippet
from pagesift.functions.times import utc_day
from pagesift.operators.joins import prefilter
from pagesift.operators.matching import match_lines, match_pages
from pagesift.operators.ordering import get_top_n_per_group
from pagesift.operators.search import (
    result_sort_order,
    deduplicate_lines,
    extract_feed_links,
    deduplicate_by_link,
    with_score,
)
from pagesift.workspace import checkpoint

ANCHOR = r"<a\s([^<>]*)>([^<]+)"

_KEYWORDS_PER_TILE = 512


def scored_pages(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword_id, link, path, score)`` for every page with hits."""
    matches = match_pages(pages.select("path", "content"), keywords)
    return with_score(matches, col("keyword")).select(
        "keyword_id", "link", "path", "score"
    )


def search_all(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each keyword's results as ``(keyword_id, link, path, score)``, deduplicated by link."""
    return deduplicate_by_link(scored_pages(pages, keywords), ["keyword_id"])


def count_keyword_matches(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword_id, n_lines, n_pages, n_links)``, with zeros for keywords that have no matches."""
    matches = match_pages(pages.select("content"), keywords)
    counts = matches.groupBy("keyword_id").agg(
        F.sum("hits").alias("n_lines"),
        count("*").alias("n_pages"),
        count_distinct("link").alias("n_links"),
    )
    return keywords.select("keyword_id").join(counts, "keyword_id", "left").fillna(0)


def get_top_results(
    feed: DataFrame, keywords: DataFrame, size: int = 10, context_chars: int = 30
) -> DataFrame:
    """Return ``(keyword_id, position, link, score, snippet)`` for each keyword's top ``size`` links.

    Only line numbers pass through the ranking. The text of the few snippet lines is joined back afterwards.
    """
    matches = match_lines(feed.select("path", "line_no", "line"), keywords)
    hits = matches.groupBy("keyword_id", "keyword", "path").agg(
        count_distinct("line_no").alias("hits"), F.min("line_no").alias("line_no")
    )
    results = deduplicate_by_link(
        with_score(hits.join(extract_feed_links(feed), "path"), col("keyword")),
        ["keyword_id"],
    )
    top_results = checkpoint(
        get_top_n_per_group(results, ["keyword_id"], result_sort_order(), size)
    )
    snippet_lines = deduplicate_lines(
        prefilter(feed, top_results.select("path", "line_no"))
    )
    return top_results.join(snippet_lines, ["path", "line_no"]).select(
        "keyword_id",
        "position",
        "link",
        "score",
        snippet("line", "keyword", context_chars).alias("snippet"),
    )


def score_anchor_targets(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword_id, target, score)`` for targets linked with the keyword in the anchor text.

    The score is the number of distinct source links, excluding self-links, so a page cannot inflate it by
    repeating a keyword. The target need not have been crawled.
    """
    source_pages = pages.select(
        digest(first_line("content")).alias("source"), "content"
    )
    anchors = source_pages.select(
        "source", explode(regexp_extract_all("content", lit(ANCHOR), 0)).alias("anchor")
    )
    target = regexp_extract(regexp_extract("anchor", ANCHOR, 1), HREF, 1).alias(
        "target"
    )
    anchor_texts = anchors.select(
        "source", target, regexp_extract("anchor", ANCHOR, 2).alias("line")
    )
    matches = match_lines(anchor_texts.filter("target != ''"), keywords)
    backlinks = matches.filter(digest("target") != col("source"))
    return backlinks.groupBy("keyword_id", "target").agg(
        count_distinct("source").alias("score")
    )


def compute_daily_trend(
    pages: DataFrame, keywords: DataFrame, days: int = 7
) -> DataFrame:
    """Return ``(keyword_id, day, n_matching, hits, week_share)`` for each keyword and each day with pages.

    ``week_share`` is the fraction of pages that match over a rolling window of ``days`` calendar days. The
    collected list of days, and so each window partition, is bounded by the date range, not the crawl size.
    """
    dated_pages = pages.filter("fetched_at IS NOT NULL").select(
        utc_day("fetched_at").alias("day"), "content"
    )
    daily_totals = (
        dated_pages.groupBy("day")
        .agg(count("*").alias("n_pages"))
        .agg(collect_list(struct("day", "n_pages")))
    )
    keyword_days = keywords.select(
        "keyword_id", daily_totals.scalar().alias("days")
    ).select("keyword_id", inline("days"))
    daily_matches = match_pages(dated_pages, keywords).groupBy("keyword_id", "day")
    daily_matches = daily_matches.agg(
        count("*").alias("n_matching"), F.sum("hits").alias("hits")
    )
    rolling_window = (
        Window.partitionBy("keyword_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    share = F.sum("n_matching").over(rolling_window) / F.sum("n_pages").over(
        rolling_window
    )
    daily_counts = keyword_days.join(
        daily_matches, ["keyword_id", "day"], "left"
    ).fillna(0)
    return daily_counts.select(
        "keyword_id", "day", "n_matching", "hits", share.alias("week_share")
    )


def compute_keyword_overlap(feed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword_a, keyword_b, n_both, overlap)`` for keyword pairs that share pages.

    ``overlap`` is the Jaccard similarity. With X as the page-by-keyword matrix, the co-occurrence counts are
    the entries of X'X. Each task multiplies its own rows of X, so per-page keyword pairs are never materialized.
    """
    matches = (
        match_lines(feed.select("path", "line"), keywords)
        .select("path", "keyword_id")
        .distinct()
    )
    page_keywords = matches.groupBy("path").agg(
        collect_list("keyword_id").alias("keyword_ids")
    )
    partial_counts = _compute_gram_matrix(page_keywords.select("keyword_ids")).groupBy(
        "keyword_a", "keyword_b"
    )
    cooccurrences = checkpoint(partial_counts.agg(F.sum("n").alias("n_both")))
    pairs = cooccurrences.filter("keyword_a < keyword_b")
    diagonal = cooccurrences.filter("keyword_a = keyword_b")
    for side in ("a", "b"):
        pairs = pairs.join(
            diagonal.selectExpr(f"keyword_{side}", f"n_both AS n_{side}"),
            f"keyword_{side}",
        )
    return pairs.selectExpr(
        "keyword_a", "keyword_b", "n_both", "n_both / (n_a + n_b - n_both) AS overlap"
    )


def _compute_gram_matrix(id_sets: DataFrame) -> DataFrame:
    """Return the non-zero upper-triangle entries of X'X for each Arrow batch. Tiling bounds memory usage."""
    tile_size = _KEYWORDS_PER_TILE

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = batch[0].value_parent_indices().to_numpy()
            ids, col_indices = np.unique(
                batch[0].flatten().to_numpy(), return_inverse=True
            )
            for offsets in combinations_with_replacement(
                range(0, len(ids), tile_size), 2
            ):
                left, right = (
                    np.zeros((len(batch), min(tile_size, len(ids))), np.float32)
                    for _ in offsets
                )
                for tile, offset in zip((left, right), offsets):
                    in_tile = (offset <= col_indices) & (
                        col_indices < offset + tile_size
                    )
                    tile[row_indices[in_tile], col_indices[in_tile] - offset] = 1
                product = np.triu(left.T @ right, offsets[0] - offsets[1]).astype(
                    np.int64
                )
                a, b = product.nonzero()
                entries = {
                    "keyword_a": ids[a + offsets[0]],
                    "keyword_b": ids[b + offsets[1]],
                    "n": product[a, b],
                }
                yield pa.record_batch(entries)

    return id_sets.mapInArrow(
        multiply_batches, "keyword_a bigint, keyword_b bigint, n bigint"
    )
