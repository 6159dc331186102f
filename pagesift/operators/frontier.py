"""Compute the crawl frontier: URLs that crawled pages reference but that have not been fetched yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    transform,
)

from pagesift.functions.text import first_line, has_match
from pagesift.functions.urls import is_http_url, references, resolve_url, strip_fragment
from pagesift.operators.ordering import with_position
from pagesift.workspace import checkpoint


def find_uncrawled_urls(pages: DataFrame, keyword: str | None) -> DataFrame:
    """Return ``(url, n_pages, n_matching, position)`` for uncrawled URLs, ranked by fetch priority.

    ``n_pages`` counts the pages that reference the URL, and ``n_matching`` those that also contain the keyword.
    Ranking is by ``n_matching DESC, n_pages DESC, url``. Pages whose own link is not an HTTP(S) URL are ignored.

    References are resolved and deduplicated per page before exploding, so only partial counts are shuffled,
    regardless of how many pages reference the same URL.
    """
    http_pages = pages.select(first_line("content").alias("link"), "content").filter(
        is_http_url("link")
    )
    resolved_urls = transform(
        array_distinct(references("content")), lambda ref: resolve_url(ref, col("link"))
    )
    page_urls = http_pages.select(
        has_match("content", keyword).alias("matches"),
        array_distinct(resolved_urls).alias("urls"),
    )
    outlinks = page_urls.select("matches", explode_outer("urls").alias("url")).filter(
        is_http_url("url")
    )
    url_counts = outlinks.groupBy("url").agg(
        count("*").alias("n_pages"), count_if("matches").alias("n_matching")
    )
    crawled_urls = http_pages.select(strip_fragment("link").alias("url")).distinct()
    uncrawled_urls = checkpoint(url_counts.join(crawled_urls, "url", "left_anti"))
    return with_position(uncrawled_urls, [desc("n_matching"), desc("n_pages"), "url"])
