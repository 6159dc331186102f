"""Tests for RFC 3986 reference resolution and the crawl frontier (URLs linked to but not yet crawled)."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from pagesift.functions.urls import resolve_url
from pagesift.jobs.recrawl import write_frontier
from pagesift.plans.crawl import crawl_frontier
from tests.brute_force import page_lines, table
from tests.comparison import assert_rows, read_output_lines

HTTP_PREFIXES = ("http://", "https://")
RFC_URI_PATTERN = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?")
# Base URI and examples from RFC 3986 section 5.4, with fragments stripped from the expected results.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    "..": "http://a/b/",
    "../../../../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}


def remove_dot_segments(path: str) -> str:
    output = []
    while path:
        if leading_dots := re.match(r"\.\.?(/|\Z)", path):
            path = path[leading_dots.end() :]
        elif dot_segment := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[dot_segment.end() :]
            output = output[:-1] if dot_segment[1] == ".." else output
        else:
            output.append(re.match("/?[^/]*", path)[0])
            path = path[len(output[-1]) :]
    return "".join(output)


def resolve_uri_reference(reference: str, base: str) -> str:
    (scheme, authority, path, query), base_parts = (
        RFC_URI_PATTERN.match(uri).groups() for uri in (reference, base)
    )
    if scheme is not None or authority is not None:
        path = remove_dot_segments(path)
    elif not path:
        authority, path, query = *base_parts[1:3], (
            base_parts[3] if query is None else query
        )
    else:
        merged_path = (
            path if path[0] == "/" else f"{base_parts[2].rpartition('/')[0]}/{path}"
        )
        authority = base_parts[1]
        path = remove_dot_segments(merged_path)
    parts = (
        scheme or base_parts[0],
        ":",
        "" if authority is None else f"//{authority}",
        path,
    )
    return "".join(parts) + ("" if query is None else f"?{query}")


def reference_frontier(contents: list[str | None]) -> list[tuple]:
    page_counts = Counter()
    match_counts = Counter()
    crawled_urls = set()
    for lines in filter(None, map(page_lines, contents)):
        crawled_urls.add(lines[0].partition("#")[0])
        if lines[0].startswith(HTTP_PREFIXES):
            urls = {
                resolve_uri_reference(href, lines[0])
                for line in lines
                for href in re.findall('href="([^"]*)"', line)
            }
            page_counts.update(urls)
            match_counts.update(urls if any("cat" in line for line in lines) else ())
    ranked = sorted(
        (-match_counts[url], -page_counts[url], url)
        for url in page_counts.keys() - crawled_urls
        if url.startswith(HTTP_PREFIXES)
    )
    return [
        (url, page_counts[url], match_counts[url], position)
        for position, (*_, url) in enumerate(ranked, start=1)
    ]


def test_resolve_url_follows_rfc_3986(spark):
    assert {
        reference: resolve_uri_reference(reference, RFC_BASE)
        for reference in RFC_EXAMPLES
    } == RFC_EXAMPLES
    rng = random.Random(0)
    tokens = [
        *"///..?#: é$\\\x85",
        "..",
        "../",
        "./",
        "a",
        "b",
        "http:",
        "http://",
        "HTTP://",
    ]

    def generate_reference() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 7)))

    pairs = [
        (generate_reference(), rng.choice(HTTP_PREFIXES) + generate_reference())
        for _ in range(20_000)
    ]
    pairs += [(reference, RFC_BASE) for reference in RFC_EXAMPLES]
    result_df = spark.createDataFrame(pairs, "text string, base string").select(
        "*", resolve_url(col("text"), col("base"))
    )
    assert_rows(result_df, [(*pair, resolve_uri_reference(*pair)) for pair in pairs])


def test_crawl_frontier_returns_linked_but_uncrawled_urls(spark, tables_dir):
    contents = [row["content"] for row in table(tables_dir, "crawl_pages")]
    assert_rows(crawl_frontier(spark, tables_dir), reference_frontier(contents))


def test_write_frontier_ranks_seeds_from_matching_pages_first(spark, tmp_path):
    contents = [
        '\ufeffhttp://a/x/#top\r\nhref="" href="y" href="./y#again" href="mailto:z" href="torn\nline"',
        'http://a/x/\rhref="y" href="//b/"',
        'https://b/\ncat href="/z"',
        'no link\nhref="http://c/"',
        None,
    ]
    pages_df = spark.createDataFrame(enumerate(contents), "path string, content string")
    assert_rows(
        write_frontier(pages_df, "cat", str(tmp_path / "seeds")),
        reference_frontier(contents),
    )
    assert read_output_lines(tmp_path / "seeds") == [
        "https://b/z",
        "http://a/x/y",
        "http://b/",
    ]
