"""Tests for directory trees with too many files for the driver's file index. All corrupt archives are synthetic."""

import bz2
import gzip
import zlib

import pytest

from pagesift.jobs.ingest import ingest_lines
from pagesift.jobs.search import resolve_hit_links, rank_hits, search_directory
from pagesift.session import INDEXED_FILES, SMALL_FILE_BYTES, overridden
from pagesift.sources.file_scans import FileScans
from pagesift.sources.text_files import TextFiles, read_lines, read_pages
from pagesift.streaming.files import LiveWordCount
from tests.brute_force import parse_records
from tests.comparison import assert_rows

BOM = b"\xef\xbb\xbf"
SHORT = b"short\r\ncat</p>\xff\rcat dog</p>\n\nend"
LONG = b"long\n" + b"a cat</p>\n" * 200
COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".deflate": zlib.compress,
    "._COPYING_": bytes,
}
TEXT_BY_STEM = {"a b/%20+é😀/host:80/[s]": SHORT, "k=1/é %20/long": LONG}
TEXT_BY_PATH = {
    stem + extension: text
    for stem, text in TEXT_BY_STEM.items()
    for extension in COMPRESSORS
}


@pytest.fixture
def crawl(spark, make_tree, monkeypatch):
    """Yield a directory tree that exceeds the file index limit, then assert that only large files were indexed."""
    files = {
        stem + extension: compress(BOM + text)
        for stem, text in TEXT_BY_STEM.items()
        for extension, compress in COMPRESSORS.items()
    }
    indexed_paths = set()
    original_scan = FileScans._scan

    def spy_scan(scans, *args, **kwargs):
        indexed_paths.update(scans.roots)
        return original_scan(scans, *args, **kwargs)

    monkeypatch.setattr(FileScans, "_scan", spy_scan)
    with overridden(spark, {INDEXED_FILES.name: 3, SMALL_FILE_BYTES.name: 1000}):
        yield make_tree(
            {**files, "empty": b"", "_work/cut.gz": b"\x1f", "a b/.hidden": b"cat"}
        )
    assert all("/long" in path for path in indexed_paths)


def test_only_large_files_are_indexed_by_the_driver(spark, crawl):
    expected = [
        (path, (BOM + text).decode(errors="replace"))
        for path, text in TEXT_BY_PATH.items()
    ]
    assert_rows(read_pages(spark, crawl), expected)


@pytest.mark.parametrize(
    ("ending", "kept"), [(".gz", -5), (".bz2", -2), (".deflate", 0)]
)
def test_truncated_file_fails_read_above_file_index_limit(
    spark, crawl, make_tree, ending, kept
):
    make_tree({f"cut{ending}": COMPRESSORS[ending](SHORT)[:kept]})
    with pytest.raises(Exception, match=f"cut{ending}"):
        read_lines(spark, crawl).count()


def test_resolves_links_for_many_full_paths_without_file_index(spark, crawl, tmp_path):
    search_directory(spark, crawl, str(tmp_path / "hits"), "cat", full_paths=True)
    expected = [
        (f"file:{crawl}/{path}", text.count(b"cat"), parse_records(text)[0])
        for path, text in TEXT_BY_PATH.items()
    ]
    assert_rows(
        resolve_hit_links(spark, str(tmp_path / "hits")).drop("position"), expected
    )


def test_watches_directory_with_many_files_without_file_index(
    spark, crawl, make_tree, tmp_path
):
    for n_files in (5, 10):
        landing_dir = make_tree(
            {f"{i}.gz": gzip.compress(b"cat dog cat") for i in range(n_files)},
            "landing",
        )
        job = LiveWordCount(spark, str(tmp_path / "job"))
        job.watch(landing_dir)
        assert_rows(job.results(), [("cat", 2 * n_files), ("dog", n_files)])


def test_ingest_assigns_line_numbers_above_file_index_limit(spark, crawl, tmp_path):
    expected = [
        (path, *line)
        for path, text in TEXT_BY_PATH.items()
        for line in enumerate(parse_records(text), start=1)
    ]
    assert_rows(ingest_lines(spark, crawl, str(tmp_path / "lines")), expected)


def test_ranking_many_saved_hits_opens_only_referenced_files(spark, crawl, make_tree):
    saved_hits = "".join(
        f"{path}:::///2\n"
        for path in sorted(TEXT_BY_PATH)
        if TEXT_BY_PATH[path] == SHORT
    ).encode()
    hits_dir = make_tree(
        {"sound": saved_hits, "stale": saved_hits + b"gone:::///1\n"}, "hits"
    )
    make_tree({"unnamed.gz": b"\x1f"})
    assert_rows(
        rank_hits(spark, crawl, f"{hits_dir}/sound", "cat").select("link", "score"),
        [("short", 2)],
    )
    with pytest.raises(Exception, match="gone"):
        rank_hits(spark, crawl, f"{hits_dir}/stale", "cat")


def test_resolves_links_for_many_files_without_loading_full_text(
    spark, crawl, make_tree, monkeypatch
):
    monkeypatch.setattr(
        TextFiles, "load", lambda *_: pytest.fail("whole files were loaded")
    )
    edge_cases = {
        "blank": b"\ncat",
        "one line": b"cat \xff",
        "wide": "é".encode() * 50_000 + b"\rcat",
    }
    make_tree({path: BOM + text for path, text in edge_cases.items()})
    hits_dir = make_tree(
        {
            "saved": "".join(
                f"{path}:::///1\n" for path in TEXT_BY_PATH | edge_cases
            ).encode()
        },
        "hits",
    )
    expected = [
        (path, parse_records(text)[0])
        for path, text in (TEXT_BY_PATH | edge_cases).items()
    ]
    assert_rows(
        resolve_hit_links(spark, f"{hits_dir}/saved", crawl).select("path", "link"),
        expected,
    )


def test_resolves_links_for_large_archives_above_file_index_limit(
    spark, crawl, make_tree
):
    paths = [path for path in TEXT_BY_PATH if TEXT_BY_PATH[path] == LONG]
    hits_dir = make_tree(
        {"saved": "".join(f"{path}:::///1\n" for path in paths).encode()}, "hits"
    )
    with overridden(spark, {SMALL_FILE_BYTES.name: 10}):
        links_df = resolve_hit_links(spark, f"{hits_dir}/saved", crawl)
    assert_rows(links_df.select("path", "link"), [(path, "long") for path in paths])


@pytest.mark.parametrize("unusable", ["cut.gz", "empty"])
def test_ranking_fails_if_file_is_empty_or_truncated_after_link(
    spark, crawl, make_tree, unusable
):
    make_tree({"cut.gz": gzip.compress(LONG * 100)[:-5]})
    hits_dir = make_tree(
        {
            "saved": "".join(
                f"{path}:::///1\n" for path in [*TEXT_BY_PATH, unusable]
            ).encode()
        },
        "hits",
    )
    with pytest.raises(Exception, match=f"crawl/{unusable}"):
        rank_hits(spark, crawl, f"{hits_dir}/saved", "cat")


def test_max_line_bytes_applies_above_file_index_limit(spark, crawl):
    expected = [
        (path, line)
        for path, text in TEXT_BY_PATH.items()
        for line in parse_records(text, max_line_bytes=10)
    ]
    assert_rows(read_lines(spark, crawl, max_line_bytes=10).drop("pos"), expected)


def test_search_supports_custom_delimiter_above_file_index_limit(
    spark, crawl, tmp_path
):
    results_df = search_directory(
        spark, crawl, str(tmp_path / "hits"), "cat", delimiter="</p>"
    )
    assert_rows(
        results_df.select("link", "score", "n_records"),
        [("short", 2, 3), ("long", 200, 201)],
    )
