"""Tests for jobs on a mounted file system resolvable only through the session config. The corrupt file is synthetic."""

import bz2
import gzip
import zlib

import pytest

from pagesift.cli import main
from pagesift.jobs.search import resolve_hit_links, search_directory
from pagesift.session import INDEXED_FILES, overridden
from pagesift.sources.file_scans import FileScans
from pagesift.sources.text_files import read_lines
from pagesift.streaming.files import LiveWordCount
from tests.comparison import assert_rows, read_output_lines

CRAWL = {
    "a b+%20.txt": b"one\ncat\n",
    "deep/b.gz": gzip.compress(b"two\r\ncat\r\ncat"),
    "deep/c.bz2": bz2.compress(b"three\ndog\n"),
    "d.deflate": zlib.compress(b"one\rcat dog\rcat\rcat"),
    "_work/cut.gz": b"\x1f\x8b",
}
EXPECTED_WORD_COUNTS = [("cat", 6), ("dog", 2), ("one", 2), ("three", 1), ("two", 1)]


@pytest.fixture
def crawl(make_tree, mounted) -> str:
    return mounted(make_tree(CRAWL))


def test_search_rank_and_count(spark, crawl, mounted, tmp_path, capsys, each_plan):
    output = mounted(tmp_path / "output")
    for command in ("search", "rank"):
        assert main([command, crawl, output, "cat"]) == 0
        assert capsys.readouterr().out.splitlines() == [
            "one / 3",
            "two / 2",
            "Match link count: 2",
        ]
    assert read_output_lines(tmp_path / "output") == [
        "a b+%20.txt:::///1",
        "d.deflate:::///3",
        "deep/b.gz:::///2",
    ]
    assert main(["count", crawl, output]) == 0
    assert read_output_lines(tmp_path / "output") == [
        f"{word}\t{n}" for word, n in EXPECTED_WORD_COUNTS
    ]


def test_full_paths_preserve_mount_uri(spark, crawl, mounted, tmp_path):
    search_directory(
        spark, f"{crawl}/deep", mounted(tmp_path / "hits"), "dog", full_paths=True
    )
    assert_rows(
        resolve_hit_links(spark, mounted(tmp_path / "hits")),
        [(f"{crawl}/deep/c.bz2", 1, 1, "three")],
    )


def test_watch_and_check(spark, crawl, mounted, tmp_path):
    job = LiveWordCount(spark, str(tmp_path / "job"))
    job.watch(crawl)
    assert_rows(job.results(), EXPECTED_WORD_COUNTS)
    assert main(["check", crawl, mounted(tmp_path / "report")]) == 0
    assert_rows(
        spark.read.parquet(mounted(tmp_path / "report")).select("path"),
        [(path,) for path in CRAWL],
    )


def test_detects_input_output_overlap_across_mount(spark, crawl, tmp_path, capsys):
    local_path = str(tmp_path / "crawl")
    for source, output in [
        (crawl, f"{crawl}/new/out"),
        (crawl, f"{local_path}/out"),
        (local_path, f"{crawl}/new/out"),
    ]:
        assert main(["count", source, output]) == 1
        assert "overlaps" in capsys.readouterr().err
    assert main(["count", f"{crawl}-missing", str(tmp_path / "out")]) == 1


def test_mounted_disk_listing_ignores_data_locality(spark, crawl, monkeypatch):
    sessions = []
    monkeypatch.setattr(
        FileScans, "_scan", lambda self, session, source: sessions.append(session)
    )
    FileScans(spark, [crawl]).whole_files()
    assert [
        session.conf.get("spark.sql.sources.ignoreDataLocality") for session in sessions
    ] == ["true"]


def test_scans_of_same_input_reuse_file_listing(spark, crawl, make_tree):
    scans = FileScans(spark, [crawl], f"{crawl}/")
    scans.whole_files()
    make_tree({"later.gz": gzip.compress(b"cat")})
    assert_rows(
        scans.whole_archives().filter("ending = 'gz'").select("path"), [("deep/b.gz",)]
    )


def test_in_progress_copies_preserve_mount_uri_above_file_index_limit(
    spark, crawl, make_tree
):
    make_tree({"deep/e._COPYING_": b"four"})
    with overridden(spark, {INDEXED_FILES.name: 2}):
        lines_df = read_lines(spark, crawl, full_paths=True)
    assert_rows(
        lines_df.filter("line = 'four'").select("path"),
        [(f"{crawl}/deep/e._COPYING_",)],
    )
