"""Tests for batch job results, validation and CLI output. The corrupt files and truncated lines are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pagesift.cli import main
from pagesift.jobs.index import LineIndex, PageIndex
from pagesift.jobs.ingest import compact_pages, ingest_lines
from pagesift.jobs.search import (
    load_hits,
    rank_saved_hits,
    search_directory,
    write_saved_search_results,
)
from pagesift.jobs.word_count import count_directory, merge_counts
from pagesift.operators.search import search_feed, search_pages
from pagesift.session import overridden
from pagesift.sources.filesystem import Location
from pagesift.sources.tables import SCHEMAS
from tests.comparison import assert_rows, collect_rows, read_output_lines

A = "http://a.example/"
B = "http://b.example/cat"
C = "http://c.example/"
DUP = "http://dup.example/"
CRAWL = {
    "a.txt": b"http://a.example/\ncat cat cat\nconcatenate\nCat\n",
    "b.txt": b"http://b.example/cat\ndog\n",
    "sub/c.txt": b"http://c.example/\r\ncat\r\ncat\rcat",
    "d1.txt": b"http://dup.example/\ncat\ncat\ncat\ncat\n",
    "d2.txt": b"http://dup.example/\ncat\n",
    "d3.txt": b"http://dup.example/\ndog\n",
    "e.txt": b"\ncat\n",
    "empty.txt": b"",
    "_skip.txt": b"http://hidden.example/\ncat\n",
}


@pytest.fixture
def crawl(make_tree) -> str:
    return make_tree(CRAWL)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "crawl-output")


@pytest.fixture
def side_output(tmp_path) -> str:
    return str(tmp_path / "side-output")


@pytest.mark.parametrize(
    ("keyword", "expected"),
    [
        ("cat", [(C, 3), (A, 2), ("", 1), (B, 1), (DUP, 1)]),
        ("Cat", [(A, 1)]),
        ("cat cat", [(A, 1)]),
        ("c.t", []),
        ("", [(A, 4), (C, 4), ("", 2), (B, 2), (DUP, 2)]),
        (None, []),
    ],
)
def test_search_reports_links_by_descending_score(
    spark, crawl, output, side_output, keyword, expected
):
    search_directory(spark, crawl, output, keyword, report_folder=side_output)
    expected_lines = [f"{link} / {score}" for link, score in expected]
    assert read_output_lines(side_output) == [
        *expected_lines,
        f"Match link count: {len(expected)}",
    ]


def test_search_saves_raw_hit_counts_for_every_matching_file(spark, make_tree, output):
    crawl = make_tree(
        {"a": b"link\ncat\n", "at": b"link\ncat\ncat\n", "z": b"link\ndog\n"}
    )
    assert_rows(
        search_directory(spark, crawl, output, "cat").select("link", "path", "score"),
        [("link", "at", 7)],
    )
    assert read_output_lines(output) == ["a:::///1", "at:::///2"]


def test_file_and_table_searches_return_same_results(spark, crawl, output, side_output):
    expected = collect_rows(
        search_directory(spark, crawl, output, "cat").select("link", "path", "score")
    )
    assert_rows(search_feed(ingest_lines(spark, crawl, side_output), "cat"), expected)
    assert_rows(search_pages(compact_pages(spark, crawl, side_output), "cat"), expected)


def test_word_count_splits_on_five_whitespace_characters_only(spark, make_tree, output):
    texts = [" a\tb  a\fA a,\n\n", "b\x0bc d\xa0e", "😀 ～ é\ra Z", " \t "]
    count_directory(
        spark,
        make_tree({str(i): text.encode() for i, text in enumerate(texts)}),
        output,
    )
    words = ["A", "Z", "a", "a,", "b", "b\x0bc", "d\xa0e", "é", "～", "😀"]
    assert read_output_lines(output) == [
        f"{word}\t{3 if word == 'a' else 1}" for word in words
    ]


@pytest.mark.parametrize(
    "target",
    [
        "crawl",
        "crawl/",
        "crawl/sub",
        "crawl/new/out",
        ".",
        "x/../crawl",
        "shortcut/sub",
    ],
)
def test_rejects_output_path_overlapping_input(spark, crawl, tmp_path, target):
    (tmp_path / "shortcut").symlink_to(crawl)
    for job in (
        count_directory,
        ingest_lines,
        compact_pages,
        lambda *args: search_directory(*args, "cat"),
    ):
        with pytest.raises(ValueError, match="overlaps"):
            job(spark, crawl, f"file://{tmp_path}/{target}")
    assert {path: Path(crawl, path).read_bytes() for path in CRAWL} == CRAWL


def test_cli_prints_search_report(spark, crawl, output, capsys):
    assert main(["search", crawl, output, "cat", "--max-line-bytes", "12"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        f"{C} / 3",
        " / 1",
        f"{DUP} / 1",
        "Match link count: 3",
    ]


def test_cli_failure_preserves_previous_output(spark, crawl, output, make_tree, capsys):
    assert main(["count", crawl, output]) == 0
    original_lines = read_output_lines(output)
    assert main(["count", f"{crawl}-missing", output]) == 1
    assert main(["search", make_tree({"cut.gz": b"\x1f\x8b\x08"}), output, "cat"]) == 1
    assert read_output_lines(output) == original_lines
    assert "cut.gz" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "size"),
    [("a.gz", 0), ("a.deflate", 0), ("a.bz2", 0), ("a.bz2", 129 * 2**20)],
)
def test_commands_fail_on_invalid_archive_of_any_size(
    spark, make_tree, tmp_path, capsys, name, size
):
    crawl = make_tree({name: b"", "b": b"link\ncat\n"})
    os.truncate(f"{crawl}/{name}", size)
    for command, *args in (
        ["search", "cat"],
        ["count"],
        ["ingest"],
        ["compact"],
        ["watch"],
    ):
        assert main([command, crawl, str(tmp_path / command), *args]) == 1
        assert name in capsys.readouterr().err


@pytest.mark.parametrize("options", [[], ["--full-paths"]], ids=str)
def test_rank_reads_only_files_listed_in_saved_hits(
    spark, crawl, output, make_tree, capsys, options
):
    assert main(["search", crawl, output, "cat", *options]) == 0
    expected_report = capsys.readouterr().out
    assert (
        read_output_lines(output)[0]
        == (f"file:{crawl}/" if options else "") + "a.txt:::///2"
    )
    make_tree({"cut.gz": b"\x1f\x8b\x08"})
    merged_file = (
        make_tree(
            {
                "all": "".join(
                    f"{line}\n" for line in read_output_lines(output)
                ).encode()
            },
            "joined",
        )
        + "/all"
    )
    for hits_path in (output, merged_file):
        assert main(["rank", crawl, hits_path, "cat"]) == 0
        assert capsys.readouterr().out == expected_report
    assert (
        main(
            [
                "rank",
                crawl,
                make_tree({"all": b"gone:::///1\n"}, "stale") + "/all",
                "cat",
            ]
        )
        == 1
    )


def test_restores_previous_output_when_commit_rename_fails(
    spark, crawl, output, monkeypatch, caplog
):
    search_directory(spark, crawl, output, "cat")
    original_lines = read_output_lines(output)
    original_rename = Location.rename

    def fail_staging_rename(location: Location, name: str) -> None:
        if ".unfinished-" in location.name:
            raise OSError("planned failure")
        original_rename(location, name)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(Location, "rename", fail_staging_rename)
        search_directory(spark, crawl, output, "dog")
    assert read_output_lines(output) == original_lines
    search_directory(spark, crawl, output, "dog")
    orphaned_dirs = list(Path(output).parent.glob(".crawl-output.*"))
    assert len(orphaned_dirs) == 2 and all(
        f"{path} is no longer used" in caplog.text for path in orphaned_dirs
    )


def test_cli_check_reports_hidden_and_corrupt_files(spark, make_tree, output):
    crawl = make_tree({"a": b"http://a.example/", "_work/cut.gz": b"\x1f\x8b\x08"})
    assert main(["check", crawl, output]) == 0
    expected = [
        ("a", False, "none", "ok", 17, False),
        ("_work/cut.gz", True, "gzip", "damaged", None, None),
    ]
    assert_rows(spark.read.parquet(output), expected)


def test_cli_passes_options_to_named_query(spark, awkward_dir, output):
    assert (
        main(
            [
                "query",
                "filter_contains",
                awkward_dir,
                "--keyword",
                "fish",
                "--output",
                output,
            ]
        )
        == 0
    )
    lines = [row.line for row in spark.read.parquet(output).collect()]
    assert lines and all("fish" in line for line in lines)


def test_malformed_hits_are_quarantined_or_raise_in_strict_mode(
    spark, output, side_output
):
    saved_hits_df = spark.createDataFrame(
        [(1, 1, "a:::///2"), (1, 2, "a:::///x"), (2, 1, None)], SCHEMAS["saved_hits"]
    )
    with pytest.raises(Exception, match="malformed saved line"):
        load_hits(saved_hits_df, output, side_output, strict=True)
    assert not Path(output).exists()
    assert_rows(
        load_hits(saved_hits_df.limit(1), output, side_output, strict=True),
        [(1, 1, "a", 2, None)],
    )
    load_hits(saved_hits_df, output, side_output)
    assert_rows(spark.read.parquet(output), [(1, 1, "a", 2)])
    assert_rows(
        spark.read.parquet(side_output),
        [(1, 2, "a:::///x", "bad_count"), (2, 1, None, "no_separator")],
    )


def test_reports_failed_runs_and_ranks_valid_runs(spark, output):
    lines = [
        (1, 1, "b:::///9"),
        (1, 2, "a:::///1"),
        (2, 1, "a:::///1"),
        (2, 2, "to"),
        (3, 1, "gone:::///1"),
    ]
    saved_hits_df = spark.createDataFrame(lines, SCHEMAS["saved_hits"])
    requests_df = spark.createDataFrame(
        [(1, "cat"), (1, "cat")], "request_id bigint, keyword string"
    )
    pages_df = spark.createDataFrame(
        [("a", "link\n"), ("b", "link\r")], "path string, content string"
    )
    assert_rows(
        rank_saved_hits(saved_hits_df, requests_df, pages_df, output),
        [(1, "link", 6, 1)],
    )
    assert_rows(
        spark.read.parquet(output),
        [(2, 2, "no_separator", "to"), (3, 1, "missing_page", "gone:::///1")],
    )


def test_merge_counts_writes_totals_and_quarantines_malformed_lines(
    spark, output, side_output
):
    lines = [
        ("x", 1, "b\t3000000000"),
        ("x", 2, "a\t-1"),
        ("y", 1, "b\t3000000000"),
        ("y", 2, "a\t1"),
    ]
    merge_counts(
        spark.createDataFrame(lines * 2, SCHEMAS["saved_counts"]), output, side_output
    )
    assert read_output_lines(output) == ["a\t1", "b\t6000000000"]
    assert_rows(spark.read.parquet(side_output), [("x", 2, "a\t-1")])


def test_saved_search_overwrite_drops_stale_keyword_partitions(spark, output):
    pages_df = spark.createDataFrame(
        [("p", "link\ncat dog")], "path string, content string"
    )
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for keyword_row in [(1, "cat"), (2, "dog")]:
            result_df = write_saved_search_results(
                pages_df,
                spark.createDataFrame([keyword_row], SCHEMAS["watch_keywords"]),
                output,
            )
    assert_rows(result_df, [(2, "link", "p", 1, 1)])
    assert [path.name for path in Path(output).glob("keyword_id=*")] == ["keyword_id=2"]


def test_page_index_lookup_reads_only_matching_bucket(spark, output):
    pages = [
        ("p", "cat cat\n\ncat " + " ".join("abcdefghijkl")),
        ("q", "\ufeffcat"),
        ("r", None),
    ]
    PageIndex(spark, output).build(
        spark.createDataFrame(pages, "path string, content string")
    )
    (bucket,) = {
        row.bucket
        for row in spark.read.parquet(output).filter(col("word") == "cat").collect()
    }
    other_bucket_files = [
        path
        for path in Path(output).rglob("*.parquet")
        if path.parent.name != f"bucket={bucket}"
    ]
    for path in other_bucket_files:
        path.write_bytes(b"unreadable")
    with overridden(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_rows(
            PageIndex(spark, output).look_up("cat"),
            [("cat", "p", 3, [1, 3]), ("cat", "q", 1, [1])],
        )
    assert other_bucket_files


def test_line_index_supports_ad_hoc_keywords(spark, output, each_plan):
    feed = [
        ("p", 1, "concatenate cats"),
        ("p", 1, "concatenate cats"),
        ("p", 2, "cat"),
        ("q", 1, None),
    ]
    LineIndex(spark, output).build(
        spark.createDataFrame(feed, "path string, line_no bigint, line string")
    )
    keywords_df = spark.createDataFrame(
        [(1, "cat"), (2, "e cats"), (3, "nat"), (4, "")], SCHEMAS["watch_keywords"]
    )
    assert_rows(
        LineIndex(spark, output).search(keywords_df), [(1, "p", 2), (3, "p", 1)]
    )
