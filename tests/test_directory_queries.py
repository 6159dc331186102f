"""Tests that file-based queries match a pure-Python reference run on the same bytes."""

import bz2
import gzip
import random
import zlib

from pagesift.operators.file_health import check_files
from pagesift.plans import directory, scans, streams
from tests import brute_force
from tests.brute_force import parse_records, read_visible_files
from tests.comparison import assert_rows


def infer_codec(path: str) -> str:
    return {"gz": "gzip", "bz2": "bzip2", "deflate": "deflate"}.get(
        path.rpartition(".")[2], "none"
    )


def test_keyword_search_job(spark, tables_dir):
    results = brute_force.search(read_visible_files(tables_dir), "cat")
    expected = [
        (link, score, 1 + sum(other_score > score for *_, other_score in results))
        for link, _, score in results
    ]
    assert_rows(directory.keyword_search_job(spark, tables_dir), expected)


def test_delimited_search_job(spark, tables_dir):
    files = read_visible_files(tables_dir)
    results = brute_force.search(files, "cat", delimiter="</p>")
    expected = [
        (link, path, score, len(parse_records(files[path], "</p>")))
        for link, path, score in results
    ]
    assert_rows(directory.delimited_search_job(spark, tables_dir), expected)


def test_line_limit_search_job(spark, tables_dir):
    files = read_visible_files(tables_dir)
    skipped_counts = {
        path: sum(len(line) >= 100 for line in data.splitlines(keepends=True))
        for path, data in files.items()
    }
    results = brute_force.search(files, "cat", max_line_bytes=100)
    expected = [
        (link, path, score, skipped_counts[path]) for link, path, score in results
    ]
    assert_rows(directory.line_limit_search_job(spark, tables_dir), expected)


def test_word_count_job(spark, tables_dir):
    counts = brute_force.count_words(read_visible_files(tables_dir).values())
    expected = [
        (word, counts[word], position)
        for position, word in enumerate(sorted(counts), start=1)
    ]
    assert_rows(directory.word_count_job(spark, tables_dir), expected)


def test_stream_word_count(spark, tables_dir):
    counts = brute_force.count_words(read_visible_files(tables_dir).values())
    assert_rows(streams.stream_word_count(spark, tables_dir), counts.items())


def test_ingest_crawl_lines(spark, tables_dir):
    files = read_visible_files(tables_dir).items()
    expected = [
        (path, *numbered_line)
        for path, data in files
        for numbered_line in enumerate(parse_records(data), start=1)
    ]
    assert_rows(directory.ingest_crawl_lines(spark, tables_dir), expected)


def test_compact_crawl_files(spark, tables_dir):
    pages = {
        path: parse_records(data)
        for path, data in read_visible_files(tables_dir).items()
        if data
    }
    compacted_df = directory.compact_crawl_files(spark, tables_dir)
    assert_rows(
        compacted_df,
        [
            (path, lines[0], len(lines), "\n".join([*lines, ""]))
            for path, lines in pages.items()
        ],
    )
    assert len(compacted_df.inputFiles()) <= 3


def test_validate_crawl_files(spark, tables_dir):
    def validate_file(path: str, content: bytes) -> tuple:
        try:
            data = brute_force.decompress(path, content)
        except (OSError, EOFError, ValueError, zlib.error):
            return "damaged", None, None
        text = data.removeprefix(brute_force.BOM.encode())
        error_flags = {
            "empty": not text,
            "bad_encoding": text.decode(errors="replace").encode() != text,
            "no_link": not text.startswith((b"http://", b"https://")),
        }
        return (
            next(
                (status for status, has_error in error_flags.items() if has_error), "ok"
            ),
            len(data),
            text != data,
        )

    files = {
        row["path"]: row["content"]
        for row in brute_force.table(tables_dir, "crawl_files")
    }
    expected = [
        (
            path,
            brute_force.is_hidden(path),
            infer_codec(path),
            *validate_file(path, files[path]),
        )
        for path in files
    ]
    assert_rows(directory.validate_crawl_files(spark, tables_dir), expected)


def test_archives_are_checked_across_chunks(spark):
    # Build synthetic two-member archives, each intact and truncated by one byte.
    text = ("http://" + "".join(random.Random(1).choices("aé😀", k=400_000))).encode()
    compressors = {"gz": gzip.compress, "bz2": bz2.compress, "deflate": zlib.compress}
    intact = {
        f"whole.{extension}": compress(text[: 2**17]) + compress(text[2**17 :])
        for extension, compress in compressors.items()
    }
    truncated = {f"cut-{path}": content[:-1] for path, content in intact.items()}
    checked_df = check_files(
        spark.createDataFrame(
            (intact | truncated).items(), "path string, content binary"
        )
    )
    expected = [(path, "ok", len(text)) for path in intact] + [
        (path, "damaged", None) for path in truncated
    ]
    assert_rows(checked_df.select("path", "status", "n_bytes"), expected)


def test_scans(spark, awkward_dir):
    files = read_visible_files(awkward_dir)

    def parse_lines_with_path(**options) -> list[tuple[str, str]]:
        return [
            (path, line)
            for path, data in files.items()
            for line in parse_records(data, **options)
        ]

    pages = {path: parse_records(data) for path, data in files.items() if data}
    expected = {
        scans.scan_lines: [(line,) for _, line in parse_lines_with_path()],
        scans.scan_lines_with_path: parse_lines_with_path(),
        scans.scan_recursive: [
            (path, path.count("/"), len(lines)) for path, lines in pages.items()
        ],
        scans.scan_custom_delimiter: parse_lines_with_path(delimiter="</p>"),
        scans.scan_compressed: [
            (path, infer_codec(path), line) for path, line in parse_lines_with_path()
        ],
        scans.scan_max_line_length: parse_lines_with_path(max_line_bytes=200),
        scans.scan_strip_bom: [
            (path, lines[0], len(lines)) for path, lines in pages.items()
        ],
    }
    for scan, rows in expected.items():
        assert_rows(scan(spark, awkward_dir), rows)
