"""Tests for unpacking a packed crawl into individual files."""

from pathlib import Path

import pytest

from pagesift.sources.packed_files import unpack_files


def unpack(spark, rows: list[tuple[str, bytes]], output_dir: Path) -> dict[str, bytes]:
    unpack_files(
        spark.createDataFrame(rows, "path string, content binary").coalesce(1),
        str(output_dir),
    )
    return {
        str(path.relative_to(output_dir)): path.read_bytes()
        for path in output_dir.rglob("*")
        if path.is_file()
    }


def test_unpack_to_new_directory_is_atomic(spark, tmp_path):
    with pytest.raises(Exception, match="not a relative path"):
        unpack(spark, [("a/b", b"cat"), ("../c", b"dog")], tmp_path / "crawl")
    assert not (tmp_path / "crawl").exists()


def test_duplicate_path_overwrites_entire_file(spark, tmp_path):
    rows = [("a/b", b"a longer text"), ("c", b""), ("a/d", b"dog"), ("a/b", b"cat")]
    assert unpack(spark, rows, tmp_path / "new" / "crawl") == dict(rows)
    assert [path.name for path in (tmp_path / "new").iterdir()] == ["crawl"]


def test_unpack_merges_into_existing_directory(spark, make_tree):
    output_dir = Path(make_tree({"a/kept": b"cat", "a/changed": b"a longer text"}))
    rows = [("a/changed", b"dog"), ("b/new", b"bird")]
    assert unpack(spark, rows, output_dir) == {"a/kept": b"cat", **dict(rows)}
