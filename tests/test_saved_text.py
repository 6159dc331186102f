"""Tests for writing results as text and reading them back."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.functions.pairs import HITS_SEPARATOR
from pagesift.session import overridden
from pagesift.sources.saved_text import read_pairs, read_saved_lines, write_pairs
from tests.comparison import assert_rows, read_output_lines


def save(spark, pairs: dict[str, int], output_dir: Path | str) -> None:
    write_pairs(
        spark.createDataFrame(list(pairs.items()), "key string, count bigint"),
        str(output_dir),
        HITS_SEPARATOR,
    )


def test_lines_are_unquoted_and_in_byte_order_across_files(
    spark, tmp_path, large_data_plans
):
    keys = ["", " a", "Z", 'a"b', "a,b", "a\\b", "é", "～", "😀"]
    save(spark, dict.fromkeys(reversed(keys), 1), tmp_path)
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_output_lines(tmp_path) == [f"{key}:::///1" for key in keys]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text(["a", "\ufeff", "\r", "\t", ":", "/", '"', "😀"]),
        st.integers(-(10**17), 10**17),
    )
)
def test_pairs_round_trip(spark, tmp_path_factory, pairs):
    output_dir = tmp_path_factory.mktemp("pairs")
    save(spark, pairs, output_dir)
    expected = [
        (key, pairs[key], position)
        for position, key in enumerate(sorted(pairs), start=1)
    ]
    assert_rows(read_pairs(spark, str(output_dir), HITS_SEPARATOR), expected)


def test_preserves_leading_bom_in_split_file(spark, tmp_path, large_data_plans):
    keys = [f"\ufeff{i:03d}:::///x" for i in range(30)]
    save(spark, dict.fromkeys(keys, 2), tmp_path)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        result_df = read_pairs(spark, str(tmp_path), HITS_SEPARATOR)
    assert_rows(
        result_df, [(key, 2, position) for position, key in enumerate(keys, start=1)]
    )


def test_write_replaces_existing_files_and_subdirectories(spark, make_tree):
    output_dir = Path(
        make_tree(
            {
                "part-99999": b"old:::///1\n",
                "stale/part-0": b"old",
                "_temporary/0/part-1": b"old",
            }
        )
    )
    save(spark, {"new": 1}, output_dir)
    assert read_output_lines(output_dir) == ["new:::///1"]
    assert not any(path.is_dir() for path in output_dir.iterdir())
    (backup_dir,) = output_dir.parent.glob(f".{output_dir.name}.*")
    assert (backup_dir / "stale/part-0").read_bytes() == b"old"


@pytest.mark.parametrize("line", [b"no separator", b"a:::///1.5"])
def test_read_fails_on_malformed_line(spark, make_tree, line):
    input_dir = make_tree({"part-0": b"a:::///1\n" + line + b"\n", "_SUCCESS": b""})
    with pytest.raises(Exception, match="malformed saved line"):
        read_pairs(spark, input_dir, HITS_SEPARATOR).count()


def test_read_fails_without_success_marker(spark, make_tree):
    with pytest.raises(FileNotFoundError):
        read_saved_lines(spark, make_tree({"part-0": b"a:::///1\n"}))
