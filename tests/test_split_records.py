"""Test splitting file bytes into records against a Python reference. The invalid UTF-8 is synthetic test data."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from pagesift.functions.text import split_records
from tests import brute_force

BOM = b"\xef\xbb\xbf"
VALID_UTF8_FRAGMENTS = [
    b"a",
    b"#",
    b"\n",
    b"\r",
    BOM,
    "é".encode(),
    "😀".encode(),
    "\u2028".encode(),
]
INVALID_UTF8_FRAGMENTS = [b"\xff", b"\xc3", b"\xf0\x9f"]


@pytest.fixture
def no_recoding(monkeypatch):
    """Raise an error if any row takes the slow path of transcoding through another charset."""
    monkeypatch.setattr(
        F, "decode", lambda *_: raise_error("the text was recoded").cast("string")
    )


def assert_splits_like_python(
    spark, fragments: list[bytes], delimiter: str | None, max_bytes: int | None
) -> None:
    files = [
        (b"".join(combination),)
        for size in range(5)
        for combination in product(fragments, repeat=size)
    ]
    result_df = spark.createDataFrame(files, "data binary").select(
        "data", split_records("data", delimiter, max_bytes)
    )
    for data, actual in result_df.collect():
        data = bytes(data).removeprefix(BOM)
        expected = brute_force.parse_records(data, delimiter, max_bytes or float("inf"))
        assert [record for record in actual if record is not None] == expected, data
        assert len(actual) == len(brute_force.parse_records(data, delimiter)), data


def test_line_limit_does_not_transcode_valid_utf8(spark, no_recoding):
    assert_splits_like_python(spark, VALID_UTF8_FRAGMENTS, None, 5)


@pytest.mark.parametrize("max_bytes", [1, 3, 6])
def test_line_limit_counts_raw_bytes(spark, max_bytes):
    assert_splits_like_python(
        spark, VALID_UTF8_FRAGMENTS + INVALID_UTF8_FRAGMENTS, None, max_bytes
    )


@pytest.mark.parametrize("max_bytes", [None, 5])
def test_delimiter_does_not_transcode_valid_utf8(spark, no_recoding, max_bytes):
    assert_splits_like_python(spark, VALID_UTF8_FRAGMENTS, "#", max_bytes)


@pytest.mark.parametrize("max_bytes", [None, 5])
@pytest.mark.parametrize("delimiter", ["##", "\r\n", "é", "😀", "\ufeff"], ids=ascii)
def test_delimiter_splits_raw_bytes(spark, delimiter, max_bytes):
    assert_splits_like_python(
        spark, VALID_UTF8_FRAGMENTS + INVALID_UTF8_FRAGMENTS, delimiter, max_bytes
    )
