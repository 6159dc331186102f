"""Tests that shards are balanced, have contiguous slot numbers and co-locate duplicate texts."""

import zlib

import numpy as np
import pandas as pd
import pytest

from pagesift.llm.queries import sharding
from pagesift.llm.sharding import find_splitters, shard_documents, write_shards
from tests.brute_force import table
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_finds_exact_splitters_for_clustered_keys(spark):
    keys_df = spark.range(1000).selectExpr("123456789 + id AS key", "10L AS size")
    assert find_splitters(keys_df, [2500, 5004, 7506], slack=0) == [
        123456789 + offset for offset in (250, 500, 751)
    ]


def test_query_balances_shards_by_bytes(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(sample_dir, "documents")
    }
    actual = sharding(spark, sample_dir).toArrow()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(actual.drop_columns(["shard", "slot"]), expected)
    sharded_pdf = actual.to_pandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(24))
        and (sizes - sizes.mean()).abs().max() <= sharded_pdf["size"].max()
    )
    assert sharded_pdf.groupby("text_crc32").shard.nunique().max() == 1
    assert_contiguous_slots(sharded_pdf)


@pytest.fixture
def skewed(spark):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 20 = 1 THEN 'warm' ELSE string(id) END AS text"
    return spark.range(30_000).selectExpr("id AS doc_id", text_expr)


def test_isolates_hot_key_and_balances_remaining_shards(skewed, each_plan):
    sharded_pdf = shard_documents(skewed, 8, tolerance=0.001).toPandas()
    *other_sizes, largest_size = sorted(sharded_pdf.groupby("shard")["size"].sum())
    assert largest_size == sharded_pdf["size"][sharded_pdf.text == "hot"].sum()
    assert other_sizes == pytest.approx(
        [np.mean(other_sizes)] * 7, abs=0.001 * sharded_pdf["size"].sum() / 8
    )
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(sharded_pdf)


def test_splits_only_oversized_groups_when_enabled(skewed):
    sharded_pdf = shard_documents(
        skewed, 8, tolerance=0.001, split_oversized=True
    ).toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert list(sizes) == pytest.approx([sizes.mean()] * 8, rel=0.001)
    assert list(shards_per_text.index[shards_per_text > 1]) == ["hot"]
    assert_contiguous_slots(sharded_pdf)


def test_large_groups_are_not_split_when_they_outnumber_shards(spark):
    sharded_pdf = shard_documents(
        spark.range(30_000).selectExpr("id AS doc_id", "string(id % 30) AS text"), 24
    ).toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    groups = sharded_pdf.groupby("text")
    assert (
        len(sizes) == 24
        and (sizes - sizes.mean()).abs().max() <= groups["size"].sum().max()
    )
    assert groups.shard.nunique().max() == 1
    assert_contiguous_slots(sharded_pdf)


def test_histogram_sort_matches_sort_based_range_partitioning(spark):
    text_expr = "concat(repeat('x', int(id % 97)), id) AS text"
    corpus_df = spark.range(1500).selectExpr(
        "id AS doc_id", text_expr, "shiftrightunsigned(xxhash64(text), 2) AS key"
    )
    sharded_pdf = (
        shard_documents(corpus_df, 7, tolerance=1e-9).toPandas().sort_values("key")
    )
    midpoints = sharded_pdf["size"].cumsum() - sharded_pdf["size"] / 2
    assert list(sharded_pdf.shard) == list(midpoints // (sharded_pdf["size"].sum() / 7))
    assert list(sharded_pdf.slot) == list(sharded_pdf.groupby("shard").cumcount())


@pytest.mark.parametrize("shards", [1, 50])
def test_writes_all_edge_case_rows(spark, tmp_path, shards):
    corpus_df = make_documents_df(spark, make_edge_case_rows())
    written_df = write_shards(corpus_df, str(tmp_path / "shards"), shards)
    assert sorted(written_df.columns) == sorted(corpus_df.columns)
    expected = [
        (doc_id, text, len((text or "").encode()) + 8)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows(written_df.select("doc_id", "text", "size"), expected)
    sharded_pdf = written_df.select("shard", "slot", "_KEY").toPandas()
    assert sharded_pdf.shard.between(0, shards - 1).all() and set(
        sharded_pdf["_KEY"]
    ) == {"_KEY"}
    assert_contiguous_slots(sharded_pdf)


def test_handles_empty_input(spark):
    assert shard_documents(make_documents_df(spark, []), 4).isEmpty()
