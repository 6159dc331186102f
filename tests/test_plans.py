"""Tests for the physical plan properties that the library relies on to scale."""

import bz2
import gzip
import re
import zlib
from types import SimpleNamespace

import pytest

from pagesift.jobs.search import count_in_files, search_files
from pagesift.jobs.word_count import count_files
from pagesift.operators import running
from pagesift.plans.catalog import QUERIES
from pagesift.sources.text_files import CrawlFiles, read_lines, read_numbered_lines
from pagesift.workspace import checkpoint, new_scratch_folder, get_shared_folder
from tests.comparison import assert_rows

PYTHON_OPERATOR_PATTERN = re.compile("Python|Arrow|Pandas")
PAGE = b"link</p>\ncat\n"
ALL_CODEC_FILES = {
    "a": PAGE,
    "b.gz": gzip.compress(PAGE),
    "c.bz2": bz2.compress(PAGE),
    "d.deflate": zlib.compress(PAGE),
}


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"- (?:\*\(\d+\) )?{operator}", plan))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("keyword_search", 3),
        ("word_count", 1),
        ("hits_by_directory", 1),
        ("whole_word_search", 0),
        ("top_words_by_host", 3),
    ],
)
def test_query_scans_text_once_without_python_operators(
    spark, awkward_dir, capsys, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert count(plan, "FileScan") == 1
    assert count(plan, "Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    plan = get_executed_plan(QUERIES["keyword_hits"](spark, awkward_dir), capsys)
    assert "StringContains(line,the)" in plan
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in plan


@pytest.mark.parametrize(
    "name", ["prefix_completions", "top_words_by_host", "bm25_search"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir, capsys, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES[name](spark, awkward_dir), capsys),
    )


def test_all_keywords_are_matched_in_single_pass(spark, awkward_dir, capsys):
    plan = get_executed_plan(QUERIES["keyword_daily_trend"](spark, awkward_dir), capsys)
    assert count(plan, "ArrowEvalPython") == 1
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "options", [{}, {"delimiter": "</p>"}, {"max_line_bytes": 5}], ids=str
)
def test_file_search_scans_once_without_sorting(spark, make_tree, capsys, options):
    crawl = CrawlFiles(spark, make_tree({"a": b"link\ncat\n", "b": b"link\ndog\n"}))
    plan = get_executed_plan(search_files(crawl, "cat", **options), capsys)
    assert (
        count(plan, "FileScan") == 1
        and "Sort" not in plan
        and not PYTHON_OPERATOR_PATTERN.search(plan)
    )


@pytest.mark.parametrize(
    "options", [{}, {"delimiter": "##"}, {"max_line_bytes": 5}], ids=str
)
def test_small_files_of_any_codec_are_read_without_python_operators(
    spark, make_tree, capsys, options
):
    plan = get_executed_plan(
        read_lines(spark, make_tree(ALL_CODEC_FILES), **options), capsys
    )
    assert count(plan, "Exchange") == 0 and not PYTHON_OPERATOR_PATTERN.search(plan)


def test_word_count_uses_map_side_aggregation(spark, make_tree, capsys, each_plan):
    input_dir = make_tree(ALL_CODEC_FILES)
    plan = get_executed_plan(count_files(CrawlFiles(spark, input_dir)), capsys)
    assert (
        count(plan, "Exchange") == 1
        and "partial_count" in plan
        and not PYTHON_OPERATOR_PATTERN.search(plan)
    )
    assert not PYTHON_OPERATOR_PATTERN.search(
        get_executed_plan(read_numbered_lines(spark, input_dir), capsys)
    )


@pytest.mark.parametrize(
    "options", [{}, {"delimiter": "</p>"}, {"max_line_bytes": 5}], ids=str
)
def test_large_file_is_split_by_text_source_without_sorting(
    spark, make_tree, capsys, large_data_plans, options
):
    crawl = CrawlFiles(spark, make_tree({"a": PAGE}))
    result_df = search_files(crawl, "cat", **options)
    assert_rows(
        result_df.select("link", "hits", "n_skipped"),
        [("link</p>", 1, int("max_line_bytes" in options))],
    )
    plan = get_executed_plan(count_in_files(crawl, "cat", **options), capsys)
    assert (
        count(plan, "FileScan text") == 1
        and "Sort" not in plan
        and not PYTHON_OPERATOR_PATTERN.search(plan)
    )


def test_phrase_search_does_not_shuffle_or_checkpoint_line_text(
    spark, awkward_dir, capsys, monkeypatch
):
    checkpoint_cols = []
    monkeypatch.setattr(
        running, "checkpoint", lambda df: checkpoint_cols.extend(df.columns) or df
    )
    QUERIES["phrase_search"](spark, awkward_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        checkpoint_cols
        and shuffle_inputs
        and "line" not in checkpoint_cols
        and not re.search(r"\bline#", str(shuffle_inputs))
    )


def test_checkpoint_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert checkpoint(session.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))
    assert new_scratch_folder(session, "hits").startswith(f"{tmp_path}/hits-")


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
