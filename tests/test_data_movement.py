"""Tests that operators with high fan-out do not shuffle their intermediate rows."""

import random
import uuid
from collections import Counter
from contextlib import contextmanager

import pytest

from pagesift.jobs.index import LineIndex
from pagesift.jobs.recrawl import PageStore, PostingStore
from pagesift.operators.joins import size_in_bytes
from pagesift.operators.words import find_frequent_ngrams
from pagesift.plans.crawl import REFRESH_INVERTED_INDEX_SQL, refresh_inverted_index
from pagesift.sources.tables import SCHEMAS
from tests.comparison import assert_matches_sql, assert_rows

N_PAGES, N_LINES, N_WORDS = 200, 2, 60
N_TOKENS = N_PAGES * N_LINES * N_WORDS


@pytest.fixture(scope="module")
def lines() -> list[tuple[str, int, str]]:
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    line_keys = (
        (f"page-{page}", line_no + 1)
        for page in range(N_PAGES)
        for line_no in range(N_LINES)
    )
    return [(*key, " ".join(rng.choices(vocabulary, k=N_WORDS))) for key in line_keys]


@pytest.fixture(scope="module")
def pages(spark, lines):
    content_by_path = {
        path: "\n".join(line for line_path, _, line in lines if line_path == path)
        for path, _, _ in lines
    }
    return spark.createDataFrame(content_by_path.items(), "path string, content string")


@contextmanager
def shuffled(spark):
    """Yield a counter that is populated on exit with the shuffle write ``rows`` and ``bytes`` of the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            totals.update(
                rows=metrics.shuffleWriteRecords(), bytes=metrics.shuffleWriteBytes()
            )


def test_index_refresh_shuffles_pages_but_not_postings(spark, pages, tmp_path):
    index = PostingStore(spark, str(tmp_path))
    with shuffled(spark) as shuffle_metrics:
        index.load(pages)
        index.refresh(
            1, pages, pages.selectExpr("path", "'cat\\n' || content AS content")
        )
        assert sum(row.n for row in index.postings().collect()) == N_TOKENS + N_PAGES
    assert 0 < shuffle_metrics["rows"] < 10 * N_PAGES


def test_index_refresh_avoids_extra_scan_to_measure_size(
    spark, awkward_dir, monkeypatch
):
    size_calls = []
    monkeypatch.setattr(
        "pagesift.sources.segments.size_in_bytes", lambda df: size_calls.append(df) or 0
    )
    assert_matches_sql(
        refresh_inverted_index(spark, awkward_dir),
        awkward_dir,
        REFRESH_INVERTED_INDEX_SQL,
    )
    assert not size_calls


@pytest.mark.parametrize(
    "texts",
    [[], [("a", None), ("b", ""), ("c", "\xe9 cat"), ("c", "\xe9 cat")]],
    ids=len,
)
def test_size_of_edge_case_pages_is_measured_during_load(spark, tmp_path, texts):
    snapshot_df = spark.createDataFrame(
        [(path, "host", None, text) for path, text in texts], SCHEMAS["crawl_pages"]
    )
    store = PageStore(spark, str(tmp_path / "pages"))
    index = PostingStore(spark, str(tmp_path / "index"))
    n_bytes = store.load(snapshot_df)
    assert n_bytes == size_in_bytes(snapshot_df.select("path", "content"))
    assert store.load(snapshot_df) is None
    index.load(snapshot_df, n_bytes)
    index.refresh(1, snapshot_df, snapshot_df)
    assert_rows(
        index.postings(),
        [(word, path, 1, [1]) for path, text in texts for word in (text or "").split()],
    )


def test_posting_deletes_survive_interrupted_refresh_and_compaction(
    spark, tmp_path, each_plan
):
    def make_pages_df(**content_by_path):
        return spark.createDataFrame(
            content_by_path.items(), "path string, content string"
        )

    index = PostingStore(spark, str(tmp_path))
    expected = [("cat", "a", 1, [2]), ("cat", "c", 1, [1])]
    index.load(make_pages_df(a="cat dog", b="cat", c="cat"))
    index._table.commit(1, index._postings_of(make_pages_df(a="\ncat")))
    assert_rows(index.look_up("cat"), [("cat", path, 1, [1]) for path in "abc"])
    index.refresh(1, make_pages_df(a="cat dog", b="cat"), make_pages_df(a="\ncat"))
    assert_rows(index.postings(), expected)
    index._table.compact()
    assert_rows(index._table.read().drop("batch_id"), expected)
    assert_rows(index.look_up("cat"), expected)


def test_feed_indexing_shuffles_lines_but_not_postings(spark, lines, tmp_path):
    sparse_lines = [
        ("long", line_no, "cat cats") for line_no in (1, 63, 64, 64, 65, 127, 2**40)
    ]
    feed_df = spark.createDataFrame(
        lines + sparse_lines, "path string, line_no bigint, line string"
    )
    with shuffled(spark) as shuffle_metrics:
        index = LineIndex(spark, str(tmp_path / "index")).build(feed_df)
    assert 0 < shuffle_metrics["rows"] < N_TOKENS / 4
    keywords_df = spark.createDataFrame(
        [(1, "cat")], "keyword_id bigint, keyword string"
    )
    assert_rows(index.search(keywords_df), [(1, "long", 6)])


def test_ngram_page_counts_are_aggregated_before_shuffle(spark):
    n_pages = 1000 * spark.sparkContext.defaultParallelism
    line = " ".join("abcdefghijk")
    lines_df = spark.range(n_pages).selectExpr(
        "string(id) AS path", f"'{line}' AS line"
    )
    with shuffled(spark) as shuffle_metrics:
        ngrams = find_frequent_ngrams(lines_df, max_words=3).collect()
    assert [(row.n, row.n_pages) for row in ngrams] == [(n_pages, n_pages)] * 19
    assert 0 < shuffle_metrics["rows"] < 3 * n_pages
