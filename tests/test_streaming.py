"""Test that streaming jobs keep their results up to date and resume after a failure."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from pagesift.plans.catalog import QUERIES, get_equivalent_sql
from pagesift.sources.batch_table import BatchTable
from pagesift.sources.tables import SCHEMAS
from pagesift.streaming.files import LiveWordCount
from pagesift.streaming.job import StreamJob, drop_nearby_duplicates
from pagesift.streaming.lines import LiveSearch
from tests.awkward_tables import START_TIME
from tests.comparison import assert_matches_sql, assert_rows


@pytest.fixture
def stops(monkeypatch) -> list[str]:
    """Inject one failure after a batch is committed to the table but before Spark checkpoints the commit."""
    failed_folders = []
    original_commit = BatchTable.commit

    def commit_and_fail_once(table, batch_id, df):
        original_commit(table, batch_id, df)
        if batch_id == 1 and not failed_folders:
            failed_folders.append(table.folder)
            raise RuntimeError("planned stop")

    monkeypatch.setattr(BatchTable, "commit", commit_and_fail_once)
    return failed_folders


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name.startswith("stream_") and get_equivalent_sql(name)
    ],
)
def test_failed_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, stops, monkeypatch, name
):
    original_catch_up = StreamJob.catch_up

    def catch_up_with_retry(job, *sources):
        try:
            original_catch_up(job, *sources)
        except StreamingQueryException as error:
            assert "planned stop" in str(error)
            original_catch_up(job, *sources)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_retry)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_equivalent_sql(name)
    )
    assert stops


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, id, -1) AS key"
    )
    remaining_keys = [row.key for row in drop_nearby_duplicates(df, ["key"]).collect()]
    assert set(remaining_keys) == {-1, *range(0, 30_000, 3)}
    assert remaining_keys.count(-1) < 10


def test_running_job_updates_results_after_each_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS["crawl_lines"]
    input_dir.mkdir()
    job = LiveSearch(spark, str(tmp_path / "job"), "cat")
    query = job.start(
        spark.readStream.schema(schema).parquet(str(input_dir)),
        every="100 milliseconds",
    )
    steps = [
        ([("p", 2, "cat"), ("q", 2, "cat")], []),
        ([("p", 1, "link"), ("p", 2, "cat"), ("p", 3, "cat")], [("link", "p", 2, 1)]),
        ([("q", 1, "link"), ("p", 4, "cat")], [("link", "q", 1, 1)]),
    ]
    try:
        for lines, expected in steps:
            batch_df = spark.createDataFrame(
                [(*line, START_TIME, START_TIME) for line in lines], schema
            )
            batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            assert_rows(job.results(), expected)
    finally:
        query.stop()


def test_each_input_file_is_counted_exactly_once(spark, tmp_path, make_tree, stops):
    def ingest_files(files: dict[str, bytes]):
        job = LiveWordCount(spark, str(tmp_path / "job"))
        job.watch(make_tree(files))
        return job.results()

    assert_rows(ingest_files({"a": b"cat cat", "_hidden": b"cat"}), [("cat", 2)])
    make_tree({"deep/old": b"cat dog"})
    os.utime(tmp_path / "crawl/deep/old", (1, 1))
    with pytest.raises(StreamingQueryException, match="planned stop"):
        ingest_files({})
    assert_rows(ingest_files({"same": b"cat cat"}), [("cat", 5), ("dog", 1)])
    # Simulate a .bz2 file that is not a valid bzip2 archive.
    with pytest.raises(StreamingQueryException, match="cut.bz2"):
        ingest_files({"cut.bz2": b"BZh9"})


def test_backlog_processing_respects_max_files_per_batch(
    spark, tmp_path, make_tree, large_data_plans
):
    job = LiveWordCount(spark, str(tmp_path / "job"))
    job.watch(
        make_tree(dict.fromkeys("abc", b"cat dog\n" * 100)), max_files_per_batch=2
    )
    assert_rows(job.results(), [("cat", 300), ("dog", 300)])
    assert len(list(tmp_path.glob("job/counts/batch-*"))) == 2
