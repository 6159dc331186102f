"""Test that stores apply each batch exactly once, regardless of order, and recover from a failure at any point."""

from datetime import timedelta
from functools import partial

import pytest

from pagesift.jobs.recrawl import (
    PageStore,
    PostingStore,
    SearchResultStore,
    WordCountStore,
)
from pagesift.operators.standing import scored_pages
from pagesift.session import BUCKET_BYTES, overridden
from pagesift.sources.batch_table import BatchTable
from pagesift.sources.filesystem import Location
from pagesift.sources.tables import SCHEMAS
from tests.awkward_tables import START_TIME
from tests.comparison import assert_rows


@pytest.fixture
def snapshot(spark):
    pages = {"p1": "L\ncat", "p2": "L\ncat\ncat", "p3": "M\ncat dog"}
    return spark.createDataFrame(
        [(path, None, None, text) for path, text in pages.items()],
        SCHEMAS["crawl_pages"],
    )


def create_changes_df(spark, *changes: tuple[int, str, str | None]):
    """Create change records from (hour, path, new content) tuples. Content of None marks a delete."""
    rows = [
        (
            hour,
            path,
            None,
            text is None,
            text,
            START_TIME + timedelta(hours=hour),
            START_TIME,
        )
        for hour, path, text in changes
    ]
    return spark.createDataFrame(rows, SCHEMAS["crawl_changes"])


def get_input_subfolders(df) -> set[str]:
    return {path.rpartition("/table/")[2].partition("/")[0] for path in df.inputFiles()}


def test_batch_commits_are_idempotent_and_atomic(spark, tmp_path, make_tree):
    table = BatchTable(
        spark, str(tmp_path / "table"), "key string, n int", ["key"], most_batches=2
    )

    def commit(batch_id: int, **values: int) -> None:
        table.commit(batch_id, spark.createDataFrame(values.items(), table.schema))

    assert_rows(table.read(), [])
    commit(0, a=1, b=1)
    commit(0, a=9)
    # Simulate a partial file left by an interrupted write.
    make_tree({"batch-00000002/part-0.parquet": b"torn"}, name="table")
    assert_rows(table.read(), [("a", 1, 0), ("b", 1, 0)])
    commit(2, a=2)
    commit(3, b=3, c=3)
    with pytest.raises(ValueError, match="cannot follow"):
        commit(1, a=9)
    assert_rows(table.read(), [("a", 2, 2), ("b", 3, 3), ("c", 3, 3)])
    assert_rows(table.read(through=1), [("a", 1, 0), ("b", 1, 0)])
    assert get_input_subfolders(table.read()) == {
        "compacted-00000002-00000000-1",
        "batch-00000003",
    }
    assert table.superseded() == [
        f"{table.folder}/batch-0000000{batch_id}" for batch_id in (0, 2)
    ]


def test_lookup_file_count_stays_constant_as_history_grows(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path / "table"), "id bigint", lookup=["id"], most_batches=4
    )
    file_counts = []
    with overridden(spark, {BUCKET_BYTES.name: 20_000}):
        table.load(spark.range(-100_000, 0))
        for batch_id in range(1, 37):
            table.commit(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
            if batch_id % 8 == 3:
                result_df = table.find(spark.range(2, 3))
                assert_rows(result_df, [(2, 2)])
                file_counts.append(len(result_df.inputFiles()))
    assert len(set(file_counts[1:])) == 1 and file_counts[-1] <= 5 < 16 < len(
        table.read().inputFiles()
    )
    assert table.read().count() == 100_036
    assert any(
        name.startswith("compacted-00000000-")
        for name in get_input_subfolders(table.read())
    )


def spy_on_method(target_class: type, method_name: str, monkeypatch) -> list:
    calls = []
    original = getattr(target_class, method_name)
    monkeypatch.setattr(
        target_class,
        method_name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_lookup_filesystem_calls_do_not_grow_with_buckets_read(
    spark, tmp_path, monkeypatch, capsys
):
    table = BatchTable(
        spark, str(tmp_path / "table"), "id bigint", lookup=["id"], least_buckets=64
    )
    table.load(spark.range(0, 80, 2))
    table.compact()
    location_calls = spy_on_method(Location, "__init__", monkeypatch)
    call_counts = []
    for n_keys in (28, 2):
        location_calls.clear()
        result_df = table.find(spark.range(n_keys))
        call_counts.append(len(location_calls))
        assert_rows(result_df, [(key, 0) for key in range(0, n_keys, 2)])
    result_df.explain("formatted")
    assert (
        call_counts[0] == call_counts[1]
        and "PushedFilters: [In(id" in capsys.readouterr().out
    )


def test_batch_before_and_after_images_require_single_lookup(
    spark, tmp_path, snapshot, monkeypatch
):
    page_store = PageStore(spark, str(tmp_path / "pages"))
    find_calls = spy_on_method(BatchTable, "find", monkeypatch)
    page_store.load(snapshot)
    page_store.merge(1, create_changes_df(spark, (5, "p1", None), (6, "p3", "new")))
    before_df, after_df = page_store.effect_of(1)
    assert_rows(before_df.select("path"), [("p1",), ("p3",)])
    assert_rows(after_df.select("path", "content"), [("p3", "new")])
    assert len(find_calls) == 1 and not any(
        "batch-00000000" in path for path in before_df.union(after_df).inputFiles()
    )


def test_late_changes_do_not_revert_pages_or_word_counts(spark, tmp_path, snapshot):
    page_store = PageStore(spark, str(tmp_path / "pages"))
    count_store = WordCountStore(spark, str(tmp_path / "counts"))
    page_store.load(snapshot)
    count_store.load(snapshot)
    newer_df = create_changes_df(
        spark, (5, "p1", None), (6, "p3", "M\nnew"), (7, "unknown", None)
    )
    late_df = create_changes_df(
        spark,
        (1, "p1", "revived"),
        (2, "p3", None),
        (6, "p3", "M\nnew"),
        (3, "p4", "N cat"),
    )
    for batch_id, batch_df in [(1, newer_df), (2, late_df), (2, late_df)]:
        page_store.merge(batch_id, batch_df)
        count_store.refresh(batch_id, *page_store.effect_of(batch_id))
        page_store.compact()
    assert_rows(
        page_store.pages().select("path", "content"),
        [("p2", "L\ncat\ncat"), ("p3", "M\nnew"), ("p4", "N cat")],
    )
    assert_rows(
        count_store.counts(), {"L": 1, "M": 1, "N": 1, "cat": 3, "new": 1}.items()
    )


def test_word_lookup_prunes_index_files_after_each_batch(spark, tmp_path, snapshot):
    page_store = PageStore(spark, str(tmp_path / "pages"))
    posting_store = PostingStore(spark, str(tmp_path / "index"))
    page_store.load(snapshot)
    posting_store.load(snapshot)
    newer_df = create_changes_df(spark, (5, "p1", None), (6, "p3", "cat cat"))
    late_df = create_changes_df(spark, (1, "p1", "cat"))
    for batch_id, batch_df in [(1, newer_df), (1, newer_df), (2, late_df)]:
        page_store.merge(batch_id, batch_df)
        posting_store.refresh(batch_id, *page_store.effect_of(batch_id))
        result_df = posting_store.look_up("cat")
        assert_rows(result_df, [("cat", "p2", 2, [2, 3]), ("cat", "p3", 2, [1])])
        assert (
            len([path for path in result_df.inputFiles() if "compacted" in path]) == 1
        )


def test_falls_back_to_page_with_same_link_without_rescoring_it(
    spark, tmp_path, snapshot, monkeypatch
):
    scored_paths = set()
    score_pages = partial(
        scored_pages,
        keywords=spark.createDataFrame([(1, "cat")], SCHEMAS["watch_keywords"]),
    )

    def record_paths_and_score(pages_df):
        scored_paths.update(row.path for row in pages_df.collect())
        return score_pages(pages_df)

    SearchResultStore(spark, str(tmp_path), score_pages).load(snapshot)
    store = SearchResultStore(spark, str(tmp_path), record_paths_and_score)
    batch_df = create_changes_df(spark, (1, "p2", "N\ncat\ncat"), (2, "p3", None))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "_winners", lambda hits_df: 1 / 0)
        store.refresh(1, batch_df)
    assert_rows(store.results(), [(1, "L", "p2", 2), (1, "M", "p3", 1)])
    for _ in range(2):
        store.refresh(1, batch_df)
        assert_rows(store.results(), [(1, "L", "p1", 1), (1, "N", "p2", 2)])
    assert_rows(
        store.movements(1), [(1, "L", 2, 1), (1, "M", 1, None), (1, "N", None, 2)]
    )
    assert scored_paths == {"p2"}
