"""Recrawl jobs: the crawl frontier, line diffs and incrementally updated stores.

Each store is loaded once from the snapshot and then applies change batches, with ids increasing from 1.
Batches are idempotent: retrying an interrupted batch completes the missing work and changes nothing else.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    negative,
    size,
    struct,
)

from pagesift.functions.text import digest, page_postings
from pagesift.operators.changes import CHANGE_ORDER, get_latest_changes
from pagesift.operators.frontier import find_uncrawled_urls
from pagesift.operators.joins import fits_broadcast, measured, split_by_keys
from pagesift.operators.line_diff import compute_line_diffs, pair_consecutive_versions
from pagesift.operators.ordering import get_last_row_per_group
from pagesift.operators.search import deduplicate_by_link
from pagesift.operators.words import tokenize_pages, word_counts
from pagesift.sources.batch_table import (
    BATCH_ID,
    BatchTable,
    SegmentedTable,
    net_counts,
)
from pagesift.sources.saved_text import write_lines
from pagesift.sources.segments import repartition_into_segments
from pagesift.sources.tables import write_parquet
from pagesift.workspace import checkpoint, materialize


def write_frontier(pages: DataFrame, keyword: str | None, folder: str) -> DataFrame:
    """Overwrite the folder with the next crawl's seed URLs, one per line. Return the ``find_uncrawled_urls`` result."""
    frontier = find_uncrawled_urls(pages, keyword)
    write_lines(frontier.select("url"), folder)
    return frontier


def write_line_diffs(pages: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table with ``(change_id, path, edit, line_no, line)``, where ``edit`` is ``removed`` or ``added``.

    Returns ``(change_id, path, n_kept, n_removed, n_added)`` for every change, including those that affect no lines.
    """
    diffs = materialize(
        compute_line_diffs(pair_consecutive_versions(pages, changes)),
        "line-differences",
    )
    edits = diffs.unpivot(["change_id", "path"], ["removed", "added"], "edit", "lines")
    write_parquet(edits.select("change_id", "path", "edit", inline("lines")), folder)
    edit_counts = (
        size(edit_type).cast("long").alias(f"n_{edit_type}")
        for edit_type in ("removed", "added")
    )
    return diffs.select("change_id", "path", "n_kept", *edit_counts)


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key.

    Snapshot rows have no change timestamp, so they sort first. A redelivered change keeps its original batch id.
    """
    return get_last_row_per_group(rows, key, [*CHANGE_ORDER, negative(BATCH_ID)])


class PageStore:
    """Stores the current ``(path, host, fetched_at, content)`` of every page.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore the page.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "path string, host string, fetched_at timestamp, content string, "
            "deleted boolean, changed_at timestamp, change_id bigint"
        )
        self._table = BatchTable(
            spark, folder, schema, ["path"], _get_latest_records, lookup=["path"]
        )

    def load(self, pages: DataFrame) -> int | None:
        """Load the snapshot and return the size of its paths and content, or None if already initialized."""
        if self._table.is_started():
            return None
        snapshot, get_size = measured(
            pages.select("path", "host", "fetched_at", "content"), "path", "content"
        )
        self._table.load(snapshot)
        return get_size()

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        versions = changes.selectExpr(
            "path",
            "host",
            "changed_at AS fetched_at",
            "content",
            "deleted",
            *CHANGE_ORDER,
        )
        self._table.commit(batch_id, get_latest_changes(versions))

    def compact(self) -> None:
        self._table.compact()

    def pages(self) -> DataFrame:
        return self._live(self._table.read())

    def effect_of(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after versions of the pages in a merged batch, using a single lookup."""
        changes = self._table.batch(batch_id)
        before = checkpoint(
            self._table.find(changes.select("path"), through=batch_id - 1)
        )
        return self._live(before), self._live(
            _get_latest_records(before.unionByName(changes), ["path"])
        )

    @staticmethod
    def _live(versions: DataFrame) -> DataFrame:
        return versions.filter("deleted IS NOT TRUE").select(
            "path", "host", "fetched_at", "content"
        )


class WordCountStore:
    """Stores the current ``(word, n)`` counts of a crawl. A refresh writes only the deltas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(
            spark, folder, "word string, n bigint", ["word"], net_counts
        )

    def load(self, pages: DataFrame) -> None:
        self._table.load(word_counts(tokenize_pages(pages)))

    def refresh(
        self, batch_id: int, old_pages: DataFrame, new_pages: DataFrame
    ) -> None:
        """Subtract the word counts of ``old_pages`` and add those of ``new_pages``.

        Both inputs come from ``PageStore.effect_of`` for any batch, or ``changed_pages`` for the first after a snapshot.
        """
        signed_pages = old_pages.selectExpr("content", "-1L AS sign").union(
            new_pages.selectExpr("content", "1L")
        )
        deltas = (
            tokenize_pages(signed_pages).groupBy("word").agg(F.sum("sign").alias("n"))
        )
        self._table.commit(batch_id, deltas.filter("n != 0"))

    def compact(self) -> None:
        """Merge the deltas into the stored totals, dropping words whose count has reached zero."""
        self._table.compact()

    def counts(self) -> DataFrame:
        return self._table.read().select("word", "n")

    def movements(self, batch_id: int) -> DataFrame:
        """Return ``(word, n, delta)`` for every word present before or after a refresh."""
        totals = self._table.read(through=batch_id).selectExpr(
            "word", "n", "0L AS delta"
        )
        rows = totals.union(self._table.batch(batch_id).selectExpr("word", "0L", "n"))
        return rows.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("delta").alias("delta")
        )


class PostingStore:
    """Stores a crawl's current ``(word, path, n, line_nos)`` postings in segments bucketed and sorted by word.

    A refresh appends the postings of pages whose content changed, then records their paths. Recording a path
    invalidates all of that page's earlier postings at once, so they never need to be recomputed or rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "word string, path string, n bigint, line_nos array<bigint>"
        self._table = SegmentedTable(
            spark,
            folder,
            schema,
            lookup=["word"],
            least_buckets=16,
            current=self._current,
        )
        self._renewed = BatchTable(spark, f"{folder}/renewed", "path string", ["path"])

    def load(self, pages: DataFrame, n_bytes: int | None = None) -> None:
        """Index the snapshot. Pass the size returned by ``PageStore.load`` as ``n_bytes`` to avoid an extra scan."""
        if not self._table.is_started():
            self._table.load(self._postings_of(pages, n_bytes))

    def refresh(
        self, batch_id: int, old_pages: DataFrame, new_pages: DataFrame
    ) -> None:
        """Reindex the pages returned by ``PageStore.effect_of`` whose content changed."""
        old_digests = old_pages.select("path", digest("content").alias("old"))
        joined = new_pages.select("path", "content").join(old_digests, "path", "full")
        mismatched, get_size = measured(
            joined.filter(~digest("content").eqNullSafe(col("old"))), "path", "content"
        )
        changed_pages = materialize(mismatched.drop("old"), "changed-pages")
        self._table.commit(batch_id, self._postings_of(changed_pages, get_size()))
        self._renewed.commit(batch_id, changed_pages.select("path"))

    def postings(self) -> DataFrame:
        return self._current(self._table.read(through=self._finished())).drop(BATCH_ID)

    def look_up(self, word: str) -> DataFrame:
        """Return a word's postings, reading only its bucket and the few batches since the last compaction."""
        lookup_keys = self._table.spark.range(1, numPartitions=1).select(
            lit(word).alias("word")
        )
        return self._current(
            self._table.find(lookup_keys, through=self._finished())
        ).drop(BATCH_ID)

    def _finished(self) -> int:
        """Return the id of the last fully committed batch.

        A batch is visible only once its paths are recorded, so an interruption never exposes two versions of a page.
        """
        return max(self._renewed.newest(), 0)

    def _current(self, postings: DataFrame) -> DataFrame:
        """Filter out stale postings. At most the postings of reindexed pages are shuffled."""
        reindexed = self._renewed.read().toDF("renewed_path", "renewed_in")
        is_stale = expr(f"path = renewed_path AND {BATCH_ID} < renewed_in")
        if fits_broadcast(reindexed):
            return postings.join(broadcast(reindexed), is_stale, "left_anti")
        possibly_stale, unaffected = split_by_keys(
            postings, reindexed.selectExpr("renewed_path AS path")
        )
        return unaffected.union(
            possibly_stale.join(reindexed.hint("shuffle_hash"), is_stale, "left_anti")
        )

    @staticmethod
    def _postings_of(pages: DataFrame, n_bytes: int | None = None) -> DataFrame:
        segments = repartition_into_segments(
            pages.select("path", "content"), "path", n_bytes=n_bytes
        )
        return segments.select("path", inline(page_postings("content"))).select(
            "word", "path", "n", "line_nos"
        )


class SearchResultStore:
    """Stores the current ``(keyword_id, link, path, score)`` results of a set of standing searches.

    Along with the best result per link, it stores every page's scores, bucketed once by path and once by link. A
    refresh thus reads only the affected buckets, and another page with the same link can be promoted without rescoring.
    ``score_pages`` maps ``(path, content)`` to ``(keyword_id, link, path, score)`` and must never change.
    """

    _RESULT_KEY = ["keyword_id", "link"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        score_pages: Callable[[DataFrame], DataFrame],
    ):
        scores_schema = "path string, link string, scores array<struct<keyword_id: bigint, score: bigint>>"
        hits_schema = f"{scores_schema}, changed_at timestamp, change_id bigint"
        results_schema = "keyword_id bigint, link string, path string, score bigint, old_score bigint"
        self._score_pages = score_pages
        self._hits = BatchTable(
            spark,
            f"{folder}/hits",
            hits_schema,
            ["path"],
            _get_latest_records,
            lookup=["path"],
        )
        self._copies = BatchTable(
            spark, f"{folder}/copies", scores_schema, ["link", "path"], lookup=["link"]
        )
        self._results = BatchTable(
            spark,
            f"{folder}/results",
            results_schema,
            self._RESULT_KEY,
            lookup=["link"],
        )

    def load(self, pages: DataFrame) -> None:
        if not self._results.is_started():
            self._hits.load(self._search(pages))
            self._copies.load(self._hits.batch(0).select("path", "link", "scores"))
            self._results.load(self._winners(self._hits.batch(0)))

    def refresh(self, batch_id: int, changes: DataFrame) -> None:
        """Search the changed pages, then recompute results only for their previous and current links."""
        if self._results.has(batch_id):
            return
        if not self._hits.has(batch_id):
            latest_changes = checkpoint(
                get_latest_changes(
                    changes.select("path", "deleted", "content", *CHANGE_ORDER)
                )
            )
            hits = self._search(latest_changes.filter("NOT deleted"))
            self._hits.commit(
                batch_id,
                latest_changes.select("path", *CHANGE_ORDER).join(hits, "path", "left"),
            )
        self._copies.commit(batch_id, self._moved_copies(batch_id))
        affected_links = self._copies.batch(batch_id).select("link").distinct()
        new = self._winners(self._copies.find(affected_links, through=batch_id))
        old = self._results.find(affected_links, through=batch_id - 1)
        old = old.selectExpr(
            *self._RESULT_KEY, "path AS old_path", "score AS old_score"
        )
        changed = new.join(old, self._RESULT_KEY, "full").filter(
            "NOT (path <=> old_path AND score <=> old_score)"
        )
        self._results.commit(batch_id, changed.drop("old_path"))

    def results(self) -> DataFrame:
        return (
            self._results.read()
            .filter("score IS NOT NULL")
            .select(*self._RESULT_KEY, "path", "score")
        )

    def movements(self, batch_id: int) -> DataFrame:
        """Return ``(keyword_id, link, old_score, new_score)`` for the scores changed by a refresh."""
        changed = self._results.batch(batch_id).filter(
            "old_score IS DISTINCT FROM score"
        )
        return changed.selectExpr(*self._RESULT_KEY, "old_score", "score AS new_score")

    def _moved_copies(self, batch_id: int) -> DataFrame:
        """Return a row for each changed page's current link, and a null-score tombstone for a link it no longer has."""
        changes = self._hits.batch(batch_id)
        before = checkpoint(
            self._hits.find(changes.select("path"), through=batch_id - 1)
        )
        after = _get_latest_records(before.unionByName(changes), ["path"]).select(
            "path", "link", "scores"
        )
        return after.join(
            before.select("path", "link"), ["path", "link"], "full"
        ).filter("link IS NOT NULL")

    def _search(self, pages: DataFrame) -> DataFrame:
        """Return one row per page with hits, so that a page's next version replaces all of its scores at once."""
        scored = self._score_pages(pages.select("path", "content"))
        return scored.groupBy("path", "link").agg(
            collect_list(struct("keyword_id", "score")).alias("scores")
        )

    @staticmethod
    def _winners(hits: DataFrame) -> DataFrame:
        return deduplicate_by_link(
            hits.select("link", "path", inline("scores")), ["keyword_id"]
        )
