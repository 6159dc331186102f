"""Streaming jobs over search requests."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, window

from pagesift.functions.times import period_number
from pagesift.operators.ordering import get_first_row_per_group, get_top_n_per_group
from pagesift.operators.requests import find_first_matches_after_requests
from pagesift.sources.batch_table import BATCH_ID, BatchTable
from pagesift.streaming.job import StreamJob, commit_updates, drop_nearby_duplicates
from pagesift.workspace import checkpoint

_HOUR = timedelta(hours=1)


class TrendingKeywords(StreamJob):
    """Maintains request counts per keyword over sliding windows of ``requested_at``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._window = window("requested_at", length, slide)
        schema = "window_start timestamp, keyword string, n_requests bigint"
        self._counts = BatchTable(
            spark, f"{folder}/counts", schema, ["window_start", "keyword"]
        )

    def results(self, limit: int = 5) -> DataFrame:
        """Return ``(window_start, position, keyword, n_requests)`` for each window's most requested keywords."""
        top_keywords = get_top_n_per_group(
            self._counts.read(),
            ["window_start"],
            [desc("n_requests"), "keyword"],
            limit,
        )
        return top_keywords.select("window_start", "position", "keyword", "n_requests")

    def _updates(self, source: DataFrame) -> DataFrame:
        requests = drop_nearby_duplicates(
            source.filter("keyword != ''"), ["request_id"]
        ).dropDuplicates(["request_id"])
        counts = requests.groupBy(self._window, "keyword").count()
        return counts.selectExpr(
            "window.start AS window_start", "keyword", "count AS n_requests"
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        commit_updates(self._counts, batch_id, updates)


class FreshResults(StreamJob):
    """Maintains ``(request_id, change_id, path, changed_at)``: the first matching page change after each request.

    The two sources are requests and changes. Either side may arrive first, so both are stored.
    Spark's built-in stream-stream join would keep them in state indefinitely and send every request for a
    popular folder to one task. Instead, both sides are bucketed by hour, and each batch reads only the
    buckets within the join window of its rows.
    """

    _EVENTS = (
        "request_id bigint, input_dir string, keyword string, requested_at timestamp, "
        "change_id bigint, path string, deleted boolean, content string, changed_at timestamp, "
        "is_request boolean, hour bigint"
    )
    _SLOT = ["is_request", "hour"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        join_window: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._within = join_window
        self._events = BatchTable(
            spark, f"{folder}/events", self._EVENTS, lookup=self._SLOT
        )
        self._answers = BatchTable(
            spark,
            f"{folder}/answers",
            "request_id bigint, change_id bigint, path string, changed_at timestamp",
            ["request_id"],
            lambda df, key_columns: get_first_row_per_group(
                df, key_columns, ["changed_at", "change_id"]
            ),
        )

    def results(self) -> DataFrame:
        return self._answers.read().drop(BATCH_ID)

    def _updates(self, requests: DataFrame, changes: DataFrame) -> DataFrame:
        events = requests.unionByName(
            changes.filter("NOT deleted"), allowMissingColumns=True
        )
        hour_bucket = period_number(coalesce("requested_at", "changed_at"), _HOUR)
        return events.withColumns(
            {"is_request": col("request_id").isNotNull(), "hour": hour_bucket}
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self._events.commit(batch_id, updates)
        new_events = self._events.batch(batch_id)
        window_hours = math.ceil(self._within / _HOUR)
        hours_expr = f"explode(if(is_request, sequence(hour, hour + {window_hours}), sequence(hour - {window_hours}, hour))) AS hour"
        lookup_keys = (
            new_events.select(*self._SLOT)
            .distinct()
            .selectExpr("NOT is_request AS is_request", hours_expr)
        )
        events = new_events.unionByName(
            self._events.find(checkpoint(lookup_keys.distinct()), through=batch_id - 1)
        )
        requests = events.filter("is_request")
        changes = events.filter("NOT is_request")
        self._answers.commit(
            batch_id, find_first_matches_after_requests(requests, changes, self._within)
        )
