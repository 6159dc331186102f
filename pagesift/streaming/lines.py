"""Streaming jobs over live crawl lines ``(path, line_no, line, read_at, arrived_at)``.

Lines may be duplicated, late or out of order. The deduplication state holds only the path and line
number and is partitioned by both, so a very large page is distributed across all tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

from pagesift.functions.times import microseconds, period_start
from pagesift.operators.matching import match_lines
from pagesift.operators.ordering import get_last_row_per_group, with_rank
from pagesift.operators.search import count_feed_hits, deduplicate_by_link, with_score
from pagesift.sources.batch_table import BATCH_ID, BatchTable
from pagesift.sources.tables import SCHEMAS
from pagesift.streaming.job import StreamJob, commit_updates, drop_nearby_duplicates

_LINE_KEY = ["path", "line_no"]


class LiveSearch(StreamJob):
    """Maintains ``(link, path, score, rank)`` results for one keyword.

    A page's link never changes and its hit count only increases, so a link's current result is the row
    with the greatest ``(path, score)``.
    """

    def __init__(self, spark: SparkSession, folder: str, keyword: str):
        super().__init__(spark, folder)
        self._keyword = keyword
        schema = "link string, path string, score bigint"
        self._results = BatchTable(
            spark,
            f"{folder}/results",
            schema,
            ["link"],
            lambda df, key_columns: get_last_row_per_group(
                df, key_columns, ["path", "score"]
            ),
        )

    def results(self) -> DataFrame:
        return with_rank(self._results.read().drop(BATCH_ID))

    def _updates(self, source: DataFrame) -> DataFrame:
        relevant_lines = source.filter(
            (col("line_no") == 1) | col("line").contains(self._keyword)
        )
        page_hits = count_feed_hits(
            drop_nearby_duplicates(relevant_lines, _LINE_KEY), self._keyword
        )
        return with_score(page_hits, self._keyword).select("link", "path", "score")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        commit_updates(self._results, batch_id, deduplicate_by_link(updates))


class LineIngest(StreamJob):
    """Stores deduplicated lines and tracks the completeness of each page."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "path string, n_lines bigint, n_unreadable bigint, line_no bigint, link string, read_at timestamp"
        self._lines = BatchTable(spark, f"{folder}/lines", SCHEMAS["crawl_lines"])
        self._pages = BatchTable(
            spark, f"{folder}/pages", schema, ["path"], self._summarize
        )

    def lines(self) -> DataFrame:
        return self._lines.read().drop(BATCH_ID)

    def results(self) -> DataFrame:
        """Return ``(path, n_lines, n_unreadable, n_missing, link, last_read_at)`` for each page."""
        return self._pages.read().selectExpr(
            "path",
            "n_lines",
            "n_unreadable",
            "line_no - n_lines AS n_missing",
            "link",
            "read_at AS last_read_at",
        )

    def _updates(self, source: DataFrame) -> DataFrame:
        return drop_nearby_duplicates(source, _LINE_KEY).dropDuplicates(_LINE_KEY)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        commit_updates(self._lines, batch_id, updates)
        line_stats = self._lines.batch(batch_id).selectExpr(
            "*",
            "1L AS n_lines",
            "if(line IS NULL, 1L, 0L) AS n_unreadable",
            "if(line_no = 1, line, NULL) AS link",
        )
        self._pages.commit(batch_id, self._summarize(line_stats, ["path"]))

    @staticmethod
    def _summarize(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        return _aggregate_by_key(
            df,
            key_columns,
            ["n_lines", "n_unreadable"],
            ["line_no", "link", "read_at", BATCH_ID],
        )


class HourlyHits(StreamJob):
    """Maintains ``(keyword_id, hour_start, on_time_hits, late_hits)``. Late lines update their ``read_at`` hour."""

    _KEY = ["keyword_id", "hour_start"]
    _COUNTS = ["on_time_hits", "late_hits"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keywords: DataFrame,
        late_after: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self._keywords = keywords
        self._late_after = late_after
        schema = "keyword_id bigint, hour_start timestamp, on_time_hits bigint, late_hits bigint"
        self._hours = BatchTable(
            spark,
            f"{folder}/hours",
            schema,
            self._KEY,
            lambda df, key_columns: _aggregate_by_key(
                df, key_columns, self._COUNTS, [BATCH_ID]
            ),
        )

    def results(self) -> DataFrame:
        return self._hours.read().drop(BATCH_ID)

    def _updates(self, source: DataFrame) -> DataFrame:
        is_late = unix_micros("arrived_at") - unix_micros("read_at") > microseconds(
            self._late_after
        )
        hour_start = period_start("read_at", timedelta(hours=1))
        lines = drop_nearby_duplicates(
            source.filter("line IS NOT NULL"), _LINE_KEY
        ).dropDuplicates(_LINE_KEY)
        return lines.select(
            "line", hour_start.alias("hour_start"), is_late.alias("late")
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        hourly_matches = match_lines(updates, self._keywords).groupBy(*self._KEY)
        counts = hourly_matches.agg(
            expr("count_if(NOT late) AS on_time_hits"),
            expr("count_if(late) AS late_hits"),
        )
        commit_updates(self._hours, batch_id, counts)


def _aggregate_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    sum_columns: Sequence[str],
    max_columns: Sequence[str],
) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in sum_columns)
    max_exprs = (F.max(name).alias(name) for name in max_columns)
    return df.groupBy(*key_columns).agg(*sum_exprs, *max_exprs)
