"""Streaming jobs that process page recrawls and deletions on top of an initial snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagesift.jobs.recrawl import SearchResultStore
from pagesift.operators.matching import match_pages
from pagesift.operators.ordering import get_first_row_per_group
from pagesift.operators.search import count_page_hits, with_score
from pagesift.sources.batch_table import BATCH_ID, BatchTable
from pagesift.streaming.job import StreamJob
from pagesift.workspace import checkpoint


class RecrawlSearch(StreamJob):
    """Maintains ``(link, path, score)`` results for one keyword, removing links that no longer match.

    The results are initialized from the snapshot the first time the job runs on its folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, snapshot: DataFrame, keyword: str
    ):
        super().__init__(spark, folder)
        self._snapshot, self._keyword = snapshot, keyword
        self._results = SearchResultStore(spark, folder, self._score_pages)

    def results(self) -> DataFrame:
        return self._results.results().drop("keyword_id")

    def _prepare(self) -> None:
        self._results.load(self._snapshot)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self._results.refresh(batch_id + 1, updates)

    def _score_pages(self, pages: DataFrame) -> DataFrame:
        return with_score(
            count_page_hits(pages, self._keyword), self._keyword
        ).selectExpr("*", "0L AS keyword_id")


class FirstMentionAlerts(StreamJob):
    """Appends ``(keyword_id, link, change_id, arrived_at, hits)`` when a link first mentions a keyword.

    Mentions already in the snapshot do not trigger alerts. Batches must arrive in ``arrived_at`` order.
    """

    _KEY = ["keyword_id", "link"]

    def __init__(
        self, spark: SparkSession, folder: str, snapshot: DataFrame, keywords: DataFrame
    ):
        super().__init__(spark, folder)
        mention_schema = "keyword_id bigint, link string"
        alert_schema = (
            f"{mention_schema}, change_id bigint, arrived_at timestamp, hits bigint"
        )
        self._snapshot = snapshot
        self._keywords = keywords
        self._known = BatchTable(
            spark, f"{folder}/known", mention_schema, lookup=self._KEY
        )
        self._alerts = BatchTable(
            spark, f"{folder}/alerts", alert_schema, lookup=self._KEY
        )

    def results(self) -> DataFrame:
        return self._alerts.read().drop(BATCH_ID)

    def _prepare(self) -> None:
        if not self._known.is_started():
            mentions = match_pages(self._snapshot.select("content"), self._keywords)
            self._known.load(mentions.select(*self._KEY).distinct())

    def _updates(self, source: DataFrame) -> DataFrame:
        return source.filter(~col("deleted")).select(
            "change_id", "arrived_at", "content"
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        matches = match_pages(updates, self._keywords).drop("keyword")
        mentions = checkpoint(
            get_first_row_per_group(matches, self._KEY, ["arrived_at", "change_id"])
        )
        keys = mentions.select(*self._KEY)
        previous_alerts = self._alerts.find(keys, through=batch_id - 1)
        seen_mentions = self._known.find(keys).unionByName(
            previous_alerts, allowMissingColumns=True
        )
        self._alerts.commit(
            batch_id, mentions.join(seen_mentions, self._KEY, "left_anti")
        )
