"""Streaming word counts over a directory that receives new files."""

import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.jobs.word_count import count_files
from pagesift.sources.batch_table import BatchTable, net_counts
from pagesift.sources.filesystem import Location, escape_glob, require_disjoint_paths
from pagesift.sources.tables import read_parquet
from pagesift.sources.text_files import CrawlFiles, read_files_by_path
from pagesift.streaming.job import StreamJob
from pagesift.workspace import checkpoint

_LEDGER_SCHEMA = "path string"


class LiveWordCount(StreamJob):
    """Maintains ``(word, n)`` counts for a stream of full file paths. Each batch stores its count deltas."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = BatchTable(
            spark, f"{folder}/counts", "word string, n bigint", ["word"], net_counts
        )

    def watch(
        self,
        input_folder: str,
        *,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> None:
        """Count words in unprocessed files under ``input_folder``, polling indefinitely if ``every`` is set.

        New files are first recorded in a ledger under the job's folder, which serves as the stream source. A file
        stream on the crawl itself would keep every file name in memory and miss files that arrive with old timestamps.
        """
        require_disjoint_paths(self.spark, input_folder, self.folder)
        poll_seconds = every and pd.Timedelta(every).total_seconds()
        while True:
            file_paths = CrawlFiles(self.spark, input_folder, full_paths=True).paths()
            self.catch_up(self._follow_ledger(file_paths, max_files_per_batch))
            if not every:
                return
            time.sleep(poll_seconds)

    def results(self) -> DataFrame:
        return self._counts.read().select("word", "n")

    def _follow_ledger(
        self, file_paths: DataFrame, max_files_per_batch: int | None
    ) -> DataFrame:
        ledger_path = f"{self.folder}/files"
        if ledger_exists := Location(self.spark, ledger_path).exists():
            file_paths = checkpoint(
                file_paths.join(
                    read_parquet(self.spark, _LEDGER_SCHEMA, ledger_path),
                    "path",
                    "left_anti",
                )
            )
        if not (ledger_exists and file_paths.isEmpty()):
            entries = (
                file_paths.coalesce(1)
                if max_files_per_batch
                else file_paths.hint("rebalance")
            )
            entries.write.option("maxRecordsPerFile", max_files_per_batch or 0).parquet(
                ledger_path, "append"
            )
        read_options = {"maxFilesPerTrigger": 1} if max_files_per_batch else {}
        return (
            self.spark.readStream.options(**read_options)
            .schema(_LEDGER_SCHEMA)
            .parquet(escape_glob(ledger_path))
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if not self._counts.has(batch_id):
            counts = (
                read_files_by_path(updates, count_files)
                .groupBy("word")
                .agg(F.sum("n").alias("n"))
            )
            self._counts.commit(batch_id, counts)
