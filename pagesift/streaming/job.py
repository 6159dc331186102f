"""Base class and helpers for restartable streaming jobs with exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct
from pyspark.sql.streaming import StreamingQuery

from pagesift.session import overridden, is_local_mode, unset
from pagesift.sources.batch_table import BatchTable
from pagesift.sources.filesystem import Location

# Accepting arbitrarily late data makes state grow without bound, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, Spark's default checkpoint file manager spawns several shell processes per file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and results under one folder.

    On restart, Spark replays the unfinished batch with the same ID and rows, and the result tables commit
    each batch ID only once. A job restarted on the same folder therefore never loses or double-counts rows.
    Jobs do not set a watermark because they accept arbitrarily late data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Trigger a batch at interval ``every``, such as ``"1 minute"``. If unset, process available data and stop."""
        self._prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._updates(*sources).writeStream.outputMode("update").trigger(**trigger)
        )
        with overridden(self.spark, unset(self.spark, self._default_settings())):
            return writer.foreachBatch(self._store).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def catch_up(self, *sources: DataFrame) -> None:
        """Process everything that has arrived since the job last ran."""
        self.start(*sources).awaitTermination()

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the stored results as of the last completed batch."""

    def _default_settings(self) -> dict[str, object]:
        """Return the default settings. In local mode, Spark's default of 200 state partitions only adds overhead."""
        if not is_local_mode(self.spark):
            return _ROCKSDB_STATE_SETTINGS
        checkpoint_settings = (
            _LOCAL_CHECKPOINT_SETTINGS
            if Location(self.spark, self.folder).is_local
            else {}
        )
        return {
            **_ROCKSDB_STATE_SETTINGS,
            **checkpoint_settings,
            "spark.sql.shuffle.partitions": self.spark.sparkContext.defaultParallelism,
        }

    def _prepare(self) -> None:
        """Initialize any data required before the first batch. Called on every start."""

    def _updates(self, source: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""
        return source

    @abstractmethod
    def _store(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored results."""


def drop_nearby_duplicates(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows within each Arrow batch of a task's input. Only the key columns are sent to Python.

    Spark deduplicates a stream only after the shuffle, so without this step a heavily duplicated
    row would overload a single task.
    """

    @pandas_udf("boolean")
    def is_first_occurrence(keys: pd.DataFrame) -> pd.Series:
        return ~keys.duplicated()

    return stream.where(is_first_occurrence.asNondeterministic()(struct(*key_columns)))


def commit_updates(table: BatchTable, batch_id: int, updates: DataFrame) -> None:
    """Commit a batch. If it is already committed, write to a no-op sink, since stateful operators must still run."""
    if table.has(batch_id):
        updates.write.format("noop").mode("append").save()
    else:
        table.commit(batch_id, updates)
