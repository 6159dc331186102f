"""Partition text into segments small enough for one task to index in memory.

Postings are many times larger than their source text, mainly because each repeats its page's path, so the text is
shuffled instead of the postings. A segment file has few enough pages for Parquet to dictionary-encode their paths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from pagesift.operators.joins import size_in_bytes
from pagesift.session import SEGMENT_BYTES, bind_to_session, create_isolated_session
from pagesift.sources.tables import write_parquet

SEGMENT_BUCKETS = 16
# Parquet falls back to plain encoding when a dictionary exceeds this size, by default at about 15,000 paths.
_LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(2**24)}
# One open writer per bucket avoids sorting rows by bucket, which is slow because so many sort keys are equal.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": 2 * SEGMENT_BUCKETS
}
_MIN_BYTES_PER_TASK = 2**20


def repartition_into_segments(
    df: DataFrame, *partition_keys: Column | str, n_bytes: int | None = None
) -> DataFrame:
    """Hash-partition by ``partition_keys`` into one partition per segment.

    Evaluates ``df`` an extra time unless its ``size_in_bytes`` is passed as ``n_bytes``.
    """
    spark = df.sparkSession
    n_bytes = size_in_bytes(df) if n_bytes is None else n_bytes
    min_partitions = min(
        spark.sparkContext.defaultParallelism, 1 + n_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(
        max(min_partitions, 1 + n_bytes // SEGMENT_BYTES.of(spark)),
        xxhash64(*partition_keys),
    )


def write_segments(
    df: DataFrame, folder: str, sort_by: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Sort within partitions and write them as Parquet without a shuffle."""
    df = bind_to_session(
        create_isolated_session(df.sparkSession, _CONCURRENT_WRITER_SETTINGS), df
    )
    write_parquet(
        df.sortWithinPartitions(*sort_by),
        folder,
        partition_by,
        **_LARGE_DICTIONARY_OPTIONS
    )
