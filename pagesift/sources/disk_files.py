"""Distributed listing and reading of large numbers of files on a disk shared by all nodes.

Spark's file index costs driver time and memory for every file. Here the listing is instead an ordinary distributed
DataFrame of ``(name, size)`` rows with fully qualified names.
"""

import os
import re
import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, least, lit

from pagesift.functions.paths import NO_CODEC, detect_codec
from pagesift.session import INDEXED_FILES
from pagesift.sources.blocks import CORRUPTION_ERRORS, decompress_chunks
from pagesift.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISK_SCHEME = "file:"
# After listing this multiple of the driver's index limit, a task returns its remaining folders for redistribution.
_BUCKETS_PER_TASK = 64
_NAMES_PER_BATCH = 2**13
_BYTES_PER_BATCH = 2**22
_OPEN_COST_BYTES = 2**12
_BYTES_PER_READ = 2**16
_BYTES_PER_TASK = 2**26
_ENTRY_SCHEMA = pa.schema({"name": pa.string(), "size": pa.int64()})


def exceeds_driver_index_limit(spark: SparkSession, roots: Sequence[str]) -> bool:
    """Check whether the roots are on disk and exceed the driver's index limit. Stops listing once it is exceeded."""
    if not all(root.startswith(DISK_SCHEME) for root in roots):
        return False
    limit = INDEXED_FILES.of(spark)
    pending = deque(roots)
    n_seen = 0
    while pending and n_seen <= limit:
        entries = list(islice(_entries(pending.popleft()), limit + 1))
        pending.extend(name for name, size in entries if size is None)
        n_seen += len(entries)
    return n_seen > limit


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List the non-hidden files at or under ``roots``. A short first pass finds enough folders to use all cores."""
    pending_df = spark.createDataFrame(pa.table({"name": pa.array(roots, pa.string())}))
    file_dfs = []
    index_limit = max(INDEXED_FILES.of(spark), 1)
    n_cores = spark.sparkContext.defaultParallelism
    n_folders = len(roots)
    while n_folders:
        max_entries = index_limit * (_BUCKETS_PER_TASK if n_folders >= n_cores else 1)
        entries_df = checkpoint(
            _walk_folders(pending_df.repartition(min(n_folders, n_cores)), max_entries)
        )
        file_dfs.append(entries_df.filter("size IS NOT NULL"))
        pending_df = entries_df.filter("size IS NULL").select("name")
        n_folders = pending_df.count()
    return reduce(DataFrame.union, file_dfs)


def with_sizes(files_df: DataFrame) -> DataFrame:
    """Add the ``size`` of the file at each ``name``. A missing file fails the job."""

    @arrow_udf("long")
    def get_file_sizes(names: pa.Array) -> pa.Array:
        return pa.array(
            (
                os.path.getsize(name.removeprefix(DISK_SCHEME))
                for name in names.to_pylist()
            ),
            pa.int64(),
        )

    return checkpoint(files_df.withColumn("size", get_file_sizes("name")))


def classify_by_size(
    files_df: DataFrame, max_bytes: int, small_archive_bytes: int
) -> DataFrame:
    """Repartition the files evenly and add ``small``, which is true if a file's text fits in one row.

    If an archive's compressed size is inconclusive, as it always is for bzip2, it is decompressed up to the limit.
    """

    def fits_in_row(name: str, size: int, codec: str) -> bool:
        if (
            size > max_bytes
            or codec == NO_CODEC
            or (codec != "bzip2" and size <= small_archive_bytes)
        ):
            return size <= max_bytes
        remaining_bytes = max_bytes
        return all(
            (remaining_bytes := remaining_bytes - len(chunk)) >= 0
            for chunk in _read_chunks(name, codec)
        )

    @arrow_udf("boolean")
    def is_small(names: pa.Array, sizes: pa.Array, codecs: pa.Array) -> pa.Array:
        return pa.array(
            map(fits_in_row, names.to_pylist(), sizes.to_pylist(), codecs.to_pylist()),
            pa.bool_(),
        )

    return checkpoint(
        _repartition_files(files_df, max_bytes).withColumn(
            "small", is_small("name", "size", detect_codec("name"))
        )
    )


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Read ``(path, content)`` for each ``(name, path)`` row. Archives are decompressed; a corrupt one fails the job."""
    return _read_files(
        files_df, lambda name, codec: b"".join(_read_chunks(name, codec))
    )


def read_first_lines(files_df: DataFrame, max_bytes: int) -> DataFrame:
    """Like ``read_whole_files``, but truncate ``content`` after the first line ending. Requires a ``size`` column.

    Uncompressed files are read no further. Archives are still fully decompressed to verify their trailing checksum.
    """

    def read_first_line(name: str, codec: str) -> bytes:
        chunks = _read_chunks(name, codec)
        line_chunks = []
        for chunk in chunks:
            if line_end := re.search(rb"[\r\n]", chunk):
                line_chunks.append(chunk[: line_end.end()])
                break
            line_chunks.append(chunk)
        if codec != NO_CODEC:
            deque(chunks, maxlen=0)
        return b"".join(line_chunks)

    return _read_files(_repartition_files(files_df, max_bytes), read_first_line)


def _repartition_files(files_df: DataFrame, max_bytes: int) -> DataFrame:
    """Repartition evenly across cores with bounded work per task, assuming up to about ``max_bytes`` read per file."""
    estimated_bytes = (
        files_df.agg(F.sum(least("size", lit(max_bytes)) + _OPEN_COST_BYTES)).first()[0]
        or 0
    )
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        n_cores * (1 + estimated_bytes // (n_cores * _BYTES_PER_TASK)), "name"
    )


def _read_files(
    files_df: DataFrame, read_content: Callable[[str, str], bytes]
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end, (name, codec) in enumerate(
                zip(batch["name"].to_pylist(), batch["codec"].to_pylist()), start=1
            ):
                contents.append(read_content(name, codec))
                n_bytes += len(contents[-1])
                if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield pa.record_batch(
                        {
                            "path": batch["path"][end - len(contents) : end],
                            "content": contents,
                        }
                    )
                    contents, n_bytes = [], 0

    return files_df.select(
        "name", "path", detect_codec("name").alias("codec")
    ).mapInArrow(read_partition, "path string, content binary")


def _walk_folders(folders_df: DataFrame, max_entries: int) -> DataFrame:
    """Recursively list each task's folders. Any left unvisited after ``max_entries`` are returned with a null ``size``."""

    def iter_entries(pending: deque[str]) -> Iterator[tuple[str, int | None]]:
        n_seen = 0
        while pending and n_seen < max_entries:
            for name, size in _entries(pending.popleft()):
                n_seen += 1
                if size is None:
                    pending.append(name)
                else:
                    yield name, size
        yield from ((name, None) for name in pending)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in batched(
                iter_entries(deque(batch["name"].to_pylist())), _NAMES_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*entries)), _ENTRY_SCHEMA)

    return folders_df.mapInArrow(walk_partition, "name string, size long")


def _entries(root: str) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for a file, or for a folder's non-hidden direct children. Subfolders have size ``None``."""
    path = root.removeprefix(DISK_SCHEME)
    try:
        entries = os.scandir(path)
    except NotADirectoryError:
        yield root, os.path.getsize(path)
        return
    with entries:
        for entry in entries:
            if not entry.name.startswith(("_", ".")):
                yield DISK_SCHEME + entry.path, (
                    None if entry.is_dir() else entry.stat().st_size
                )


def _read_chunks(name: str, codec: str) -> Iterator[bytes]:
    try:
        with open(name.removeprefix(DISK_SCHEME), "rb", buffering=0) as file:
            yield from decompress_chunks(
                iter(partial(file.read, _BYTES_PER_READ), b""), codec
            )
    except CORRUPTION_ERRORS as error:
        raise OSError(f"cannot read {name}: {error}") from None
