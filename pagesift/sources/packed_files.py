"""Pack a crawl directory into a ``(path, content)`` table with one row per file, and unpack it again."""

import os
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit, regexp_replace

from pagesift.functions.paths import is_hidden
from pagesift.sources.file_scans import FileScans
from pagesift.sources.filesystem import Location
from pagesift.sources.text_files import UNFINISHED_COPY_SUFFIX

_PACKED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"


def pack_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, modified_at, content)`` with the raw bytes of every file under ``folder``, even hidden ones.

    Spark's data sources skip hidden and empty files, so executors read just those through ``pyarrow.fs``.
    """
    location = Location(spark, folder)
    filesystem, root = location.for_arrow()
    scans, root = (
        FileScans(spark, [location.name], location.uri.rstrip("/") + "/"),
        root.rstrip("/") + "/",
    )
    scanned_files = scans.whole_files().selectExpr(
        "path", "modificationTime AS modified_at", "content"
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            entry = filesystem.get_file_info(root + path)
            entries = (
                [entry]
                if entry.is_file
                else filesystem.get_file_info(FileSelector(entry.path, recursive=True))
            )
            for file in (entry for entry in entries if entry.is_file):
                with filesystem.open_input_stream(
                    file.path, compression=None
                ) as stream:
                    yield pa.record_batch(
                        [[file.path.removeprefix(root)], [file.mtime], [stream.read()]],
                        _PACKED_SCHEMA,
                    )

    skipped_names = [
        name[len(location.name.rstrip("/")) + 1 :]
        for name in location.find(f"{{_*,.*,*{UNFINISHED_COPY_SUFFIX}}}")
    ]
    skipped_paths = spark.createDataFrame(
        pa.table({"path": pa.array(filter(None, skipped_names), pa.string())})
    )
    skipped_roots = skipped_paths.filter(
        ~is_hidden(regexp_replace("path", "[^/]*$", ""))
    )
    empty_files = (
        scans.names()
        .select("path")
        .join(scanned_files.select("path"), "path", "left_anti")
    )
    return scanned_files.union(
        skipped_roots.union(empty_files).mapInArrow(
            read_files, "path string, modified_at timestamp, content binary"
        )
    )


def unpack_files(files: DataFrame, folder: str) -> str:
    """Write each row's exact bytes to a file under ``folder`` and return ``folder``.

    Executors write the files. Each appears at its final path only once it is complete, so neither a retried
    task nor a stream watching the directory sees a partial file. A new local directory is staged under a
    hidden name and renamed once, which avoids a rename per file.
    """
    filesystem, root = Location(files.sparkSession, folder).for_arrow()
    is_staged = isinstance(filesystem, LocalFileSystem) and not os.path.lexists(root)
    write_dir = (
        posixpath.join(posixpath.dirname(root), f".unfinished-{uuid.uuid4().hex}")
        if is_staged
        else root
    )
    filesystem.create_dir(write_dir)

    def replace_file(file_path: str, content: bytes) -> None:
        temp_path = f"{posixpath.dirname(file_path)}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as output:
            output.write(content)
        filesystem.move(temp_path, file_path)

    def create_file(file_path: str, content: bytes) -> None:
        """Create the file. Replace an existing one, which may be partial or still open in another task attempt."""
        try:
            with open(file_path, "xb", buffering=0) as output:
                remaining = memoryview(content)
                while remaining:
                    remaining = remaining[output.write(remaining) :]
        except FileExistsError:
            replace_file(file_path, content)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_file = create_file if is_staged else replace_file
        for batch in batches:
            created_dirs = {write_dir}
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                file_path = f"{write_dir}/{path}"
                if (parent := file_path.rpartition("/")[0]) not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                write_file(file_path, content.as_py())
            yield batch.select(["path"])

    safe_path_check = assert_true(
        ~col("path").rlike(_UNSAFE_PATH_PATTERN),
        concat(lit("not a relative path: "), "path"),
    )
    written_paths = (
        files.filter(safe_path_check.isNull())
        .select("path", "content")
        .mapInArrow(write_files, "path string")
    )
    written_paths.write.format("noop").mode("append").save()
    if is_staged:
        filesystem.move(write_dir, root)
    return folder
