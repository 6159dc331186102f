"""Path utilities backed by the Hadoop file system that Spark uses. Nothing in this module deletes data."""

import logging
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import combinations
from urllib.parse import quote

from py4j.java_gateway import set_field
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Force the writer to create a _SUCCESS marker, which may be disabled on the cluster.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_log = logging.getLogger(__name__)


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, name: str):
        if not name:
            raise ValueError("a path must not be empty")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(os.fspath(name))
        self._filesystem = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.name: str = self._filesystem.makeQualified(raw_path).toString()
        self._path = self._hadoop_path(self.name)

    @property
    def uri(self) -> str:
        return self._path.toUri().toString()

    @property
    def is_local(self) -> bool:
        return self.name.startswith("file:")

    def for_arrow(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path for this location. Hadoop settings do not carry over."""
        return FileSystem.from_uri(
            quote(self.behind_mounts().uri, safe="/:@%").replace("s3a://", "s3://", 1)
        )

    def parent(self) -> "Location":
        return Location(self._spark, self.name.rpartition("/")[0] + "/")

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def names(self) -> set[str]:
        """List the entry names in this directory with one file system request and one transfer from the JVM."""
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._filesystem.listStatus(self._path)
        )
        joined_paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return {path.rpartition("/")[2] for path in joined_paths.split("\0") if path}

    def names_descending(self, prefix: str) -> Iterator[str]:
        """Return the entry names starting with ``prefix`` in descending order, fetched lazily from the JVM."""
        statuses = self._filesystem.globStatus(
            self._hadoop_path(escape_glob(f"{self.name}/{prefix}") + "*")
        )
        return (status.getPath().getName() for status in reversed(statuses or ()))

    def matches(self) -> list["Location"]:
        """Expand this path as a glob and return the matching files and directories."""
        statuses = self._filesystem.globStatus(self._path) or ()
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def find(self, name_pattern: str) -> list[str]:
        """Recursively find files and directories whose base name matches, using ``hadoop fs -find``."""
        jvm = self._spark._jvm
        output = self._spark._jvm.java.io.ByteArrayOutputStream()
        command = jvm.org.apache.hadoop.fs.shell.find.Find()
        command.setConf(self._spark._jsparkSession.sessionState().newHadoopConf())
        set_field(command, "out", jvm.java.io.PrintStream(output, True, "UTF-8"))
        # The command can traverse names containing a colon, but its start path cannot include one.
        search_root = re.sub(r"(?<![:/])/[^/]*:.*", "/", self.name)
        arguments = self._spark.sparkContext._gateway.new_array(jvm.java.lang.String, 4)
        for index, argument in enumerate(
            [escape_glob(search_root), "-name", name_pattern, "-print0"]
        ):
            arguments[index] = argument
        command.run(arguments)
        matched_paths = (
            name.replace(":///", ":/", 1)
            for name in output.toString("UTF-8").split("\0")[:-1]
        )
        return [
            name
            for name in matched_paths
            if f"{name}/".startswith(self.name.rstrip("/") + "/")
        ]

    def rename(self, name: str) -> None:
        if not self._filesystem.rename(self._path, self._hadoop_path(name)):
            raise OSError(f"cannot rename {self.name} to {name}")

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or a descendant, including via mount points or symlinks."""
        has_prefix = f"{other.name}/".startswith(self.name.rstrip("/") + "/")
        return has_prefix or other._resolved().startswith(self._resolved())

    def _resolved(self) -> str:
        target = self.behind_mounts()
        name = (
            os.path.realpath(target.name.removeprefix("file:"))
            if target.is_local
            else target.name
        )
        return name.rstrip("/") + "/"

    def behind_mounts(self) -> "Location":
        """Resolve mount points to the underlying file system. Hadoop can only resolve paths that exist."""
        if self.is_local or self._path.isRoot():
            return self
        if self.exists():
            return Location(
                self._spark, self._filesystem.resolvePath(self._path).toString()
            )
        return Location(
            self._spark,
            f"{self.parent().behind_mounts().name.rstrip('/')}/{self._path.getName()}",
        )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return Location(spark, f"{folder}/_SUCCESS").exists()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", os.fspath(name))


def get_input_root(spark: SparkSession, name: str) -> Location:
    """Return the input path or, for a glob such as ``crawl/seg-*``, the directory above its first wildcard."""
    location = Location(spark, name)
    wildcard = re.search(r"/[^/]*[*?\[{]", location.name)
    return (
        location
        if location.exists() or not wildcard
        else Location(spark, location.name[: wildcard.start() + 1])
    )


def require_disjoint_paths(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise if any two paths overlap, since overwriting an output must never affect an input."""
    locations = [
        get_input_root(spark, input_path),
        *(Location(spark, path) for path in output_paths),
    ]
    for first, second in combinations(locations, 2):
        if first.holds(second) or second.holds(first):
            raise ValueError(f"{second.name} overlaps {first.name}")


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new directory to write to, whose contents replace ``folder`` when the ``with`` block exits.

    Existing output stays in place until the new output is complete. It is then kept as a hidden sibling
    backup, ``.<name>.replaced-<id>``, so a failed run or a mistyped output path never causes data loss.
    If the swap fails, the backup is restored. A warning is logged for each leftover directory.
    """
    target = Location(spark, folder)
    if not target.exists():
        yield target.name
        return
    parent, name = target.name.rsplit("/", 1)
    staging_dir, backup_dir = (
        f"{parent}/.{name}.{state}-{uuid.uuid4().hex[:12]}"
        for state in ("unfinished", "replaced")
    )
    try:
        yield staging_dir
        target.rename(backup_dir)
        Location(spark, staging_dir).rename(target.name)
    finally:
        if not target.exists() and Location(spark, backup_dir).exists():
            Location(spark, backup_dir).rename(target.name)
        for leftover_dir in (staging_dir, backup_dir):
            if Location(spark, leftover_dir).exists():
                _log.warning("%s is no longer used and can be removed", leftover_dir)
