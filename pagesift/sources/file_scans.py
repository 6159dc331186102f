"""Spark file sources that read a crawl through the session's file systems and fail on corrupt or missing files.

Every scan has ``path``, ``ending`` (the file extension) and ``size`` columns. Filters on these are pushed down to
Spark's file index, so a scan never opens the files they exclude.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from pagesift.functions.paths import qualified_name
from pagesift.session import bind_to_session, create_isolated_session
from pagesift.sources.filesystem import Location

_READER_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    # Treat roots as literal paths rather than globs, and separators as raw bytes.
    "__globPaths__": "false",
    "encoding": "ISO-8859-1",
    # The default local file system looks for a sidecar checksum file, which fails for names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_OPEN_COST_BYTES = 2**16
_NO_SPLIT_BYTES = 2**42
_MAX_INT = 2**31 - 1
# The low 33 bits of the ID hold the zero-based row number within the partition.
_ROW_NUMBER_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1}) + 1"


@dataclass(frozen=True)
class FileScans:
    """Scans of the non-hidden files at or under ``roots``. ``path`` is ``prefix`` plus the name relative to ``base_uri``."""

    spark: SparkSession
    roots: Sequence[str]
    base_uri: str = ""
    prefix: str = ""

    def names(self) -> DataFrame:
        """Return ``(path, ending)`` directly from the file index, including the empty files that scans omit."""
        jvm = self.spark._jvm
        input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._binary._jdf.inputFiles()
        )
        uris_jdf = self.spark._jsparkSession.createDataset(
            input_files, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        return self._visible(
            DataFrame(uris_jdf, self.spark), qualified_name("value")
        ).drop("value")

    def whole_files(self) -> DataFrame:
        """Return one row per file, with its ``modificationTime`` and raw ``content``."""
        return self._binary

    def whole_archives(self) -> DataFrame:
        """Return one row per file, with ``content`` decompressed by the Hadoop codec for its extension."""
        files_df = self._scan(self._many_files_per_task, "text", wholetext="true")
        return files_df.withColumn("content", col("value").cast("binary")).drop("value")

    def splits(
        self, file_filter: Column, separator: bytes | None, split_bytes: int
    ) -> DataFrame:
        """Return one row per record ``value``, with ``block`` (split offset) and ``seq`` (1-based position in the split).

        Each split gets its own task, and split boundaries do not depend on cluster size.
        """
        options = {"lineSep": separator.decode("latin-1")} if separator else {}
        return _with_sequence_number(
            self._scan(self._one_split_per_task(split_bytes), "text", **options).filter(
                file_filter
            )
        )

    def stored_in_sequence(
        self, file_filter: Column, extension: str, separator: bytes
    ) -> DataFrame:
        """Read raw bytes, split on ``separator`` into ``value`` rows. Each task reads exactly one whole file."""
        no_split_settings = {"spark.sql.files.maxPartitionBytes": _NO_SPLIT_BYTES}
        session = self._one_split_per_task(_NO_SPLIT_BYTES, no_split_settings)
        return self._stored(session, f".{extension.lower()}", separator).filter(
            file_filter
        )

    def stored_in_parallel(self, extension: str, separator: bytes) -> DataFrame:
        """Like ``stored_in_sequence``, but split all files with ``extension`` across tasks, in ``block, seq`` order."""
        # Hadoop tries only the codec whose extension sorts closest to the file name. A dummy extension that sorts
        # after the real one but matches no file therefore disables codec detection, making the files splittable.
        fragments_df = self._stored(
            self._many_files_per_task, f"./\x01.{extension}", separator
        )
        return _with_sequence_number(fragments_df.filter(col("ending") == extension))

    @cached_property
    def _listed(self) -> DataFrame:
        return self._many_files_per_task.read.load(
            list(self.roots), "binaryFile", **_READER_OPTIONS
        )

    @cached_property
    def _binary(self) -> DataFrame:
        return self._scan(self._many_files_per_task, "binaryFile")

    def _stored(
        self, session: SparkSession, passthrough_extension: str, separator: bytes
    ) -> DataFrame:
        extension_option = getattr(self.spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
        options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            extension_option: passthrough_extension,
        }
        fragments_df = self._scan(
            session, "text", lineSep=separator.decode("latin-1"), **options
        )
        return fragments_df.withColumn("value", col("value").cast("binary"))

    def _scan(self, session: SparkSession, source: str, **options: str) -> DataFrame:
        """Build a scan that is partitioned using the settings of ``session``, regardless of which session runs it."""
        files_df = _load_with_file_index(
            self._listed, session.read.load([], source, **_READER_OPTIONS, **options)
        )
        metadata = col("_metadata")
        files_df = files_df.withColumns(
            {"size": metadata["file_size"], "block": metadata["file_block_start"]}
        )
        return bind_to_session(
            self.spark, self._visible(files_df, metadata["file_path"])
        )

    def _visible(self, files_df: DataFrame, uri: Column) -> DataFrame:
        """Add ``path`` and ``ending``, and filter out hidden names that Spark keeps, like ``_key=1`` and ``_metadata``."""
        # Slicing bytes is cheaper than counting characters. In a URI path, "+" is a literal rather than a space.
        encoded = substr(uri.cast("binary"), lit(len(self.base_uri.encode()) + 1)).cast(
            "string"
        )
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        path = concat(
            lit(self.prefix), when(encoded.contains("%"), decoded).otherwise(encoded)
        )
        if self.base_uri:
            files_df = files_df.filter(
                ~encoded.startswith("_") & ~encoded.contains("/_")
            )
        return files_df.withColumns(
            {"path": path, "ending": substring_index(uri, ".", -1)}
        )

    @cached_property
    def _many_files_per_task(self) -> SparkSession:
        return self._session({"spark.sql.files.openCostInBytes": _OPEN_COST_BYTES})

    def _one_split_per_task(
        self, split_bytes: int, settings: Mapping[str, int] | None = None
    ) -> SparkSession:
        """Create a session whose file open cost equals the split size, so Spark never packs two splits into a task."""
        partition_limits = dict.fromkeys(
            ["spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionNum"],
            _MAX_INT,
        )
        return self._session(
            {
                "spark.sql.files.openCostInBytes": split_bytes,
                **partition_limits,
                **(settings or {}),
            }
        )

    def _session(self, settings: Mapping[str, int]) -> SparkSession:
        """Create an isolated session with ``settings``, tuned for file listing.

        Wide directory trees are listed on executors, with a few tasks per core. Local disks are faster to list on
        the driver. So are mounted ones, where fetching block locations would spawn a process for each file.
        """
        discovery_prefix = "spark.sql.sources.parallelPartitionDiscovery"
        if self._is_on_local_disk:
            listing_settings = {
                f"{discovery_prefix}.threshold": _MAX_INT,
                "spark.sql.sources.ignoreDataLocality": "true",
            }
        else:
            listing_settings = {
                f"{discovery_prefix}.parallelism": 2
                * self.spark.sparkContext.defaultParallelism
            }
        return create_isolated_session(self.spark, {**listing_settings, **settings})

    @cached_property
    def _is_on_local_disk(self) -> bool:
        """Whether the roots are local. Checks only the first and last in sort order, as this only affects listing speed."""
        sampled_roots = {min(self.roots), max(self.roots)} if self.roots else ()
        return all(
            Location(self.spark, root).behind_mounts().is_local
            for root in sampled_roots
        )


def _load_with_file_index(indexed_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Load with the format and options of ``template_df``, reusing the file index of ``indexed_df`` to avoid relisting."""
    indexed, template = (
        df._jdf.queryExecution().analyzed().relation()
        for df in (indexed_df, template_df)
    )
    session = template_df.sparkSession
    relation_args = (
        template.partitionSchema(),
        template.dataSchema(),
        template.bucketSpec(),
        template.fileFormat(),
        template.options(),
    )
    relation = template.copy(indexed.location(), *relation_args, session._jsparkSession)
    return DataFrame(session._jsparkSession.baseRelationToDataFrame(relation), session)


def _with_sequence_number(df: DataFrame) -> DataFrame:
    return df.withColumn("seq", expr(_ROW_NUMBER_IN_PARTITION))
