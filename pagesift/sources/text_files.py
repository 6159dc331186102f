"""Recursively read a crawl directory of plain or compressed text files on any file system the session supports.

Only files and directories named ``_*`` or ``.*`` are skipped. Files ending in ``.gz``, ``.bz2`` or ``.deflate``
are decompressed. Invalid UTF-8 is replaced with U+FFFD. The input is a directory, a file or a glob such as
``crawl/seg-*``, and ``path`` is relative to its base directory. A missing input or an unreadable non-hidden file
fails the job, regardless of the file's size or whether the session is set to ignore corrupt files.

Spark lists and reads every file. A small file is read as one row and split into records by column expressions.
A large file goes through the text source, which splits plain and bzip2 files across tasks. Its raw bytes are passed
to ``blocks`` only when the text source would not return the exact records; see ``_can_use_text_source``.

On a disk with very many files, executors list the tree and read the small files, so the driver's file index holds
only the large ones; see ``disk_files``.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import cached_property, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode,
    raise_error,
    struct,
    substr,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from pagesift.functions.paths import (
    CODECS,
    NO_CODEC,
    detect_codec,
    is_hidden,
    qualified_name,
)
from pagesift.functions.text import (
    BOM,
    BOM_BYTES,
    decode,
    first_line,
    has_lines,
    split_records,
    strip_bom,
)
from pagesift.operators.joins import lookup_join
from pagesift.session import (
    BLOCK_BYTES,
    INDEXED_FILES,
    NAMES_PER_SCAN,
    SMALL_FILE_BYTES,
    get_shuffle_partitions,
)
from pagesift.sources.blocks import (
    assemble_blocks,
    get_piece_separator,
    find_valid_archives,
)
from pagesift.sources.bzip2_check import check_archives
from pagesift.sources.disk_files import (
    DISK_SCHEME,
    exceeds_driver_index_limit,
    list_files,
    read_first_lines,
    read_whole_files,
    classify_by_size,
    with_sizes,
)
from pagesift.sources.file_scans import FileScans
from pagesift.sources.filesystem import Location, escape_glob, get_input_root
from pagesift.workspace import checkpoint

SKIP_UNFINISHED_COPIES = "spark.pagesift.skipUnfinishedCopies"
# Suffix that the Hadoop shell adds to a file while copying it. Spark's file index excludes these files.
UNFINISHED_COPY_SUFFIX = "._COPYING_"

_ARCHIVE_EXTENSIONS = [extension.lstrip(".") for extension in CODECS]
# Extensions (case-insensitive) for which the text source would look up a compression codec.
_CODEC_EXTENSIONS = [
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "lzo",
    "lzo_deflate",
    "snappy",
    "zst",
    "zstd",
]
_NO_CODEC_EXTENSION = ""
# Scales down the small-file threshold for archives. Deflate expands at most 1032x, to about 8x the plain threshold.
_ARCHIVE_SIZE_DIVISOR = 128
_MIN_SPLIT_BYTES = 2**22
_MAX_BROADCAST_SPLITS = 2**21


def read_lines(
    spark: SparkSession,
    input_path: str,
    *,
    delimiter: str | None = None,
    max_line_bytes: int | None = None,
    full_paths: bool = False,
) -> DataFrame:
    """Read ``(path, pos, line)``, one row per record. ``pos`` orders the records within a file.

    Records end at the literal ``delimiter`` if given, and otherwise at LF, CR or CRLF. A record of at least
    ``max_line_bytes`` bytes, including its terminator, is skipped entirely.
    """
    blocks, large_file_records = CrawlFiles(
        spark, input_path, full_paths=full_paths
    ).load(delimiter, max_line_bytes)
    columns = "path", struct("block", "seq", "part").alias("pos"), "line"
    records = (
        _explode_records(blocks, delimiter, max_line_bytes)
        .withColumn("part", lit(0))
        .select(*columns)
    )
    if large_file_records is not None:
        records = records.union(large_file_records.select(*columns))
    return records.dropna(subset="line") if max_line_bytes else records


def read_numbered_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read ``(path, line_no, line)``, numbered from 1 within each file.

    Each task numbers the lines it reads, so the text is not shuffled. Only splittable files are read a
    second time, to compute the line offset of each split.
    """
    blocks, large_file_records = CrawlFiles(spark, input_path).load()
    lines = _explode_records(blocks).selectExpr(
        "path", "lines_before + seq AS line_no", "line"
    )
    if large_file_records is None:
        return lines
    line_counts = (
        large_file_records.filter("ending NOT IN ('gz', 'deflate')")
        .groupBy("path", "block")
        .count()
    )
    lines_before = F.sum("count").over(
        Window.partitionBy("path").orderBy("block")
    ) - col("count")
    split_offsets = line_counts.select(
        "path", "block", lines_before.alias("lines_before")
    ).filter("lines_before > 0")
    lines_with_offsets = _join_split_metadata(
        large_file_records, split_offsets, ["block"]
    )
    return lines.union(
        lines_with_offsets.selectExpr("path", "seq + coalesce(lines_before, 0)", "line")
    )


def read_pages(spark: SparkSession, input_path: str) -> DataFrame:
    """Read ``(path, content)``, one row per non-empty file. Each file must fit in a task's memory."""
    return (
        CrawlFiles(spark, input_path)
        .load_whole()
        .select("path", decode("content").alias("content"))
    )


def read_files_by_path(
    paths: DataFrame, reader: Callable[["TextFiles"], DataFrame]
) -> DataFrame:
    """Apply ``reader`` to the files in a column of fully qualified paths, and union the checkpointed results.

    No other file is listed or opened. A large set of paths on a shared disk stays on the executors that read the
    files. Otherwise Spark's data sources need the paths as a list, so they are scanned in batches of bounded size.
    """
    spark = paths.sparkSession
    files = checkpoint(paths.toDF("name").distinct())
    n_files, n_on_disk = files.agg(
        count("*"), count_if(col("name").rlike(f"^{DISK_SCHEME}/[^/]"))
    ).first()
    if n_files == n_on_disk > INDEXED_FILES.of(spark):
        visible_files = files.filter(
            ~is_hidden(substring_index("name", "/", -1))
        ).withColumn("path", col("name"))
        return checkpoint(
            reader(TextFiles(FileScans(spark, []), {}, with_sizes(visible_files)))
        )
    names = (name for (name,) in files.toLocalIterator())

    def read_batch(batch: Sequence[str]) -> DataFrame:
        unfinished_copies = [
            name for name in batch if name.endswith(UNFINISHED_COPY_SUFFIX)
        ]
        regular_files = [
            name for name in batch if not name.endswith(UNFINISHED_COPY_SUFFIX)
        ]
        return reader(
            TextFiles(
                FileScans(spark, regular_files),
                dict(zip(unfinished_copies, unfinished_copies)),
            )
        )

    dfs = [
        checkpoint(read_batch(batch))
        for batch in batched(names, NAMES_PER_SCAN.of(spark))
    ]
    return reduce(DataFrame.union, dfs) if dfs else read_batch([])


def with_file_links(df: DataFrame, full_path: Column) -> DataFrame:
    """Add ``link``, the first line of the file at each row's full path. A missing or empty file fails the job."""
    keyed_df = checkpoint(df.withColumn("_name", qualified_name(full_path)))
    links = read_files_by_path(keyed_df.select("_name"), TextFiles.links).toDF(
        "_name", "link"
    )
    link = coalesce("link", raise_error(concat(lit("no link in "), "_name")))
    return lookup_join(keyed_df, links, ["_name"], "left").select(
        *df.columns, link.alias("link")
    )


class _FileType(NamedTuple):
    """Size statistics for files with one of the ``_CODEC_EXTENSIONS``, or with none of them.

    Files of up to ``small_bytes`` are read as a single row.
    """

    ending: str
    small_bytes: int
    smallest: int
    largest: int
    total_bytes: int


class TextFiles:
    """Record reader for the files in ``scans`` and in ``unfinished_copies``, a map of qualified name to ``path``.

    If given, a ``listing`` of ``(name, size, path)`` on a shared disk replaces the scan roots.
    """

    def __init__(
        self,
        scans: FileScans,
        unfinished_copies: dict[str, str],
        listing: DataFrame | None = None,
    ):
        self._spark = scans.spark
        self._given_scans = scans
        self._unfinished_copies = unfinished_copies
        self._listing = listing

    def load(
        self, delimiter: str | None = None, max_bytes: int | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Load each file into exactly one of two DataFrames: blocks of complete records, or individual records.

        Blocks are ``(path, block, lines_before, whole, link, content)``, where ``whole`` marks a file's only block.
        Records are ``(path, ending, block, seq, part, link, line)``, where ``line`` is null if it reaches
        ``max_bytes``. They come from large files read by the text source, and are ``None`` if there are no such files.
        ``link`` is set in each file's first row. That row can be too short to determine the link only when a
        large file is read with a delimiter or a size limit.
        """
        if delimiter == "":
            raise ValueError("the record delimiter must not be empty")
        if max_bytes is not None and max_bytes < 1:
            raise ValueError("the line limit must be positive")
        text_source_types = [
            file_type
            for file_type in self._large_kinds
            if _can_use_text_source(file_type.ending, delimiter, max_bytes)
        ]
        blocks = [
            self._whole(
                [
                    file_type
                    for file_type in self._kinds
                    if file_type.smallest <= file_type.small_bytes
                ]
            )
        ]
        blocks += [
            self._in_sequence(file_type, delimiter, max_bytes)
            for file_type in self._large_kinds
            if file_type not in text_source_types
        ]
        return reduce(DataFrame.unionByName, blocks), (
            self._split(text_source_types, delimiter, max_bytes)
            if text_source_types
            else None
        )

    def load_whole(self) -> DataFrame:
        blocks = self._whole(
            [
                file_type._replace(small_bytes=file_type.largest)
                for file_type in self._kinds
            ]
        )
        return blocks.filter("length(content) > 0")

    def has_large_files(self) -> bool:
        return bool(self._large_kinds)

    def links(self) -> DataFrame:
        """Return ``(path, link)`` for each file with at least one line."""
        if self._listing is not None:
            return self._listed_links()
        dfs = [
            df.select("path", "link").dropna() for df in self.load() if df is not None
        ]
        return reduce(DataFrame.union, dfs)

    def text(self) -> DataFrame:
        """Return a ``line`` column with one or more complete lines per row, for jobs that ignore line boundaries."""
        blocks, large_file_records = self.load()
        text = blocks.select(strip_bom(decode("content")).alias("line"))
        return (
            text
            if large_file_records is None
            else text.union(large_file_records.select("line"))
        )

    def paths(self) -> DataFrame:
        """Return the ``path`` of every file, including empty and corrupt ones, without opening any."""
        if self._listing is not None:
            return self._listing.select("path")
        copy_paths = lit(list(self._unfinished_copies.values())).cast("array<string>")
        return (
            self._scans.names()
            .select("path")
            .union(self._spark.range(1, numPartitions=1).select(explode(copy_paths)))
        )

    def _listed_links(self) -> DataFrame:
        """Extract links with tasks that emit only first lines. Large archives use the scans, which can split bzip2."""
        small_bytes = SMALL_FILE_BYTES.of(self._spark)
        is_large_archive = (col("size") > small_bytes) & (
            detect_codec("name") != NO_CODEC
        )
        first_lines = read_first_lines(
            self._listing.filter(~is_large_archive), small_bytes
        )
        links = first_lines.select(
            "path", _extract_link("content").alias("link")
        ).dropna()
        large_archives = [
            name
            for (name,) in self._listing.filter(is_large_archive)
            .select("name")
            .collect()
        ]
        return (
            links.union(
                TextFiles(replace(self._given_scans, roots=large_archives), {}).links()
            )
            if large_archives
            else links
        )

    @cached_property
    def _sorted_out(self) -> DataFrame:
        """The listing with a ``small`` flag. Unfinished copies always count as small, since scans cannot read them."""
        small_bytes = SMALL_FILE_BYTES.of(self._spark)
        files = classify_by_size(
            self._listing, small_bytes, small_bytes // _ARCHIVE_SIZE_DIVISOR
        )
        return files.withColumn(
            "small", col("small") | col("name").endswith(UNFINISHED_COPY_SUFFIX)
        )

    @cached_property
    def _scans(self) -> FileScans:
        if self._listing is None:
            return self._given_scans
        large_files = self._sorted_out.filter("NOT small").select("name")
        return replace(
            self._given_scans, roots=[name for (name,) in large_files.collect()]
        )

    @cached_property
    def _kinds(self) -> list[_FileType]:
        """Aggregate the listing by file type so that empty scans can be skipped, and validate the archives."""
        if not self._scans.roots:
            return []
        file_sizes = self._scans.whole_files().select("ending", "size")
        combined_listings = file_sizes.unionByName(
            self._scans.names().select("ending"), allowMissingColumns=True
        )
        type_stats = combined_listings.groupBy(_detect_file_type()).agg(
            count_if(isnull("size")),
            count("size"),
            F.min("size"),
            F.max("size"),
            F.sum("size"),
        )
        return [
            _FileType(
                extension,
                self._verified_small_bytes(extension, n_listed, n_non_empty),
                *size_stats,
            )
            for extension, n_listed, n_non_empty, *size_stats in sorted(
                type_stats.collect()
            )
            if n_non_empty or extension in _ARCHIVE_EXTENSIONS
        ]

    @property
    def _large_kinds(self) -> list[_FileType]:
        return [
            file_type
            for file_type in self._kinds
            if file_type.largest > file_type.small_bytes
        ]

    def _verified_small_bytes(self, extension: str, n_listed: int, n_valid: int) -> int:
        """Return the small-file threshold for ``extension`` after validating its archives.

        Raises on corruption that the codecs would miss: an empty archive or an incomplete bzip2 file.
        """
        small_bytes = SMALL_FILE_BYTES.of(self._spark)
        if extension not in _ARCHIVE_EXTENSIONS:
            return small_bytes
        small_bytes //= _ARCHIVE_SIZE_DIVISOR
        if extension != "bz2":
            if n_valid < n_listed:
                self._require_among(extension, self._scans.whole_files())
            return small_bytes
        # A bzip2 file's size does not bound its decompressed size, but a single block expands to under 46 MB.
        single_block_threshold = expr(
            f"least(min(size - 1) FILTER (WHERE n_blocks > 1), {small_bytes})"
        )
        check_results = check_archives(self._scans)
        n_valid, small_bytes = check_results.agg(
            count_if("intact"), single_block_threshold
        ).first()
        if n_valid < n_listed:
            check_results = checkpoint(check_results)
            self._require_among(extension, check_results)
            self._require_unpacking(check_results.filter("NOT intact"))
        return small_bytes

    def _require_among(self, extension: str, scanned_files: DataFrame) -> None:
        """Raise if any listed archive with this extension is missing from ``scanned_files``."""
        missing_files = (
            self._scans.names()
            .filter(col("ending") == extension)
            .join(scanned_files.select("path"), "path", "left_anti")
        )
        path, n_missing = missing_files.agg(F.min("path"), count("*")).first()
        if n_missing:
            raise OSError(
                f"cannot read {path}: not a whole archive ({n_missing} such .{extension} files)"
            )

    def _require_unpacking(self, suspect_archives: DataFrame) -> None:
        """Decompress bzip2 files that failed the marker check, since a few are still valid. Raise if any is corrupt."""
        paths = (path for (path,) in suspect_archives.select("path").toLocalIterator())
        for batch in batched(paths, NAMES_PER_SCAN.of(self._spark)):
            chunks = self._scans.stored_in_sequence(
                col("path").isin(*batch), "bz2", get_piece_separator(b"")
            )
            if corrupt_paths := set(batch) - {
                path
                for (path,) in find_valid_archives(chunks, CODECS[".bz2"]).collect()
            }:
                raise OSError(
                    f"cannot read {min(corrupt_paths)}: a block of the archive is damaged"
                )

    def _whole(self, file_types: Sequence[_FileType]) -> DataFrame:
        archive_types = [
            file_type
            for file_type in file_types
            if file_type.ending in _ARCHIVE_EXTENSIONS
        ]
        dfs = (
            []
            if self._listing is None
            else [read_whole_files(self._sorted_out.filter("small"))]
        )
        if file_types or not dfs:
            dfs.append(
                self._scans.whole_files().filter(
                    _is_small(set(file_types) - set(archive_types))
                )
            )
        if archive_types:
            dfs.append(self._scans.whole_archives().filter(_is_small(archive_types)))
        if self._unfinished_copies:
            dfs.append(self._whole_copies())
        files = reduce(DataFrame.union, (df.select("path", "content") for df in dfs))
        files = files.withColumn("link", _extract_link("content"))
        return files.selectExpr(
            "path",
            "0L AS block",
            "0L AS lines_before",
            "true AS whole",
            "link",
            "content",
        )

    def _whole_copies(self) -> DataFrame:
        """Read unfinished copies, which DataFrame sources skip, with ``binaryFiles``. It takes comma-separated globs."""
        paths_by_name = self._unfinished_copies
        patterns = ",".join(
            escape_glob(name).replace(",", r"{\,}") for name in paths_by_name
        )
        files_rdd = self._spark.sparkContext.binaryFiles(patterns).map(
            lambda file: (paths_by_name[file[0]], file[1])
        )
        return self._spark.createDataFrame(files_rdd, "path string, content binary")

    def _split(
        self,
        file_types: Sequence[_FileType],
        delimiter: str | None,
        max_bytes: int | None,
    ) -> DataFrame:
        """Read large files with the text source. With a size limit, lines are split on LF only so CRs still count."""
        terminator = delimiter or max_bytes and "\n"
        bytes_per_core = (
            sum(file_type.total_bytes for file_type in file_types)
            // self._spark.sparkContext.defaultParallelism
        )
        split_bytes = max(bytes_per_core, _MIN_SPLIT_BYTES)
        raw_records = self._scans.splits(
            ~_is_small(file_types), terminator and terminator.encode(), split_bytes
        )
        # The text source already stripped the file's BOM, so prepend one to each record for the parsers to strip.
        value_with_bom = concat(lit(BOM), "value")
        is_first_record = expr("block = 0 AND seq = 1")
        has_link = (
            is_first_record & col("value").rlike(r"[\r\n]")
            if delimiter
            else is_first_record
        )
        columns = [
            "path",
            "ending",
            "block",
            "seq",
            when(has_link, first_line(decode(value_with_bom))).alias("link"),
        ]
        if not max_bytes:
            return raw_records.select(
                *columns, lit(0).alias("part"), decode("value").alias("line")
            )

        unterminated = _find_unterminated_pieces(
            raw_records, len(terminator.encode())
        ).withColumn("end", lit(""))
        raw_records = _join_split_metadata(
            raw_records, unterminated, ["block", "seq"]
        ).fillna({"end": terminator})
        records = array(
            when(
                octet_length("value") + octet_length("end") < max_bytes, decode("value")
            )
        )
        if not delimiter:
            cr_split_records = split_records(
                concat(value_with_bom, "end").cast("binary"), None, max_bytes
            )
            records = when(col("value").contains("\r"), cr_split_records).otherwise(
                records
            )
        raw_records = raw_records.select(*columns, records.alias("records"))
        return raw_records.select(
            "*", posexplode("records").alias("part", "line")
        ).drop("records")

    def _in_sequence(
        self, file_type: _FileType, delimiter: str | None, max_bytes: int | None
    ) -> DataFrame:
        """Split each file into blocks sequentially in one task, then repartition the blocks across the cluster."""
        terminator = (delimiter or "").encode()
        codec = CODECS.get(f".{file_type.ending}", NO_CODEC)
        chunks = self._scans.stored_in_sequence(
            ~_is_small([file_type]), file_type.ending, get_piece_separator(terminator)
        )
        blocks = assemble_blocks(
            chunks, codec, BLOCK_BYTES.of(self._spark), terminator, max_bytes
        )
        if file_type.largest > BLOCK_BYTES.of(self._spark):
            blocks = blocks.repartition(
                get_shuffle_partitions(self._spark), "path", "block"
            )
        return blocks.withColumn("link", _extract_link("opening")).drop("opening")


class CrawlFiles(TextFiles):
    """Reader for the non-hidden files under an input path. With ``full_paths``, each ``path`` is fully qualified."""

    def __init__(
        self, spark: SparkSession, input_path: str, *, full_paths: bool = False
    ):
        location = Location(spark, input_path)
        base_dir = get_base_folder(spark, input_path)
        matches = [location] if location.exists() else location.matches()
        if not matches:
            raise FileNotFoundError(f"nothing matches {location.name}")
        self._full_prefix = base_dir.name.rstrip("/") + "/"
        prefix = self._full_prefix if full_paths else ""
        roots = [root for root in matches if self._is_visible(root.name)]
        scans = FileScans(
            spark, [root.name for root in roots], base_dir.uri.rstrip("/") + "/", prefix
        )
        skip_copies = spark.conf.get(SKIP_UNFINISHED_COPIES, "false") == "true"
        if exceeds_driver_index_limit(spark, scans.roots):
            path = concat(lit(prefix), substr("name", lit(len(self._full_prefix) + 1)))
            files = list_files(spark, scans.roots).withColumn("path", path)
            super().__init__(
                scans,
                {},
                (
                    files.filter(~path.endswith(UNFINISHED_COPY_SUFFIX))
                    if skip_copies
                    else files
                ),
            )
        else:
            search_roots = () if skip_copies else roots
            copies = (
                name
                for root in search_roots
                for name in _unfinished_copies(spark, root)
                if self._is_visible(name)
            )
            super().__init__(
                scans,
                {
                    name: prefix + name.removeprefix(self._full_prefix)
                    for name in copies
                },
            )

    def full_path(self, path: Column) -> Column:
        return qualify_path(path, self._full_prefix)

    def _is_visible(self, name: str) -> bool:
        return not any(
            part.startswith(("_", "."))
            for part in name[len(self._full_prefix) :].split("/")
        )


def get_base_folder(spark: SparkSession, input_path: str) -> Location:
    """Return the directory that the input's file paths are relative to."""
    root = get_input_root(spark, input_path)
    if not root.exists():
        raise FileNotFoundError(f"input {root.name} does not exist")
    return root.parent() if root.is_file() else root


def qualify_path(path: Column, base_dir: str) -> Column:
    """Prefix ``path`` with the qualified ``base_dir``, unless it is already qualified with the same scheme."""
    scheme = base_dir.partition("/")[0] + "/"
    return when(path.startswith(scheme), path).otherwise(
        concat(lit(base_dir.rstrip("/") + "/"), path)
    )


def _unfinished_copies(spark: SparkSession, root: Location) -> list[str]:
    """Return the qualified names of unfinished copies under ``root``.

    If ``root`` is a mount of a disk with very many files, executors list them instead of the driver.
    """
    resolved_root = root.behind_mounts().name
    if not exceeds_driver_index_limit(spark, [resolved_root]):
        return root.find(f"*{UNFINISHED_COPY_SUFFIX}")
    copies = list_files(spark, [resolved_root]).filter(
        col("name").endswith(UNFINISHED_COPY_SUFFIX)
    )
    return [
        root.name.rstrip("/") + row.name.removeprefix(resolved_root.rstrip("/"))
        for row in copies.collect()
    ]


def _can_use_text_source(
    extension: str, delimiter: str | None, max_bytes: int | None
) -> bool:
    """Return whether Spark's text source yields the exact records of large files.

    It would try to decompress a plain file with an extension like ``.zst``. It matches a delimiter reliably only
    if the delimiter's first byte is not repeated. It also hides whether the last record has a terminator, which
    counts towards the size limit. That can only be inferred from the size of an uncompressed file, and only if
    the terminator differs in length from a BOM.
    """
    terminator = (delimiter or "\n").encode()
    if terminator[0] in terminator[1:] or terminator.startswith(BOM.encode()):
        return False
    return (
        extension == _NO_CODEC_EXTENSION and len(terminator) != BOM_BYTES
        if max_bytes
        else extension in (_NO_CODEC_EXTENSION, *_ARCHIVE_EXTENSIONS)
    )


def _find_unterminated_pieces(
    raw_records: DataFrame, terminator_bytes: int
) -> DataFrame:
    """Return ``(path, block, seq)`` of the last record of each uncompressed file with no trailing terminator."""
    n_bytes = F.sum(octet_length("value") + terminator_bytes).alias("n_bytes")
    split_stats = raw_records.groupBy("path", "size", "block").agg(
        n_bytes, count("*").alias("seq")
    )
    file_stats = split_stats.groupBy("path", "size").agg(
        expr("size - sum(n_bytes) AS unread"),
        expr("max(block) AS block"),
        expr("max_by(seq, block) AS seq"),
    )
    return file_stats.filter(~col("unread").isin(0, BOM_BYTES)).select(
        "path", "block", "seq"
    )


def _join_split_metadata(
    df: DataFrame, metadata: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join at most one metadata row per split. Paths are hashed so the splits of 100 TB fit in a broadcast."""
    metadata = checkpoint(metadata.withColumn("file", xxhash64("path")).drop("path"))
    hinted_metadata = (
        broadcast(metadata) if metadata.count() <= _MAX_BROADCAST_SPLITS else metadata
    )
    return (
        df.withColumn("file", xxhash64("path"))
        .join(hinted_metadata, ["file", *join_keys], "left")
        .drop("file")
    )


def _detect_file_type() -> Column:
    """Return the file's codec extension, or ``_NO_CODEC_EXTENSION`` if it has none.

    Uses a case-insensitive regex because the first ``lower`` in each JVM takes seconds to load Unicode case tables.
    """
    extension = col("ending")
    return when(
        extension.rlike(rf"(?i)\A(?:{'|'.join(_CODEC_EXTENSIONS)})\z"), extension
    ).otherwise(_NO_CODEC_EXTENSION)


def _is_small(file_types: Iterable[_FileType]) -> Column:
    """Check a file's size against its type's threshold. Null for other types, so they are neither small nor large."""
    thresholds = [
        lit(value)
        for file_type in sorted(file_types)
        for value in (file_type.ending, file_type.small_bytes)
    ]
    return col("size") <= try_element_at(
        create_map(*thresholds).cast("map<string, long>"), _detect_file_type()
    )


def _extract_link(content_col: str) -> Column:
    return when(
        has_lines(col(content_col).cast("string")),
        decode(first_line(col(content_col).cast("string"))),
    )


def _explode_records(
    blocks: DataFrame, delimiter: str | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Explode blocks into one row per ``line``, with ``seq`` as its 1-based position in the block."""
    records = blocks.select(
        "*", posexplode(split_records("content", delimiter, max_bytes))
    )
    return records.selectExpr(
        "path", "block", "lines_before", "pos + 1L AS seq", "col AS line"
    )
