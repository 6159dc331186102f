"""Write results as sorted plain text and read them back.

Output is range-partitioned into as many files as its size requires, so reading the files in name order gives
globally sorted lines. Each write replaces the directory's contents, and ``_SUCCESS`` marks it as complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    when,
)

from pagesift.functions.pairs import format_pair, parse_pair
from pagesift.functions.text import BOM, BOM_BYTES
from pagesift.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    Location,
    escape_glob,
    is_complete,
    replacing,
)
from pagesift.sources.splits import record_position
from pagesift.workspace import checkpoint


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write a sorted single-column DataFrame as text. One file per partition keeps file names in sort order."""
    with replacing(lines.sparkSession, folder) as write_dir:
        lines.write.options(**SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=0).text(
            write_dir, compression="none"
        )


def write_pairs(pairs: DataFrame, folder: str, separator: str) -> None:
    """Write a ``(key, count)`` DataFrame as unquoted lines, sorted bytewise by key."""
    key_col, count_col = pairs.columns
    write_lines(
        pairs.orderBy(key_col).select(format_pair(key_col, count_col, separator)),
        folder,
    )


def read_saved_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a complete output directory or a single file as ``(position, line)``, numbered from 1 across files.

    Lines are numbered without being shuffled. Only one aggregated row per file split is broadcast.
    """
    if not (Location(spark, folder).is_file() or is_complete(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no complete output")
    raw_lines = spark.read.text(escape_glob(folder), lineSep="\n")
    lines = checkpoint(
        raw_lines.select(
            "_metadata.file_name", "_metadata.file_size", record_position(), "value"
        )
    )
    lines = lines.select("file_name", "file_size", "pos.*", "value")
    split_stats = lines.groupBy("file_name", "file_size", "block").agg(
        count("*").alias("n_lines"),
        F.max("seq").alias("last"),
        expr("sum(octet_length(value) + 1) AS n_bytes"),
    )
    offset = F.sum("n_lines").over(
        Window.orderBy(length("file_name"), "file_name", "block")
    ) - col("last")
    # A key may begin with a byte-order mark (BOM), which the reader strips at the start of a file.
    missing_bytes = col("file_size") - F.sum("n_bytes").over(
        Window.partitionBy("file_name")
    )
    stripped_bom_seq = when(
        (missing_bytes == BOM_BYTES) & (col("block") == 0), expr("last - n_lines + 1")
    )
    split_offsets = split_stats.select(
        "file_name", "block", offset.alias("offset"), stripped_bom_seq.alias("lost_bom")
    )
    line = concat_ws("", when(expr("seq = lost_bom"), BOM), "value")
    lines_with_offsets = lines.join(broadcast(split_offsets), ["file_name", "block"])
    return lines_with_offsets.select(
        expr("seq + offset AS position"), line.alias("line")
    )


def read_pairs(
    spark: SparkSession,
    folder: str,
    separator: str,
    key_col: str = "key",
    count_col: str = "count",
) -> DataFrame:
    """Read saved pairs as ``(key, count, position)``. A malformed line fails the read."""
    parsed_key, parsed_count, error = parse_pair("line", separator)
    lines = require_well_formed(read_saved_lines(spark, folder), error)
    return lines.select(
        parsed_key.alias(key_col), parsed_count.alias(count_col), "position"
    )


def require_well_formed(lines: DataFrame, error: Column) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails on the first ``line`` with a non-null ``error``."""
    message = concat_ws(": ", lit("malformed saved line"), error, "line")
    return lines.filter(assert_true(error.isNull(), message).isNull())
