"""Queries that each exercise one feature of the file reader on the crawl directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pagesift.functions.paths import detect_codec, path_depth
from pagesift.jobs.search import search_files
from pagesift.plans.directory import restore_crawl
from pagesift.sources.text_files import CrawlFiles, read_lines


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the lines of all non-hidden files, accepting LF, CR and CRLF line endings."""
    return scan_lines_with_path(spark, tables_dir).select("line")


def scan_lines_with_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read each line with its source file path."""
    return read_lines(spark, restore_crawl(spark, tables_dir)).drop("pos")


def scan_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the directory recursively and return each file's depth and line count."""
    line_counts = (
        scan_lines_with_path(spark, tables_dir)
        .groupBy("path")
        .agg(count("*").alias("n_lines"))
    )
    return line_counts.select("path", path_depth("path").alias("depth"), "n_lines")


def scan_custom_delimiter(
    spark: SparkSession, tables_dir: str, delimiter: str = "</p>"
) -> DataFrame:
    """Read records split on a literal delimiter instead of line endings."""
    return read_lines(
        spark, restore_crawl(spark, tables_dir), delimiter=delimiter
    ).drop("pos")


def scan_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read each line with its source file's compression codec."""
    return scan_lines_with_path(spark, tables_dir).select(
        "path", detect_codec("path").alias("codec"), "line"
    )


def scan_max_line_length(
    spark: SparkSession, tables_dir: str, max_line_bytes: int = 200
) -> DataFrame:
    """Read only the lines shorter than ``max_line_bytes``."""
    return read_lines(
        spark, restore_crawl(spark, tables_dir), max_line_bytes=max_line_bytes
    ).drop("pos")


def scan_strip_bom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each file's link (its first line, with any byte-order mark stripped) and line count."""
    files = search_files(CrawlFiles(spark, restore_crawl(spark, tables_dir)), "")
    return files.selectExpr("path", "link", "n_records AS n_lines")
