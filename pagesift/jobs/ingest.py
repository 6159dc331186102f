"""Load a crawl directory into tables, so downstream jobs do not have to open one file per page."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.crawl import normalized_pages
from pagesift.sources.filesystem import require_disjoint_paths
from pagesift.sources.tables import write_table
from pagesift.sources.text_files import read_numbered_lines, read_pages


def ingest_lines(
    spark: SparkSession, input_folder: str, table_folder: str
) -> DataFrame:
    """Overwrite the table with ``(path, line_no, line)`` rows from the input files and return it."""
    require_disjoint_paths(spark, input_folder, table_folder)
    return write_table(read_numbered_lines(spark, input_folder), table_folder)


def compact_pages(
    spark: SparkSession, input_folder: str, table_folder: str
) -> DataFrame:
    """Overwrite the table with ``(path, link, n_lines, content)`` rows from the input files and return it.

    A rebalance shuffle sizes the output files by data volume, however small the input files are.
    """
    require_disjoint_paths(spark, input_folder, table_folder)
    return write_table(
        normalized_pages(read_pages(spark, input_folder)).hint("rebalance"),
        table_folder,
    )
