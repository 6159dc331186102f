"""Schemas of the named queries' input tables, and helpers for reading and writing Parquet."""

from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagesift.operators.joins import quoted
from pagesift.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    Location,
    escape_glob,
    replacing,
)

SCHEMAS = {
    # A crawl directory, one row per file. Paths are unique and relative; content may be compressed.
    "crawl_files": "path string, modified_at timestamp, content binary",
    # A snapshot of whole pages. Paths are unique; all other columns are nullable.
    "crawl_pages": "path string, host string, fetched_at timestamp, content string",
    # Lines from a live crawl, which may be duplicated, late or missing. An unreadable line is null.
    "crawl_lines": "path string, line_no bigint, line string, read_at timestamp, arrived_at timestamp",
    # Change events (recrawls and deletes) since the snapshot, which may be duplicated or late.
    "crawl_changes": (
        "change_id bigint, path string, host string, deleted boolean, content string, "
        "changed_at timestamp, arrived_at timestamp"
    ),
    # Watched keywords. IDs are unique; keywords may be null, empty or duplicated.
    "watch_keywords": "keyword_id bigint, keyword string",
    # Search requests, which may be duplicated or late. Their arguments are not validated.
    "search_requests": (
        "request_id bigint, input_dir string, output_dir string, keyword string, "
        "requested_at timestamp, arrived_at timestamp"
    ),
    # Text output of earlier searches and word counts. Lines may be malformed, and count lines may be duplicated.
    "saved_hits": "request_id bigint, line_no bigint, line string",
    "saved_counts": "output_dir string, line_no bigint, line string",
    # Raters' relevance grades of pages for watched keywords, from 0 (irrelevant) to 3 (excellent); null if skipped.
    "relevance_labels": "label_id bigint, keyword_id bigint, path string, grade int",
    # Raw web pages and plain-text documents, each with a unique ID.
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
}

# Key columns that identify a row in each text-heavy table.
_ROW_KEYS = {
    "crawl_files": ["path"],
    "crawl_pages": ["path"],
    "crawl_lines": ["path", "line_no"],
    "crawl_changes": ["change_id"],
    "pages": ["page_id"],
    "documents": ["doc_id"],
}
_MIN_REPARTITION_BYTES = 2**19
_BYTES_PER_SPLIT = 2**22


def read_table(
    spark: SparkSession, tables_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet`` with its declared schema.

    A table stored as a single local file may have too few row groups to use all cores. Queries with expensive
    per-row work can set ``spread`` to repartition such a table first. The flag never shuffles other tables.
    """
    path = f"{tables_dir}/{table_name}.parquet"
    rows = read_parquet(spark, SCHEMAS[table_name], path)
    return (
        repartition_for_parallelism(rows, path, _ROW_KEYS[table_name])
        if spread
        else rows
    )


def repartition_for_parallelism(
    rows: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Repartition rows read from ``path`` if it is a single local file with too few row groups to use all cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, *keys)
        if _has_low_parallelism(Location(rows.sparkSession, path), n_cores)
        else rows
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write the rows as a Parquet table, replacing any existing one."""
    with replacing(rows.sparkSession, folder) as write_dir:
        rows.write.options(**SUCCESS_MARKER_OPTIONS, **options).parquet(
            write_dir, partitionBy=list(partition_by) or None
        )


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows with ``write_parquet`` and return a DataFrame that reads them back."""
    write_parquet(rows, folder, partition_by)
    return read_parquet(rows.sparkSession, rows.schema, folder).select(
        *map(quoted, rows.columns)
    )


def _has_low_parallelism(location: Location, n_cores: int) -> bool:
    if (
        not (location.is_local and location.is_file())
        or location.size() < _MIN_REPARTITION_BYTES
    ):
        return False
    filesystem, path = location.for_arrow()
    n_row_groups = pq.read_metadata(path, filesystem=filesystem).num_row_groups
    return min(n_row_groups, location.size() / _BYTES_PER_SPLIT) < n_cores / 2
