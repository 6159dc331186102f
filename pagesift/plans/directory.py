"""Jobs that run on a crawl directory. The directory is stored packed in ``crawl_files`` and is unpacked first."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.pairs import COUNTS_SEPARATOR
from pagesift.jobs.ingest import compact_pages, ingest_lines
from pagesift.jobs.search import search_directory
from pagesift.jobs.word_count import count_directory
from pagesift.operators.file_health import check_files
from pagesift.operators.ordering import with_rank
from pagesift.sources.packed_files import unpack_files
from pagesift.sources.saved_text import read_pairs
from pagesift.sources.tables import read_table
from pagesift.workspace import new_scratch_folder


def restore_crawl(spark: SparkSession, tables_dir: str) -> str:
    """Unpack ``crawl_files`` into a new folder and return its path."""
    return unpack_files(
        read_table(spark, tables_dir, "crawl_files", spread=True),
        new_scratch_folder(spark, "crawl"),
    )


def keyword_search_job(
    spark: SparkSession, tables_dir: str, keyword: str = "cat"
) -> DataFrame:
    """Search the files, write the hits and a report, and return the ranked page links."""
    hits_dir = new_scratch_folder(spark, "hits")
    report_dir = new_scratch_folder(spark, "report")
    results = search_directory(
        spark,
        restore_crawl(spark, tables_dir),
        hits_dir,
        keyword,
        report_folder=report_dir,
    )
    return with_rank(results.select("link", "score"))


def delimited_search_job(
    spark: SparkSession, tables_dir: str, keyword: str = "cat", delimiter: str = "</p>"
) -> DataFrame:
    """Search the files, scoring by matching delimited records (paragraphs by default) instead of lines."""
    crawl_dir = restore_crawl(spark, tables_dir)
    hits_dir = new_scratch_folder(spark, "hits")
    return search_directory(
        spark, crawl_dir, hits_dir, keyword, delimiter=delimiter
    ).drop("n_skipped")


def line_limit_search_job(
    spark: SparkSession,
    tables_dir: str,
    keyword: str = "cat",
    max_line_bytes: int = 100,
) -> DataFrame:
    """Search the files but skip long lines, such as minified pages and embedded data."""
    crawl_dir = restore_crawl(spark, tables_dir)
    hits_dir = new_scratch_folder(spark, "hits")
    return search_directory(
        spark, crawl_dir, hits_dir, keyword, max_line_bytes=max_line_bytes
    ).drop("n_records")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in the files, write the counts as sorted text, and read them back."""
    output_dir = new_scratch_folder(spark, "counts")
    count_directory(spark, restore_crawl(spark, tables_dir), output_dir)
    return read_pairs(spark, output_dir, COUNTS_SEPARATOR, "word", "n")


def ingest_crawl_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files into a table of numbered lines."""
    return ingest_lines(
        spark, restore_crawl(spark, tables_dir), new_scratch_folder(spark, "lines")
    )


def compact_crawl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the many small crawl files into a page table with a few large files."""
    return compact_pages(
        spark, restore_crawl(spark, tables_dir), new_scratch_folder(spark, "pages")
    )


def validate_crawl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which files are hidden, would cause a job to fail, or have no usable link."""
    return check_files(read_table(spark, tables_dir, "crawl_files"))
