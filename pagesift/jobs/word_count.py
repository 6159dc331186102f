"""Word-count jobs that run over a directory of text files or merge the output of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.pairs import COUNTS_SEPARATOR
from pagesift.operators.saved_runs import find_malformed_count_lines, sum_saved_counts
from pagesift.operators.words import tokenize, word_counts
from pagesift.sources.filesystem import require_disjoint_paths
from pagesift.sources.saved_text import write_pairs
from pagesift.sources.tables import write_parquet
from pagesift.sources.text_files import CrawlFiles, TextFiles
from pagesift.workspace import checkpoint


def count_directory(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Count the words in all files under a folder.

    The output folder must not overlap the input. It is overwritten with ``word<TAB>count`` lines sorted by word.
    """
    require_disjoint_paths(spark, input_folder, output_folder)
    write_pairs(
        count_files(CrawlFiles(spark, input_folder)), output_folder, COUNTS_SEPARATOR
    )


def count_files(files: TextFiles) -> DataFrame:
    """Return ``(word, n)``. One stage reads, decompresses, tokenizes and pre-aggregates before the shuffle."""
    return word_counts(tokenize(files.text()))


def merge_counts(
    saved_counts: DataFrame, output_folder: str, quarantine_folder: str
) -> DataFrame:
    """Sum saved word counts, write the totals in the same format, and return ``(word, n, n_outputs)``.

    Malformed lines are excluded and written to ``quarantine_folder`` with their source output and line number.
    """
    require_disjoint_paths(saved_counts.sparkSession, output_folder, quarantine_folder)
    totals = checkpoint(sum_saved_counts(saved_counts))
    write_parquet(find_malformed_count_lines(saved_counts), quarantine_folder)
    write_pairs(totals.select("word", "n"), output_folder, COUNTS_SEPARATOR)
    return totals
