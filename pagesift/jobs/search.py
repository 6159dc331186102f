"""Search jobs that run over a crawl directory, for all saved keywords, or from saved hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagesift.functions.pairs import HITS_SEPARATOR
from pagesift.operators.ordering import get_last_row_per_group, with_rank
from pagesift.operators.saved_runs import (
    find_failed_runs,
    parse_hits,
    rank_runs,
    resolve_hits,
)
from pagesift.operators.search import (
    count_block_hits,
    aggregate_file_hits,
    count_line_hits,
    build_report_lines,
    deduplicate_by_link,
    with_score,
)
from pagesift.operators.standing import search_all
from pagesift.sources.filesystem import require_disjoint_paths
from pagesift.sources.saved_text import (
    read_pairs,
    require_well_formed,
    write_lines,
    write_pairs,
)
from pagesift.sources.tables import write_table
from pagesift.sources.text_files import (
    CrawlFiles,
    get_base_folder,
    qualify_path,
    with_file_links,
)
from pagesift.workspace import checkpoint


def search_directory(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    keyword: str | None,
    *,
    delimiter: str | None = None,
    max_line_bytes: int | None = None,
    report_folder: str | None = None,
    full_paths: bool = False,
) -> DataFrame:
    """Search a crawl directory, save each file's hits, and return the results deduplicated by link.

    The output folder must not overlap the input. It is overwritten with ``path:::///hits`` lines sorted by
    path. ``delimiter`` and ``max_line_bytes`` control which records are searched; a file's link is always its
    first line. If ``report_folder`` is given, the ranked report is written there. If ``full_paths`` is set,
    paths are fully qualified so that hits from different inputs can be distinguished.

    Returns ``(link, path, score, n_records, n_skipped)``; the last two count searched and skipped records.
    """
    require_disjoint_paths(
        spark, input_folder, output_folder, *([report_folder] if report_folder else [])
    )
    crawl = CrawlFiles(spark, input_folder, full_paths=full_paths)
    file_hits = checkpoint(search_files(crawl, keyword, delimiter, max_line_bytes))
    write_pairs(file_hits.select("path", "hits"), output_folder, HITS_SEPARATOR)
    results = deduplicate_by_link(
        with_score(file_hits, keyword).select(
            "link", "path", "score", "n_records", "n_skipped"
        )
    )
    if report_folder:
        results = checkpoint(results)
        write_report(results, report_folder)
    return results


def search_files(
    crawl: CrawlFiles,
    keyword: str | None,
    delimiter: str | None = None,
    max_line_bytes: int | None = None,
) -> DataFrame:
    """Return ``(path, link, hits, n_records, n_skipped)`` for each file with hits.

    Links are extracted in the same scan. A large file is reopened only if its first record does not yield its link.
    """
    file_hits = count_in_files(crawl, keyword, delimiter, max_line_bytes)
    if not (crawl.has_large_files() and (delimiter or max_line_bytes)):
        return file_hits
    file_hits = checkpoint(file_hits)
    missing_links = file_hits.filter("link IS NULL").drop("link")
    if missing_links.isEmpty():
        return file_hits
    return file_hits.filter("link IS NOT NULL").unionByName(
        with_file_links(missing_links, crawl.full_path(col("path")))
    )


def count_in_files(
    crawl: CrawlFiles,
    keyword: str | None,
    delimiter: str | None = None,
    max_line_bytes: int | None = None,
) -> DataFrame:
    """Count hits per file for ``search_files``. ``link`` is null if the scan cannot determine it."""
    blocks, split_records = crawl.load(delimiter, max_line_bytes)
    block_hits = count_block_hits(blocks, keyword, delimiter, max_line_bytes)
    return aggregate_file_hits(
        block_hits
        if split_records is None
        else block_hits.union(count_line_hits(split_records, keyword))
    )


def resolve_hit_links(
    spark: SparkSession, hits: str, input_folder: str | None = None
) -> DataFrame:
    """Return ``(path, hits, position, link)`` for saved ``hits``: a search's output folder or one of its files.

    ``input_folder`` is not needed for fully qualified paths. Only files referenced by the hits are opened.
    The job fails on a malformed line or a missing, corrupt or empty file.
    """
    path = (
        qualify_path(col("path"), get_base_folder(spark, input_folder).name)
        if input_folder
        else col("path")
    )
    return with_file_links(
        read_pairs(spark, hits, HITS_SEPARATOR, "path", "hits"), path
    )


def rank_hits(
    spark: SparkSession,
    input_folder: str,
    hits: str,
    keyword: str | None,
    *,
    report_folder: str | None = None,
) -> DataFrame:
    """Return ``(link, path, score)`` from ``resolve_hit_links`` without rerunning the search.

    Only the last saved line for each link is kept.
    """
    for source in (input_folder, hits) if report_folder else ():
        require_disjoint_paths(spark, source, report_folder)
    scored_hits = with_score(resolve_hit_links(spark, hits, input_folder), keyword)
    results = checkpoint(
        get_last_row_per_group(scored_hits, ["link"], ["position"]).select(
            "link", "path", "score"
        )
    )
    if report_folder:
        write_report(results, report_folder)
    return results


def write_report(results: DataFrame, report_folder: str) -> DataFrame:
    """Write a text report of ``(link, score)`` rows and return it as ``(position, line)``."""
    lines = build_report_lines(results)
    write_lines(lines.select("line"), report_folder)
    return lines


def write_saved_search_results(
    pages: DataFrame, keywords: DataFrame, output_folder: str
) -> DataFrame:
    """Write ``(keyword_id, link, path, score, rank)`` partitioned by keyword, and return the table.

    Rebalancing writes one file for a keyword with few results and spreads a skewed keyword across many tasks.
    """
    ranked_results = with_rank(search_all(pages, keywords), ["keyword_id"])
    return write_table(
        ranked_results.hint("rebalance", "keyword_id"),
        output_folder,
        partition_by=["keyword_id"],
    )


def load_hits(
    saved_hits: DataFrame,
    table_folder: str,
    quarantine_folder: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load saved search output into a typed table, quarantining malformed lines with their text and error.

    If ``strict`` is set, any malformed line fails the job before anything is written. Returns both valid and
    quarantined rows as ``(request_id, line_no, path, hits, error)``.
    """
    require_disjoint_paths(saved_hits.sparkSession, table_folder, quarantine_folder)
    parsed_hits = parse_hits(saved_hits)
    if strict:
        parsed_hits = checkpoint(require_well_formed(parsed_hits, col("error")))
    valid_rows = write_table(
        parsed_hits.filter("error IS NULL").select(
            "request_id", "line_no", "path", "hits"
        ),
        table_folder,
    )
    malformed_rows = parsed_hits.filter("error IS NOT NULL").select(
        "request_id", "line_no", "line", "error"
    )
    return valid_rows.unionByName(
        write_table(malformed_rows, quarantine_folder).drop("line"),
        allowMissingColumns=True,
    )


def rank_saved_hits(
    saved_hits: DataFrame, requests: DataFrame, pages: DataFrame, failures_folder: str
) -> DataFrame:
    """Rank the saved hits of previous searches and return ``(request_id, link, score, rank)``.

    A run with a malformed line or a missing page is not ranked. It is recorded in ``failures_folder`` with
    its first invalid line and the reason, and does not affect the other runs.
    """
    resolved_hits = checkpoint(resolve_hits(saved_hits, pages))
    return rank_runs(
        resolved_hits,
        write_table(find_failed_runs(resolved_hits), failures_folder),
        requests,
    )
