"""Parse and analyse the saved text output of earlier searches and word counts.

Saved hits have the schema ``(request_id, line_no, line)``, with one run per request. Saved counts have the schema
``(output_dir, line_no, line)`` and may contain duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    struct,
    when,
)

from pagesift.functions.pairs import (
    COUNTS_SEPARATOR,
    HITS_SEPARATOR,
    is_word_count,
    parse_pair,
)
from pagesift.functions.text import first_line
from pagesift.operators.joins import lookup_join, prefilter
from pagesift.operators.ordering import (
    get_first_row_per_group,
    get_last_row_per_group,
    with_rank,
)
from pagesift.operators.running import with_running_aggregates, max_preceding
from pagesift.operators.search import with_score
from pagesift.workspace import checkpoint

MISSING_PAGE = "missing_page"


def parse_hits(saved_hits: DataFrame) -> DataFrame:
    """Parse each line, adding ``path``, ``hits`` and ``error``. The first two are null exactly when ``error`` is set."""
    return saved_hits.withColumns(
        dict(zip(("path", "hits", "error"), parse_pair("line", HITS_SEPARATOR)))
    )


def resolve_hits(saved_hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse saved hits and add each page's ``link``. Missing or empty pages are also reported in ``error``."""
    parsed_hits = parse_hits(saved_hits)
    referenced_pages = prefilter(pages, parsed_hits.select("path")).filter(
        "content != ''"
    )
    links = checkpoint(
        referenced_pages.select("path", first_line("content").alias("link"))
    )
    hits_with_links = lookup_join(parsed_hits, links, ["path"], "left")
    return hits_with_links.withColumn(
        "error", coalesce("error", when(isnull("link"), MISSING_PAGE))
    )


def find_failed_runs(resolved_hits: DataFrame) -> DataFrame:
    """Return ``(request_id, line_no, error, line)`` for the first invalid line of each run with errors."""
    invalid_lines = resolved_hits.filter("error IS NOT NULL").select(
        "request_id", "line_no", "error", "line"
    )
    return get_first_row_per_group(invalid_lines, ["request_id"], ["line_no"])


def rank_runs(
    resolved_hits: DataFrame, failed_runs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, link, score, rank)`` for successful runs, keeping each run's last line per link."""
    valid_hits = lookup_join(
        resolved_hits, failed_runs.select("request_id"), ["request_id"], "left_anti"
    )
    hits_with_keywords = lookup_join(
        valid_hits,
        requests.select("request_id", "keyword").distinct(),
        ["request_id"],
        "left",
    )
    scored_hits = with_score(hits_with_keywords, col("keyword")).select(
        "request_id", "link", "line_no", "score"
    )
    return with_rank(
        get_last_row_per_group(scored_hits, ["request_id", "link"], ["line_no"]).drop(
            "line_no"
        ),
        ["request_id"],
    )


def diff_consecutive_runs(saved_hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare each run with the previous run of the same search.

    Return ``(request_id, path, previous_id, old_hits, new_hits, change)`` for each path whose hits differ.
    """
    search_key = ["keyword", "input_dir"]
    saved_ids = saved_hits.select("request_id").distinct()
    runs = (
        requests.dropna(subset=search_key)
        .select("request_id", "requested_at", *search_key)
        .distinct()
    )
    order_by = ["requested_at", "request_id"]
    runs = with_running_aggregates(
        runs.join(saved_ids, "request_id"),
        search_key,
        order_by,
        previous=max_preceding(struct(*order_by)),
    )
    reruns = runs.filter("previous IS NOT NULL").selectExpr(
        "request_id AS run", "previous.request_id AS previous_id"
    )
    run_pair_lookup = checkpoint(
        reruns.withColumn("request_id", explode(array("run", "previous_id")))
    )
    lines = lookup_join(
        parse_hits(saved_hits).filter("error IS NULL").drop("line"),
        run_pair_lookup,
        ["request_id"],
    )
    comparison = lines.groupBy("run", "path", "previous_id").agg(
        expr("max_by(hits, if(request_id = previous_id, line_no, NULL)) AS old_hits"),
        expr("max_by(hits, if(request_id = run, line_no, NULL)) AS new_hits"),
    )
    change_type = (
        when(isnull("old_hits"), "added")
        .when(isnull("new_hits"), "removed")
        .otherwise("changed")
    )
    diffs = comparison.filter("old_hits IS DISTINCT FROM new_hits")
    return diffs.withColumnRenamed("run", "request_id").withColumn(
        "change", change_type
    )


def find_malformed_count_lines(saved_counts: DataFrame) -> DataFrame:
    return saved_counts.filter(~is_word_count("line")).distinct()


def sum_saved_counts(saved_counts: DataFrame) -> DataFrame:
    """Return ``(word, n, n_outputs)``, aggregated over the well-formed lines of all outputs."""
    word, count, _ = parse_pair("line", COUNTS_SEPARATOR)
    valid_lines = saved_counts.filter(is_word_count("line")).distinct()
    counts_per_output = valid_lines.groupBy(word.alias("word"), "output_dir").agg(
        F.sum(count).alias("n")
    )
    return counts_per_output.groupBy("word").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_outputs")
    )
