"""Queries over the saved text output of previous search and word count runs."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.jobs.search import load_hits, rank_saved_hits
from pagesift.jobs.word_count import merge_counts
from pagesift.operators.saved_runs import diff_consecutive_runs
from pagesift.plans import sql
from pagesift.sources.tables import read_table
from pagesift.workspace import new_scratch_folder


def load_saved_hits(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Load saved search output as typed rows, and quarantine the lines that would fail a strict read."""
    output_dir = new_scratch_folder(spark, "typed-hits")
    quarantine_dir = new_scratch_folder(spark, "bad-hits")
    return load_hits(
        read_table(spark, tables_dir, "saved_hits"),
        output_dir,
        quarantine_dir,
        strict=strict,
    )


LOAD_SAVED_HITS_SQL = """
    SELECT request_id, line_no, if(parts.hits != '', parts.path, NULL) AS path, try_cast(parts.hits AS bigint) AS hits,
           CASE WHEN parts.hits != '' THEN NULL WHEN contains(line, ':::///') THEN 'bad_count'
                ELSE 'no_separator' END AS error
    FROM (
        SELECT *, regexp_extract(line, '(?s)^(.*):::///([+-]?[0-9]{1,18})$', ['path', 'hits']) AS parts
        FROM saved_hits)"""


def rank_saved_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the saved hits of previous searches without rerunning the searches."""
    inputs = (
        read_table(spark, tables_dir, name)
        for name in ("saved_hits", "search_requests", "crawl_pages")
    )
    return rank_saved_hits(*inputs, new_scratch_folder(spark, "failed-runs"))


RANK_SAVED_HITS_JOB_SQL = f"""
    WITH sound AS (
        SELECT request_id, line_no, {sql.extract_link_sql("content")} AS link, hits + if(contains(keyword, path), 5, 0) AS score
        FROM ({LOAD_SAVED_HITS_SQL}) LEFT JOIN crawl_pages USING (path) LEFT JOIN {sql.REQUESTS} USING (request_id)
        QUALIFY bool_and(coalesce(content, '') != '') OVER (PARTITION BY request_id))
    SELECT *, rank() OVER (PARTITION BY request_id ORDER BY score DESC) AS rank
    FROM (SELECT request_id, link, arg_max(score, line_no) AS score FROM sound GROUP BY ALL)"""


def saved_hits_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pages that were added, removed or changed hit count since the previous run of the same search."""
    requests = read_table(spark, tables_dir, "search_requests")
    return diff_consecutive_runs(read_table(spark, tables_dir, "saved_hits"), requests)


SAVED_HITS_DIFF_SQL = f"""
    WITH hits AS (
        SELECT request_id AS run, path, arg_max(hits, line_no) AS hits
        FROM ({LOAD_SAVED_HITS_SQL}) WHERE error IS NULL GROUP BY ALL),
    reruns AS (
        SELECT request_id,
               lag(request_id) OVER (PARTITION BY keyword, input_dir ORDER BY requested_at, request_id) AS previous_id
        FROM {sql.REQUESTS} SEMI JOIN saved_hits USING (request_id)
        WHERE keyword IS NOT NULL AND input_dir IS NOT NULL QUALIFY previous_id IS NOT NULL)
    SELECT request_id, path, previous_id, old_hits, new_hits,
           CASE WHEN old_hits IS NULL THEN 'added' WHEN new_hits IS NULL THEN 'removed' ELSE 'changed' END AS change
    FROM (SELECT reruns.*, path, hits AS old_hits FROM reruns JOIN hits ON run = previous_id)
    FULL JOIN (SELECT reruns.*, path, hits AS new_hits FROM reruns JOIN hits ON run = request_id)
    USING (request_id, previous_id, path)
    WHERE old_hits IS DISTINCT FROM new_hits"""


def merge_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the outputs of multiple word count runs into totals without reading the source text."""
    output_dir = new_scratch_folder(spark, "total-counts")
    quarantine_dir = new_scratch_folder(spark, "bad-counts")
    return merge_counts(
        read_table(spark, tables_dir, "saved_counts"), output_dir, quarantine_dir
    )


MERGE_SAVED_COUNTS_SQL = r"""
    SELECT split_part(line, chr(9), 1) AS word, sum(split_part(line, chr(9), 2)::bigint)::bigint AS n,
           count(DISTINCT output_dir) AS n_outputs
    FROM (SELECT DISTINCT * FROM saved_counts WHERE regexp_full_match(line, '[^ \t\n\r\f]+\t[0-9]{1,12}'))
    GROUP BY word"""
