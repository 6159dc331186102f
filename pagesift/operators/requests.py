"""Operators for the search request log ``(request_id, input_dir, output_dir, keyword, requested_at)``.

The log may contain duplicate rows and grows without bound. Many requests share the same folder or keyword.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from pagesift.functions.paths import path_prefixes, normalize_folder, is_under_folder
from pagesift.functions.times import microseconds
from pagesift.operators.joins import lookup_join, prefilter
from pagesift.operators.matching import match_pages
from pagesift.operators.running import (
    with_running_aggregates,
    max_preceding,
    min_following,
    sum_preceding,
)
from pagesift.operators.search import top_result_agg, deduplicate_by_link, with_score
from pagesift.workspace import checkpoint

_SEARCH_KEY = ["scope", "keyword"]


def check_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(request_id, status, n_files)``: each request's validation status and input page count."""
    input_dir = normalize_folder("input_dir").alias("input")
    output_dir = normalize_folder("output_dir").alias("output")
    request_args = requests.select(
        "request_id", isnull("keyword").alias("no_keyword"), input_dir, output_dir
    ).distinct()
    prefixes = pages.select(explode(path_prefixes("path")).alias("input"))
    file_counts = (
        prefilter(prefixes, requests.select(input_dir)).groupBy("input").count()
    )
    status = (
        when(expr("no_keyword OR input IS NULL OR output IS NULL"), "missing_argument")
        .when(
            is_under_folder("input", "output") | is_under_folder("output", "input"),
            "overlap",
        )
        .when(isnull("count"), "input_not_found")
        .otherwise("ok")
    )
    requests_with_counts = lookup_join(
        request_args, checkpoint(file_counts), ["input"], "left"
    )
    return requests_with_counts.select(
        "request_id", status.alias("status"), zeroifnull("count").alias("n_files")
    )


def answer_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Search each request's input folder and return ``(request_id, n_links, top_link, top_score)``.

    Identical searches are deduplicated, and all searches share a single scan of the pages.
    """
    keyed_requests = _select_search_keys(requests, "request_id")
    matches = _match_pages_in_scope(pages.select("path", "content"), keyed_requests)
    results = deduplicate_by_link(
        with_score(matches, col("keyword")).drop("hits"), _SEARCH_KEY
    )
    summaries = results.groupBy(*_SEARCH_KEY).agg(
        count("*").alias("n_links"), top_result_agg().alias("top")
    )
    summaries = checkpoint(
        summaries.selectExpr(
            *_SEARCH_KEY, "n_links", "top.link AS top_link", "top.score AS top_score"
        )
    )
    request_summaries = lookup_join(
        keyed_requests.distinct(), summaries, _SEARCH_KEY, "left"
    )
    return request_summaries.select(
        "request_id", zeroifnull("n_links").alias("n_links"), "top_link", "top_score"
    )


def find_first_matches_after_requests(
    requests: DataFrame, changes: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Return ``(request_id, change_id, path, changed_at)`` for the first matching page crawled after each request.

    This is a forward as-of join with a tolerance of ``max_delay``. Each search's requests and matching changes
    are unioned and sorted by time, so the cost of a hot key is the sum of their row counts, not the product.
    """
    keyed_requests = _select_search_keys(requests, "request_id", "requested_at").dropna(
        subset=_SEARCH_KEY
    )
    upserts = changes.filter("NOT deleted").select(
        "change_id", "path", "changed_at", "content"
    )
    matches = _match_pages_in_scope(upserts, keyed_requests).select(
        *_SEARCH_KEY,
        col("changed_at").alias("at"),
        struct("changed_at", "change_id", "path").alias("change")
    )
    events = (
        keyed_requests.distinct()
        .withColumnRenamed("requested_at", "at")
        .unionByName(matches, allowMissingColumns=True)
    )
    # Nulls sort first, so a change with the same timestamp as a request precedes it and is not matched to it.
    order_by = ["at", "request_id", "change"]
    with_next_change = with_running_aggregates(
        checkpoint(events), _SEARCH_KEY, order_by, answer=min_following("change")
    )
    within_max_delay = unix_micros("answer.changed_at") - unix_micros(
        "at"
    ) <= microseconds(max_delay)
    matched_requests = with_next_change.filter(
        isnotnull("request_id") & within_max_delay
    )
    return matched_requests.select(
        "request_id", "answer.change_id", "answer.path", "answer.changed_at"
    )


def find_reusable_runs(
    requests: DataFrame, pages: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``(request_id, previous_id, n_updates, source_id)``: which earlier run, if any, each request can reuse.

    Each request gets a folder version (``clock``), the running count of updates under its folder. ``n_updates``
    is the version difference from the previous request for the same search. Requests with the same search and
    version reuse the run of the earliest one.
    """
    keyed_requests = (
        _select_search_keys(requests, "request_id", "requested_at")
        .dropna(subset=_SEARCH_KEY)
        .distinct()
    )
    distinct_changes = (
        changes.select("change_id", "path", "changed_at").distinct().drop("change_id")
    )
    updates = pages.select("path", "fetched_at").dropna().union(distinct_changes)
    scoped_updates = updates.select(
        explode(path_prefixes("path")).alias("scope"), col("fetched_at").alias("at")
    )
    update_counts = (
        prefilter(scoped_updates, keyed_requests.select("scope"))
        .groupBy("scope", "at")
        .count()
    )
    events = checkpoint(
        keyed_requests.withColumnRenamed("requested_at", "at").unionByName(
            update_counts, allowMissingColumns=True
        )
    )
    # Nulls sort first, so updates with the same timestamp as a request precede it.
    order_by = ["at", "request_id"]
    versioned = checkpoint(
        with_running_aggregates(
            events, ["scope"], order_by, clock=sum_preceding("count")
        ).dropna(subset="request_id")
    )
    earliest_at_latest_version = expr(
        "struct(clock, ~unix_micros(at) AS sooner, ~request_id AS smaller)"
    )
    previous_request = max_preceding(struct(*order_by, "clock"))
    source_run = max_preceding(earliest_at_latest_version)
    return with_running_aggregates(
        versioned, _SEARCH_KEY, order_by, previous=previous_request, run=source_run
    ).selectExpr(
        "request_id",
        "previous.request_id AS previous_id",
        "clock - previous.clock AS n_updates",
        "if(run.clock = clock, ~run.smaller, request_id) AS source_id",
    )


def _select_search_keys(requests: DataFrame, *extra_cols: str) -> DataFrame:
    return requests.select(
        normalize_folder("input_dir").alias("scope"), "keyword", *extra_cols
    )


def _match_pages_in_scope(pages: DataFrame, keyed_requests: DataFrame) -> DataFrame:
    searches = checkpoint(keyed_requests.select(*_SEARCH_KEY).dropna().distinct())
    return match_pages(pages.withColumn("scopes", path_prefixes("path")), searches)
