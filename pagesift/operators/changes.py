"""Apply a change log ``(change_id, path, host, deleted, content, changed_at)`` of recrawls and deletes to a snapshot.

Changes may be duplicated or arrive out of order. For each path, they are applied after the
snapshot row, ordered by ``changed_at`` and then ``change_id``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from pagesift.functions.text import count_hits, first_line, has_match
from pagesift.operators.joins import prefilter
from pagesift.operators.ordering import get_last_row_per_group
from pagesift.operators.running import (
    with_running_aggregates,
    max_preceding,
    min_following,
    sum_preceding,
)
from pagesift.operators.search import deduplicate_by_link, with_score
from pagesift.workspace import checkpoint

CHANGE_ORDER = ["changed_at", "change_id"]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each path."""
    return get_last_row_per_group(changes, ["path"], CHANGE_ORDER)


def changed_pages(pages: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the snapshot pages that were updated or deleted, and the latest version of each upserted page."""
    changed_paths = changes.select("path")
    superseded = prefilter(pages, changed_paths).join(
        changed_paths.distinct(), "path", "left_semi"
    )
    upserts = get_latest_changes(
        changes.select("path", "deleted", "content", *CHANGE_ORDER)
    ).filter("NOT deleted")
    return superseded.select("path", "content"), upserts.select("path", "content")


def results_as_of(
    pages: DataFrame, changes: DataFrame, keyword: str, as_of: datetime
) -> DataFrame:
    """Return point-in-time search results ``(link, path, score)``, applying changes up to and including ``as_of``.

    Hits are counted before selecting the latest version of each path, so page content is never shuffled.
    """
    hit_cols = first_line("content").alias("link"), count_hits(
        "content", keyword
    ).alias("hits")
    applied = changes.filter(col("changed_at") <= as_of).withColumn(
        "content", expr("if(deleted, NULL, content)")
    )
    snapshot = pages.filter(has_match("content", keyword)).select("path", *hit_cols)
    versions = applied.select("path", *hit_cols, *CHANGE_ORDER).unionByName(
        snapshot, allowMissingColumns=True
    )
    return deduplicate_by_link(
        with_score(get_latest_changes(versions).filter("hits > 0"), keyword).select(
            "link", "path", "score"
        )
    )


def hit_history(pages: DataFrame, changes: DataFrame, keyword: str) -> DataFrame:
    """Build an SCD Type 2 history of hit counts as ``(path, version, hits, valid_from, valid_to)``.

    ``hits`` is null while a page is deleted, and ``valid_to`` is null for its current version.
    """
    hits = count_hits("content", keyword)
    snapshot = pages.select(
        "path",
        hits.alias("hits"),
        expr("fetched_at AS valid_from"),
        expr("false AS changed"),
    )
    recrawls = changes.select(
        "path",
        when(~col("deleted"), hits).alias("hits"),
        expr("changed_at AS valid_from"),
        expr("true AS changed"),
        "change_id",
    )
    order_by = ["changed", "valid_from", "change_id"]
    states = checkpoint(
        snapshot.unionByName(recrawls.distinct(), allowMissingColumns=True)
    )
    states = with_running_aggregates(
        states, ["path"], order_by, previous=max_preceding(struct(*order_by, "hits"))
    )
    version_starts = states.filter(
        "previous IS NULL OR hits IS DISTINCT FROM previous.hits"
    ).drop("previous")
    versions = with_running_aggregates(
        version_starts,
        ["path"],
        order_by,
        earlier=sum_preceding(lit(1)),
        following=min_following(struct(*order_by)),
    )
    return versions.selectExpr(
        "path",
        "earlier + 1 AS version",
        "hits",
        "valid_from",
        "following.valid_from AS valid_to",
    )
