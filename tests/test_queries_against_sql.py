"""Tests that every named query with a SQL equivalent returns the same results as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pagesift.plans.catalog import QUERIES, get_equivalent_sql
from pagesift.session import overridden
from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_DATA_LIMITS

WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]

# Queries that choose a different plan depending on the input size.
SIZE_DEPENDENT_QUERIES = [
    "bm25_search",
    "frequent_phrases",
    "grep_with_context",
    "page_hit_history",
    "page_key_terms",
    "phrase_search",
    "proximity_search",
    "rank_saved_hits_job",
    "recrawl_upsert",
    "refresh_inverted_index",
    "refresh_search_results",
    "refresh_word_counts",
    "reusable_searches",
    "saved_hits_diff",
    "search_report",
    "serve_search_requests",
    "shadowed_results",
    "spelling_suggestions",
    "stream_fresh_results",
    "stream_keyword_alerts",
    "stream_recrawl_search",
    "validate_search_requests",
    "word_rank_coverage",
]

CASES = [
    *((name, dataset) for dataset in ("sample", "awkward") for name in WITH_SQL),
    *((name, "large_data") for name in SIZE_DEPENDENT_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run comparisons concurrently in separate sessions, since a single small query leaves cores idle."""

    def compare(name: str, case: str) -> None:
        session = spark.newSession()
        tables_dir = sample_dir if case == "sample" else awkward_dir
        with overridden(session, LARGE_DATA_LIMITS if case == "large_data" else {}):
            assert_matches_sql(
                QUERIES[name](session, tables_dir), tables_dir, get_equivalent_sql(name)
            )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.nodeid: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "case"), CASES)
def test_query_matches_sql(request, comparisons, name, case):
    comparisons[request.node.nodeid].result()
