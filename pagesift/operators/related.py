"""Suggest related search terms: words that occur in contexts similar to a keyword's.

Each word is represented by a vector of co-occurring words, weighted by shifted positive pointwise mutual information
(Levy and Goldberg, 2014). This needs only counts and joins, so no single machine has to hold the vocabulary.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
)

from pagesift.operators.joins import lookup_join, vocabulary_join
from pagesift.operators.ordering import get_top_n_per_group
from pagesift.workspace import checkpoint

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_LINK_OR_TAG_PATTERN = r"\A[^\r\n]*|<[^<>]*>"


def find_related_terms(
    pages: DataFrame,
    keywords: DataFrame,
    limit: int = 10,
    window_size: int = 3,
    min_count: int = 2,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return ``(keyword_id, keyword, position, term, similarity)`` for each keyword's top terms by cosine similarity.

    A multi-word keyword uses the sum of its word vectors. A keyword's own words are excluded, and a keyword
    that is too rare in the crawl produces no rows. The remaining parameters are passed to ``build_context_vectors``.
    """
    vectors = build_context_vectors(pages, window_size, min_count, min_lift)
    keyword_terms = keywords.select(
        "keyword_id",
        explode(array_distinct(_extract_terms(col("keyword")))).alias("term"),
    )
    keyword_vectors = lookup_join(vectors, keyword_terms, ["term"]).groupBy(
        "keyword_id", "context"
    )
    keyword_vectors = checkpoint(keyword_vectors.agg(F.sum("weight").alias("wanted")))
    dot_products = lookup_join(vectors, keyword_vectors, ["context"]).groupBy(
        "keyword_id", "term"
    )
    dot_products = dot_products.agg(expr("sum(weight * wanted) AS product"))
    term_norms = vectors.groupBy("term").agg(
        expr("sqrt(sum(weight * weight)) AS term_norm")
    )
    keyword_norms = keyword_vectors.groupBy("keyword_id").agg(
        expr("sqrt(sum(wanted * wanted)) AS keyword_norm")
    )
    candidates = dot_products.join(
        keyword_terms, ["keyword_id", "term"], "left_anti"
    ).join(term_norms, "term")
    top_terms = get_top_n_per_group(
        candidates,
        ["keyword_id"],
        [expr("-rint(1e9 * product / term_norm)"), "term"],
        limit,
    )
    similarity = "round(product / (term_norm * keyword_norm), 9) AS similarity"
    suggestions = top_terms.join(keyword_norms, "keyword_id").join(
        keywords, "keyword_id"
    )
    return suggestions.selectExpr(
        "keyword_id", "keyword", "position", "term", similarity
    )


def build_context_vectors(
    pages: DataFrame, window_size: int = 3, min_count: int = 2, min_lift: float = 3.0
) -> DataFrame:
    """Build sparse vectors ``(term, context, weight)`` from page text, excluding link lines and markup.

    A pair is kept if it co-occurs at least ``min_count`` times and more than ``min_lift`` times as often as
    expected by chance, which filters out stop words such as "the".
    """
    page_terms = pages.select(
        _extract_terms(regexp_replace("content", _LINK_OR_TAG_PATTERN, " ")).alias(
            "terms"
        )
    )
    term_positions = page_terms.select(
        "terms", posexplode_outer("terms").alias("place", "term")
    )
    right_context = explode(F.slice("terms", col("place") + 2, window_size)).alias(
        "context"
    )
    pairs = term_positions.select("term", right_context).filter("term != context")
    pair_counts = pairs.groupBy(
        least("term", "context").alias("a"), greatest("term", "context").alias("b")
    ).count()
    symmetric_counts = checkpoint(pair_counts).selectExpr(
        "stack(2, a, b, b, a) AS (term, context)", "count"
    )
    term_totals = checkpoint(
        symmetric_counts.groupBy("term").agg(F.sum("count").alias("total"))
    )
    frequent_pairs = symmetric_counts.filter(col("count") >= min_count)
    for key in ("term", "context"):
        frequent_pairs = vocabulary_join(
            frequent_pairs, term_totals.toDF(key, f"{key}_total"), [key], f"{key}_total"
        )
    lift = (
        expr("count / term_total / context_total")
        * term_totals.agg(F.sum("total")).scalar()
    )
    weight = (log(lift) - math.log(min_lift)).alias("weight")
    return checkpoint(
        frequent_pairs.select("term", "context", weight).filter("weight > 0")
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)
