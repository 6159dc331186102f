"""Line-level search operators: context, boolean, proximity, phrase and regex search.

All take a feed of ``(path, line_no, line)``. Duplicate rows count once and null lines are treated as missing.
The feed may be heavily skewed toward one page, so no operator processes a whole page in a single task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
)

from pagesift.functions.arrays import value_counts
from pagesift.functions.text import count_words, words
from pagesift.operators.joins import lookup_join, prefilter
from pagesift.operators.running import (
    with_running_aggregates_by_page,
    max_preceding,
    min_following,
    sum_preceding,
)
from pagesift.operators.search import (
    deduplicate_lines,
    get_flagged_lines,
    filter_matching_lines,
    deduplicate_by_link,
)
from pagesift.workspace import checkpoint

_LINE_KEY = ["path", "line_no"]


def lines_with_context(feed: DataFrame, keyword: str, context: int = 2) -> DataFrame:
    """Return ``(path, line_no, line, is_match, block_start)`` for lines within ``context`` lines of a match.

    ``block_start`` is the first line number of each contiguous block of output lines. The candidate range
    includes one extra line before the context, so every block is preceded by a gap row that marks its start.
    """
    offsets = explode(sequence(lit(-context - 1), lit(context))).alias("step")
    match_offsets = filter_matching_lines(feed, keyword).select(*_LINE_KEY, offsets)
    candidates = checkpoint(
        match_offsets.groupBy("path", expr("line_no + step AS line_no")).agg(
            expr(f"bool_or(step >= {-context}) AS near"),
            expr("bool_or(step = 0) AS is_match"),
        )
    )
    lines = deduplicate_lines(
        prefilter(feed, candidates.filter("near").select(*_LINE_KEY))
    )
    context_lines = candidates.join(lines, _LINE_KEY, "left").selectExpr(
        *_LINE_KEY, "if(near, line, NULL) AS line", "is_match"
    )
    blocks = with_running_aggregates_by_page(
        context_lines, last_gap=max_preceding(expr("if(line IS NULL, line_no, NULL)"))
    )
    return blocks.filter("line IS NOT NULL").selectExpr(
        *context_lines.columns, "last_gap + 1 AS block_start"
    )


def boolean_results(
    feed: DataFrame, required: Sequence[str], excluded: Sequence[str] = ()
) -> DataFrame:
    """Return ``(link, path, score)`` for pages that contain all required keywords and no excluded keywords.

    The score is the number of lines that contain any required keyword.
    """
    if not required:
        raise ValueError("a boolean search needs a required keyword")
    required_flags = {
        f"wanted_{index}": _contains_keyword(keyword)
        for index, keyword in enumerate(required)
    }
    lines = get_flagged_lines(
        feed,
        unwanted=reduce(or_, map(_contains_keyword, excluded), lit(False)),
        **required_flags,
    )
    predicate = " AND ".join(
        [*(f"bool_or({flag})" for flag in required_flags), "NOT bool_or(unwanted)"]
    )
    pages = lines.groupBy("path").agg(
        F.max("link").alias("link"),
        count_if(expr(" OR ".join(required_flags))).alias("score"),
        expr(predicate).alias("qualifies"),
    )
    return deduplicate_by_link(
        pages.filter("qualifies AND link IS NOT NULL").select("link", "path", "score")
    )


def keyword_proximity(
    feed: DataFrame, first: str, second: str, max_distance: int = 3
) -> DataFrame:
    """Return ``(path, link, min_distance, near_hits)`` for pages that contain both keywords.

    ``near_hits`` counts the lines containing ``first`` within ``max_distance`` lines of one containing ``second``.
    Only the nearest preceding and following matches are checked, which avoids a self-join.
    """
    second_line_no = expr("if(has_second, line_no, NULL)")
    mentions = get_flagged_lines(
        feed, has_first=_contains_keyword(first), has_second=_contains_keyword(second)
    )
    mentions = with_running_aggregates_by_page(
        mentions,
        above=max_preceding(second_line_no),
        below=min_following(second_line_no),
    )
    distance = expr(
        "if(has_first, if(has_second, 0, least(line_no - above, below - line_no)), NULL)"
    )
    pages = mentions.groupBy("path").agg(
        F.max("link").alias("link"),
        F.min(distance).alias("min_distance"),
        count_if(distance <= max_distance).alias("near_hits"),
    )
    return pages.filter("min_distance IS NOT NULL")


def count_phrase_occurrences(feed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword_id, path, n, first_line_no)`` for multi-word keywords, matching across line breaks.

    Each token is assigned its position within the page. A token matching offset ``k`` of a phrase implies a
    candidate start ``k`` positions earlier, and a candidate matched at every offset is an occurrence.
    Line text is dropped after the scan: only word counts and token matches are shuffled.
    """
    phrases = keywords.select(
        "keyword_id", "keyword", count_words("keyword").alias("length")
    ).filter("length >= 2")
    phrase_words = phrases.select(
        "keyword_id", "length", posexplode(words("keyword")).alias("offset", "word")
    )
    word_counts = feed.select(
        *_LINE_KEY, count_words("line").alias("n_words")
    ).distinct()
    line_offsets = with_running_aggregates_by_page(
        word_counts, words_before=sum_preceding("n_words")
    )
    tokens = feed.select(*_LINE_KEY, posexplode(words("line")).alias("in_line", "word"))
    token_matches = (
        lookup_join(tokens, phrase_words, ["word"])
        .drop("word")
        .distinct()
        .join(line_offsets, _LINE_KEY)
    )
    candidates = token_matches.groupBy(
        "keyword_id", "path", "length", expr("words_before + in_line - offset")
    ).agg(count("*").alias("votes"), F.min("line_no").alias("line_no"))
    occurrences = candidates.filter("votes = length").groupBy("keyword_id", "path")
    return occurrences.agg(
        count("*").alias("n"), F.min("line_no").alias("first_line_no")
    )


def count_pattern_matches(feed: DataFrame, pattern: str) -> DataFrame:
    """Return ``(matched, n, n_lines, n_pages)`` for each distinct string matched by a Java regular expression."""
    matches = value_counts(regexp_extract_all("line", lit(pattern), 0), "matched")
    lines = feed.select(*_LINE_KEY, inline(matches)).distinct()
    pages = lines.groupBy("matched", "path").agg(
        F.sum("n").alias("n"), count("*").alias("n_lines")
    )
    return pages.groupBy("matched").agg(
        F.sum("n").alias("n"),
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_pages"),
    )


def _contains_keyword(keyword: str) -> Column:
    return contains("line", lit(keyword))
