"""Suggest the closest vocabulary word for each keyword that does not occur in the crawl.

Candidates come from equi-joins on blocking keys, never from a cross join. Segment keys are few, but match
each keyword to every word that shares a key. Wildcard patterns are many, but yield one word each. Patterns
are therefore used for dense blocks, and segment keys elsewhere. No word within two edits is missed.
"""

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein

from pagesift.functions.text import is_word
from pagesift.operators.joins import lookup_join, prefilter
from pagesift.operators.ordering import get_first_row_per_group
from pagesift.operators.words import frequency_sort_order
from pagesift.session import get_shuffle_partitions
from pagesift.workspace import checkpoint

MAX_DISTANCE = 2

_SHORT_WORD_LENGTH = 4
_NUM_SEGMENTS = 6
_LENGTH_DELTAS = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
_LENGTH_DELTA_PAIRS = [
    (first, second)
    for first, second in product(_LENGTH_DELTAS, _LENGTH_DELTAS)
    if abs(first) + abs(second) <= MAX_DISTANCE
]
# Words never contain spaces, so a space is a safe single-character wildcard.
_WILDCARD = " "


def suggest_spellings(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(keyword, n_requests, suggestion, distance)`` for each out-of-vocabulary single-word keyword.

    ``vocabulary`` has columns ``(word, n)``. The suggestion is the closest word by edit distance, with ties
    broken by highest frequency and then lexicographically. It is null if no word is within ``MAX_DISTANCE``.
    """
    vocabulary = checkpoint(vocabulary)
    request_counts = (
        requests.filter(is_word("keyword"))
        .groupBy("keyword")
        .agg(expr("count(DISTINCT request_id) n_requests"))
    )
    unknown_keywords = checkpoint(
        request_counts.join(vocabulary, expr("keyword = word"), "left_anti")
    )
    candidates = _generate_candidates(unknown_keywords.select("keyword"), vocabulary)
    matches = candidates.withColumn(
        "distance", levenshtein("keyword", "word", MAX_DISTANCE)
    ).filter("distance >= 0")
    best_matches = get_first_row_per_group(
        matches, ["keyword"], ["distance", *frequency_sort_order()]
    )
    return unknown_keywords.join(best_matches, "keyword", "left").selectExpr(
        "keyword", "n_requests", "word AS suggestion", "distance"
    )


def _generate_candidates(keywords: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(keyword, word, n)`` candidates, including each keyword's best match within ``MAX_DISTANCE``.

    Short words always use wildcard patterns. Longer words use them only for hot segment keys, where the
    keyword-word pairs would outnumber the patterns, as with serial numbers.
    """
    short_keywords = keywords.filter(
        length("keyword") <= _SHORT_WORD_LENGTH + MAX_DISTANCE
    )
    pattern_candidates = _get_best_word_per_pattern(
        short_keywords, vocabulary.filter(length("word") <= _SHORT_WORD_LENGTH)
    )
    keyword_keys = checkpoint(
        _with_segment_keys(keywords, "keyword", _LENGTH_DELTA_PAIRS).distinct()
    )
    word_keys = prefilter(
        _with_segment_keys(vocabulary, "word", [(0, 0)]), keyword_keys.select("key")
    )
    if not _find_hot_keys(keyword_keys).isEmpty():
        word_keys = checkpoint(word_keys)
        hot_keys = checkpoint(
            _find_hot_keys(keyword_keys).intersect(_find_hot_keys(word_keys))
        )
        hot_key_dfs = (
            lookup_join(df, hot_keys, ["key"]).drop("key", "size").distinct()
            for df in (keyword_keys, word_keys)
        )
        pattern_candidates = pattern_candidates.union(
            _get_best_word_per_pattern(*hot_key_dfs)
        )
        keyword_keys = checkpoint(
            lookup_join(keyword_keys, hot_keys, ["key"], "left_anti")
        )
    return pattern_candidates.union(
        lookup_join(word_keys, keyword_keys.drop("size"), ["key"]).select(
            "keyword", "word", "n"
        )
    )


def _find_hot_keys(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("key", "size").count().filter("count > pow(size, 2)").select("key")
    )


def _get_best_word_per_pattern(keywords: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each keyword to the most frequent word for each of its wildcard patterns.

    Word patterns mask up to two characters. Keyword patterns come from up to two edits, with a wildcard as
    any new character. All words that match a pattern are reachable with that same number of edits.
    """
    replace = (1, _WILDCARD)
    insert = (0, _WILDCARD)
    delete = (1, "")
    word_patterns = _with_patterns(vocabulary, "word", replace)
    keyword_patterns = checkpoint(
        _with_patterns(keywords, "keyword", replace, insert, delete).distinct()
    )
    best_words = checkpoint(
        get_first_row_per_group(
            prefilter(word_patterns, keyword_patterns.select("pattern")),
            ["pattern"],
            frequency_sort_order(),
        )
    )
    return lookup_join(keyword_patterns, best_words, ["pattern"]).select(
        "keyword", "word", "n"
    )


def _with_patterns(df: DataFrame, text_col: str, *edits: tuple[int, str]) -> DataFrame:
    """Add a ``pattern`` column, with one row for each result of applying up to two edits to ``text_col``.

    Each edit is a tuple of the number of characters removed and the text inserted. Edits are applied left
    to right. The input is repartitioned first, because each row explodes into hundreds.
    """
    edit_structs = ", ".join(
        f"struct({removed} AS removed, '{added}' AS added)" for removed, added in edits
    )
    edited = df.repartition(
        get_shuffle_partitions(df.sparkSession), text_col
    ).selectExpr("*", f"{text_col} AS so_far", "0 at")
    for _ in range(MAX_DISTANCE):
        with_edits = edited.selectExpr(
            "*", f"inline(array(struct(0 AS removed, '' AS added), {edit_structs}))"
        )
        max_position = "if(removed = 0 AND added = '', at, length(so_far) - removed)"
        with_positions = with_edits.filter(f"at <= {max_position}").withColumn(
            "at", expr(f"explode(sequence(at, {max_position}))")
        )
        edit_expr = (
            "left(so_far, at) || added || substr(so_far, at + removed + 1) AS so_far"
        )
        edited = with_positions.selectExpr(*df.columns, edit_expr, "at")
    return edited.selectExpr(*df.columns, "so_far AS pattern")


def _with_segment_keys(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Add ``size``, the word length, and ``key``, a hash of the length and four of the word's six segments.

    Two edits affect at most two segments, ``i`` and ``j``, so the others appear unchanged in the keyword.
    A keyword gets one key for each possible pair of length changes in those two segments.
    """
    omitted_segments = _explode_pairs(combinations(range(_NUM_SEGMENTS), 2)).alias(
        "i", "j"
    )
    variants = df.select("*", length(text_col).alias("size")).select(
        "*", _explode_pairs(length_deltas).alias("grown_i", "grown_j")
    )
    variants = variants.withColumn("size", expr("size - grown_i - grown_j")).filter(
        col("size") > _SHORT_WORD_LENGTH
    )
    offsets = {
        segment: f"CAST(size * ({segment}) DIV {_NUM_SEGMENTS} AS int)"
        for segment in ("i", "i + 1", "j", "j + 1")
    }
    prefix = f"left({text_col}, {offsets['i']})"
    middle = f"substr({text_col}, {offsets['i + 1']} + grown_i + 1, {offsets['j']} - {offsets['i + 1']})"
    suffix = f"right({text_col}, size - {offsets['j + 1']})"
    key_expr = f"xxhash64(size, i, j, {prefix}, {middle}, {suffix}) AS key"
    return variants.select("*", omitted_segments).selectExpr(
        *df.columns, "size", key_expr
    )


def _explode_pairs(pairs: Iterable[tuple[int, int]]) -> Column:
    return expr(f"inline(array({', '.join(f'struct{pair}' for pair in pairs)}))")
