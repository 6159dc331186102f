"""The text format of saved results: an unquoted key, a separator and a count on each line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    left,
    length,
    lit,
    regexp_like,
    substring_index,
    when,
)

from pagesift.functions.text import WORD, Text

# Key/count separators for saved hits, saved word counts and search reports.
HITS_SEPARATOR = ":::///"
COUNTS_SEPARATOR = "\t"
REPORT_SEPARATOR = " / "

NO_SEPARATOR = "no_separator"
BAD_COUNT = "bad_count"


def format_pair(key: Text, count: Text, separator: str) -> Column:
    return concat_ws(separator, key, count)


def parse_pair(line: Text, separator: str) -> tuple[Column, Column, Column]:
    """Parse a line into ``(key, count, error)``. Key and count are null if and only if the error is set.

    The line is split on the last separator, so the key may itself contain the separator.
    """
    count_text = substring_index(line, separator, -1)
    has_separator = contains(line, lit(separator))
    is_valid = has_separator & regexp_like(count_text, lit(r"\A[+-]?[0-9]{1,18}\z"))
    key = left(line, length(line) - length(count_text) - len(separator))
    error = when(is_valid, None).when(has_separator, BAD_COUNT).otherwise(NO_SEPARATOR)
    return when(is_valid, key), when(is_valid, count_text.try_cast("long")), error


def is_word_count(line: Text) -> Column:
    """Check whether the line is exactly a word, a tab and an unsigned count. Never returns null."""
    return coalesce(regexp_like(line, lit(rf"\A{WORD}\t[0-9]{{1,12}}\z")), lit(False))
