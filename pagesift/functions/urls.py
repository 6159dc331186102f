"""Strict RFC 3986 reference resolution. URLs are not validated, trimmed or normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    startswith,
    substring_index,
    when,
)

from pagesift.functions.arrays import let
from pagesift.functions.text import Text

# RFC 3986 Appendix B, for URLs without a fragment. Each group includes its delimiter, so a missing part is empty.
_URL_PARTS_PATTERN = r"(?s)\A([^:/?]+:|)(//[^/?]*|)([^?]*)(.*)"
_SCHEME, _AUTHORITY, _PATH, _QUERY = range(1, 5)
_DOT_SEGMENT = r"(?:\A|/)\.\.?(?:/|\z)"


def is_http_url(text: Text) -> Column:
    return startswith(text, lit("http://")) | startswith(text, lit("https://"))


def strip_fragment(url: Text) -> Column:
    return substring_index(url, "#", 1)


def references(content: Text) -> Column:
    """Extract an array of ``href="..."`` values. The closing double quote must be on the same line."""
    return regexp_extract_all(content, lit(r'href="([^"\r\n]*)"'), 1)


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve a reference against the page URL ``base``, dropping any fragment."""
    reference, base = strip_fragment(reference), strip_fragment(base)
    scheme, authority, path, query = (
        regexp_extract(reference, _URL_PARTS_PATTERN, part)
        for part in range(_SCHEME, _QUERY + 1)
    )

    def get_base_part(part: int) -> Column:
        return regexp_extract(base, _URL_PARTS_PATTERN, part)

    origin = when(scheme != "", concat(scheme, authority)).otherwise(
        concat(
            get_base_part(_SCHEME),
            when(authority != "", authority).otherwise(get_base_part(_AUTHORITY)),
        )
    )
    base_folder = concat(regexp_extract(get_base_part(_PATH), "(?s)(.*)/", 1), lit("/"))
    merged_path = when((scheme != "") | reference.startswith("/"), path).otherwise(
        concat(base_folder, path)
    )
    return (
        when(is_http_url(reference) & ~reference.contains("/."), reference)
        .when(reference == "", base)
        .when(
            reference.startswith("?"), concat(substring_index(base, "?", 1), reference)
        )
        .otherwise(concat(origin, let(merged_path, _remove_dot_segments), query))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(array_append(acc, segment))
        )

    # A trailing dot segment denotes a folder, so add a slash. Leading dot segments have no parent, so drop them.
    normalized_path = regexp_replace(
        regexp_replace(path, r"(?:\A|/)\.\.?\z", "$0/"), r"\A(?:\.\.?/)++", ""
    )
    segments = regexp_extract_all(normalized_path, lit("/?[^/]*"), 0)
    empty_array = array().cast("array<string>")
    return when(
        path.rlike(_DOT_SEGMENT),
        concat_ws("", aggregate(segments, empty_array, apply_segment)),
    ).otherwise(path)
