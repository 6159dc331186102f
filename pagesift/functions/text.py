"""Column expressions for lines, words, links and keyword matches.

One leading byte-order mark is stripped from page content. Lines end at LF, CR or CRLF, and a trailing
terminator does not add an empty line. A page's first line is its link. Words are delimited by five ASCII
separators; case and punctuation are preserved. A keyword matches a line that contains it literally.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    contains,
    encode,
    flatten,
    get,
    greatest,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from pagesift.functions.arrays import let, map_runs, value_counts

Text = Column | str

BOM = "\ufeff"
BOM_BYTES = len(BOM.encode())

# Space, tab, LF, CR and form feed separate words. Vertical tabs and Unicode spaces do not.
WORD = r"[^ \t\n\r\f]+"
HREF = 'href="([^"]*)"'
_LINE = r"(?!\z)([^\r\n]*)(?:\r\n|[\r\n])?"
_LATIN_1 = "ISO-8859-1"
_REST_OF_LINE = r"[^\r\n]*"
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def as_column(text: Text) -> Column:
    return col(text) if isinstance(text, str) else text


def literal(keyword: str | None) -> Column:
    """Return a nullable string literal."""
    return lit(None).cast("string") if keyword is None else lit(keyword)


def has_bom(content: Text) -> Column:
    return startswith(content, lit(BOM))


def strip_bom(content: Text) -> Column:
    return when(has_bom(content), substr(content, lit(2))).otherwise(as_column(content))


def has_lines(content: Text) -> Column:
    return ~as_column(content).isin("", BOM)


def split_lines(content: Text, *, keep_ends: bool = False) -> Column:
    """Split a page into an array of lines."""
    return regexp_extract_all(strip_bom(content), lit(_LINE), 0 if keep_ends else 1)


def split_records(
    data: Text, delimiter: str | None = None, max_bytes: int | None = None
) -> Column:
    """Split file bytes into decoded records. Records of ``max_bytes`` or more, terminator included, become null."""
    if delimiter is None and max_bytes is None:
        return split_lines(decode(data))
    # Sizes are measured in raw bytes, so invalid UTF-8 is split as Latin-1, which has one character per byte.
    text = as_column(data).cast("string")
    latin1_text = regexp_replace(
        F.decode(data, _LATIN_1), r"\A" + BOM.encode().decode(_LATIN_1), ""
    )
    utf8_records = _split_records_by_delimiter(
        strip_bom(text), delimiter, max_bytes, octet_length
    )
    latin1_records = _split_records_by_delimiter(
        latin1_text,
        delimiter and delimiter.encode().decode(_LATIN_1),
        max_bytes,
        length,
    )
    decoded_records = transform(
        latin1_records, lambda record: decode(encode(record, _LATIN_1))
    )
    return when(is_valid_utf8(text), utf8_records).otherwise(decoded_records)


def line_sizes(content: Text) -> Column:
    """Return an array of line sizes in UTF-8 bytes, including terminators."""
    return transform(
        split_lines(content, keep_ends=True),
        lambda line: octet_length(line).cast("long"),
    )


def first_line(content: Text) -> Column:
    """Return the page's first line (its link) without scanning past the first line terminator."""
    return strip_bom(_before_line_end(content))


def words(text: Text) -> Column:
    """Split a line or keyword into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def page_words(content: Text) -> Column:
    return words(strip_bom(content))


def page_word_counts(content: Text) -> Column:
    """Return an array of ``(word, n)`` for the page's distinct words. Counting within the row avoids a shuffle."""
    return value_counts(page_words(content), "word")


def page_postings(content: Text) -> Column:
    """Return an array of ``(word, n, line_nos)`` for the page's distinct words, with line numbers ascending."""

    def line_occurrences(line: Column, index: Column) -> Column:
        return transform(
            words(line),
            lambda word: struct(
                word.alias("word"), (index + 1).cast("long").alias("at")
            ),
        )

    def build_posting(
        sorted_occurrences: Column, start: Column, size: Column
    ) -> Column:
        line_nos = array_distinct(
            F.slice(sorted_occurrences, start + 1, size)["at"]
        ).alias("line_nos")
        return struct(
            get(sorted_occurrences, start)["word"].alias("word"),
            size.cast("long").alias("n"),
            line_nos,
        )

    occurrences = flatten(transform(split_lines(content), line_occurrences))
    return map_runs(
        occurrences, key=lambda occurrence: occurrence["word"], summarize=build_posting
    )


def count_words(text: Text) -> Column:
    return _count_matches(text, WORD)


def is_word(text: Text) -> Column:
    """Check whether the text is exactly one word, with no surrounding separators."""
    return regexp_like(text, lit(rf"\A{WORD}\z"))


def has_match(content: Text, keyword: str | None) -> Column:
    """Check whether any line of the page contains the keyword, without splitting the page."""
    if not _is_single_line(keyword):
        return lit(False)
    if not keyword:
        return has_lines(content)
    return contains(
        strip_bom(content) if keyword.startswith(BOM) else content, lit(keyword)
    )


def count_hits(content: Text, keyword: str | None) -> Column:
    """Count the lines of the page that contain the keyword.

    Each match consumes the rest of its line, so a line is counted once and no array of lines is built.
    """
    if not _is_single_line(keyword):
        return lit(0).cast("long")
    return _count_matches(
        strip_bom(content), _escape_regex(keyword) + _REST_OF_LINE if keyword else _LINE
    )


def count_hits_per_row(content: Text, keyword: Text) -> Column:
    """Count matching lines like ``count_hits``, but read the keyword from a column."""
    matching_lines = F.filter(
        split_lines(content), lambda line: contains(line, keyword)
    )
    return coalesce(array_size(matching_lines), lit(0)).cast("long")


def count_whole_word_hits(content: Text, word: str) -> Column:
    """Count the lines containing ``word`` (ASCII case-insensitive) with no adjacent letter, mark or number."""
    if not word or not _is_single_line(word):
        raise ValueError(
            "a whole-word search needs a non-empty word without line breaks"
        )
    pattern = f"(?=(?i:{_escape_regex(word)})(?!{_WORD_CHARACTER}))(?<!{_WORD_CHARACTER}){_REST_OF_LINE}"
    # Java's lookbehind only steps by whole code points if a code point above U+FFFF appears later in the pattern.
    return _count_matches(content, pattern + "\U00010000{0}")


def snippet(line: Text, keyword: Text, margin: int) -> Column:
    """Extract the keyword's first occurrence in the line, with up to ``margin`` code points on each side."""
    match_pos = position(keyword, line)
    start = greatest(match_pos - margin, lit(1))
    return substr(line, start, match_pos - start + length(keyword) + margin)


def digest(text: Text) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use in equality comparisons."""
    return unhex(sha2(text, 256))


def decode(data: Text) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(as_column(data).cast("string"))


def _before_line_end(text: Text) -> Column:
    return substring_index(substring_index(text, "\n", 1), "\r", 1)


def _split_records_by_delimiter(
    text: Column,
    delimiter: str | None,
    max_bytes: int | None,
    byte_length: Callable[[Column], Column],
) -> Column:
    """Split text like ``split_records``, in one pass. ``byte_length`` returns the stored size of a substring."""

    def to_records(parts: Column) -> Column:
        n_terminated = array_size(parts) - 1

        def null_if_oversized(record: Column, index: Column) -> Column:
            terminator_bytes = when(
                index < n_terminated, byte_length(lit(delimiter))
            ).otherwise(0)
            return when(byte_length(record) + terminator_bytes < max_bytes, record)

        records = when(
            get(parts, n_terminated) == "", F.slice(parts, 1, n_terminated)
        ).otherwise(parts)
        return records if max_bytes is None else transform(records, null_if_oversized)

    if delimiter:
        return let(split(text, _escape_regex(delimiter)), to_records)
    lines_with_ends = regexp_extract_all(text, lit(_LINE), 0)
    return transform(
        lines_with_ends,
        lambda line: when(byte_length(line) < max_bytes, _before_line_end(line)),
    )


def _is_single_line(keyword: str | None) -> bool:
    return keyword is not None and "\n" not in keyword and "\r" not in keyword


def _escape_regex(keyword: str) -> str:
    """Return a Java regular expression that matches the keyword literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in keyword)


def _count_matches(text: Text, pattern: str) -> Column:
    return greatest(regexp_count(text, lit(pattern)), lit(0)).cast("long")
