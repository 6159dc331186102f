"""Verify that bzip2 files are complete, in parallel and without decompressing them.

Hadoop's codec locates each block by searching for its marker, which makes the files splittable. It verifies the
checksum of every block it finds, but silently ignores blocks with a corrupt marker and a missing end of stream.
However, each stream ends with a combined checksum of its blocks' checksums. So no marker is missing if and only if
the checksums of the detected blocks combine to match the stream checksum.

Markers can start at any bit offset, so the hex-encoded raw bytes are searched at all four bit shifts within a digit.
Combining checksums is associative, so each split is pre-aggregated and contributes one row to the per-file result.
"""

from pyspark.sql import DataFrame

from pagesift.sources.file_scans import FileScans

# The 48-bit start-of-block and end-of-stream markers. Each is followed by a 32-bit checksum.
_BLOCK_MARK = 0x314159265359
_END_MARK = 0x177245385090
# A stream starts with "BZh", a digit and a marker.
_HEADER_PATTERN = "425A683[1-9]"
_STREAM_START_PATTERN = f"{_HEADER_PATTERN}(?:{_BLOCK_MARK:X}|{_END_MARK:X})"
# Splits compressed bytes into rows of 64 KiB on average. It can occur in a checksum, but never in a marker's digits.
_SEPARATOR = b"\xfe\xff"
# The number of hex digits covering a marker, its checksum, padding and the start of the next stream.
_CONTEXT_DIGITS = 42
_SEPARATOR_HEX = _SEPARATOR.hex().upper()
_LOOKAHEAD_FRAME = (
    f"ROWS BETWEEN 1 FOLLOWING AND {_CONTEXT_DIGITS // len(_SEPARATOR_HEX)} FOLLOWING"
)
_BIT_SHIFTS = range(4)
_SHIFTED_MARKER_DIGITS = [
    f"{marker >> shift:012X}"[1:]
    for marker in (_BLOCK_MARK, _END_MARK)
    for shift in _BIT_SHIFTS
]
# Sort order of a split's entries: leading stream, fully contained streams, trailing stream, truncated markers.
_ENTERED, _INSIDE, _LEFT, _CUT = range(4)


def check_archives(scans: FileScans) -> DataFrame:
    """Return ``(path, size, n_blocks, intact)`` for each ``.bz2`` file with a valid header and end-of-stream marker.

    A file is ``intact`` if every stream has all of its blocks. Otherwise it is either corrupt, or its compressed
    data contains a false-positive marker that was counted as a block. Only decompression can distinguish the two.
    """
    file_window = "PARTITION BY path ORDER BY block"
    query = f"""
        WITH gapped AS (
            -- Only the size of the file tells whether a separator follows its last split.
            SELECT *, if(sum(n_bytes) OVER ({file_window}) <= size, '{_SEPARATOR_HEX}', '') AS gap FROM {{splits}}),
        continued AS (
            SELECT *, concat_ws('', gap, collect_list(head || gap) OVER ({file_window} {_LOOKAHEAD_FRAME})) AS beyond,
                   first(head) OVER ({file_window}) AS opening
            FROM gapped),
        candidates AS (
            SELECT path, size, block, beyond, inline(entries) FROM continued WHERE opening RLIKE '^{_STREAM_START_PATTERN}'),
        marks AS (
            SELECT path, size, block, place, coalesce(mark, struct(closes, n_blocks, checksum)) AS mark
            FROM ({_with_markers("candidates")})
            WHERE coalesce(mark.closes, closes) IS NOT NULL)
        SELECT path, size, sum(n_blocks) AS n_blocks, every(checksum = 0) AS intact
        FROM ({_aggregate_streams("marks", "PARTITION BY path ORDER BY block, place", "path, size")})
        GROUP BY path, size
        HAVING every(closes)"""
    return scans.spark.sql(query, splits=summarize_splits(scans))


def summarize_splits(scans: FileScans) -> DataFrame:
    """Return ``(path, size, block, head, n_bytes, entries)`` per split. Only excerpts of each fragment are shuffled.

    An entry holds either the aggregate of consecutive markers, or the digits (``found``) of a marker that cannot be
    parsed without the next split.
    """
    split_window = "PARTITION BY path, block ORDER BY seq"
    split_columns = "path, size, block, head, n_bytes"
    unbounded_window = (
        f"{split_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    query = f"""
        WITH excerpts AS (
            SELECT path, size, block, seq, octet_length(value) + {len(_SEPARATOR)} AS n_read,
                   hex(substr(value, 1, {_CONTEXT_DIGITS // 2})) AS opening,
                   regexp_extract_all(hex(value), :pattern, 1) AS finds
            FROM {{pieces}}),
        continued AS (
            SELECT *, concat_ws('{_SEPARATOR_HEX}', '', collect_list(opening) OVER ({split_window} {_LOOKAHEAD_FRAME})) AS beyond
            FROM excerpts),
        measured AS (
            SELECT *, first(substr(opening || beyond, 1, {_CONTEXT_DIGITS})) OVER ({unbounded_window}) AS head,
                   sum(n_read) OVER ({unbounded_window}) AS n_bytes
            FROM continued),
        candidates AS (SELECT *, posexplode_outer(finds) AS (pos, found) FROM measured),
        marks AS (
            SELECT {split_columns}, seq, pos, if(length(digits) < {_CONTEXT_DIGITS}, digits, NULL) AS found,
                   if(length(digits) < {_CONTEXT_DIGITS}, NULL, mark) AS mark
            FROM ({_with_markers("candidates")})),
        runs AS (
            SELECT *, CASE WHEN found IS NOT NULL THEN {_CUT + _CONTEXT_DIGITS} - length(found)
                           WHEN stream = 0 THEN {_ENTERED} WHEN closes THEN {_INSIDE} ELSE {_LEFT} END AS place
            FROM ({_aggregate_streams("marks", f"{split_window}, pos", f"{split_columns}, found")})),
        entries AS (
            -- The streams inside a split stand together as one, whose checksum is off if that of any of them is.
            SELECT {split_columns}, place, found, any(closes) AS closes, sum(n_blocks) AS n_blocks, max(checksum) AS checksum
            FROM runs
            GROUP BY {split_columns}, place, found)
        SELECT {split_columns}, collect_list(struct(place, found, closes, n_blocks, checksum)) AS entries
        FROM entries
        GROUP BY {split_columns}"""
    return scans.spark.sql(
        query,
        {"pattern": _candidate_pattern()},
        pieces=scans.stored_in_parallel("bz2", _SEPARATOR),
    )


def _aggregate_streams(markers_table: str, window_spec: str, group_keys: str) -> str:
    """Build SQL that aggregates each ``stream`` in a window into one marker covering ``n_blocks``, ignoring nulls.

    Each block rotates the running checksum left by one bit, then XORs in its own. The stream checksum is XORed in
    too, so a complete stream yields zero.
    """
    aligned_checksum = _rotate_left("mark.checksum", "-turn")
    return f"""
        SELECT {group_keys}, stream, any(mark.closes) AS closes, sum(mark.n_blocks) AS n_blocks,
               {_rotate_left(f"bit_xor({aligned_checksum})", "max(turn)")} AS checksum
        FROM (
            SELECT *, count_if(mark.closes) OVER ({window_spec}) - int(mark.closes IS TRUE) AS stream,
                   sum(mark.n_blocks) OVER ({window_spec}) AS turn
            FROM {markers_table})
        GROUP BY {group_keys}, stream"""


def _with_markers(candidates_table: str) -> str:
    """Build SQL that extends ``found`` with the lookahead in ``beyond`` and parses these ``digits`` into ``mark``.

    ``mark`` is ``(closes, n_blocks, checksum)``, or null for a false positive, which arbitrary data can produce.
    A block marker and its checksum must be followed by a flag and a 24-bit index below 2^20; an end marker and its
    checksum by padding, then another stream or EOF. A header with no marker invalidates the preceding stream's
    checksum, since the end of a repeated stream could otherwise be mistaken for that stream's end.
    """
    return f"""
        -- Exploding keeps a later filter from being pushed down with a copy of all this arithmetic.
        SELECT *, explode(array(CASE
            WHEN bits = {_BLOCK_MARK} AND shiftright(low, 3 - shift) & 15 = 0
                THEN struct(false AS closes, 1L AS n_blocks, stated AS checksum)
            WHEN bits = {_END_MARK} AND rest RLIKE '^.?(?:{_STREAM_START_PATTERN}|$)'
                THEN struct(true AS closes, 0L AS n_blocks, stated AS checksum)
            WHEN bits = {_END_MARK} AND rest RLIKE '^.?{_HEADER_PATTERN}'
                THEN struct(true AS closes, 0L AS n_blocks, stated ^ 1 AS checksum) END)) AS mark
        FROM (
            SELECT *, (shiftleft(high, shift) | shiftright(low, 40 - shift)) & {2**48 - 1} AS bits,
                   shiftright(low, 8 - shift) & {2**32 - 1} AS stated, substr(digits, if(shift = 0, 21, 22)) AS rest
            FROM (
                SELECT *, {_parse_hex(1, 12)} AS high, {_parse_hex(13, 10)} AS low,
                       (find_in_set(substr(digits, 2, 11), '{",".join(_SHIFTED_MARKER_DIGITS)}') - 1) % {len(_BIT_SHIFTS)} AS shift
                FROM (SELECT *, substr(found || beyond, 1, {_CONTEXT_DIGITS}) AS digits FROM {candidates_table})))"""


def _candidate_pattern() -> str:
    """Build a regex for a marker's 11 full hex digits at any bit shift. A per-digit prefilter rejects most positions."""
    digit_classes = "".join(
        f"[{''.join(sorted(set(digits)))}]" for digits in zip(*_SHIFTED_MARKER_DIGITS)
    )
    return f"(?=.{digit_classes})(?=(.(?:{'|'.join(_SHIFTED_MARKER_DIGITS)}).{{0,{_CONTEXT_DIGITS - 12}}}))"


def _parse_hex(first_digit: int, n_digits: int) -> str:
    return f"bigint(conv(rpad(substr(digits, {first_digit}, {n_digits}), {n_digits}, '0'), 16, 10))"


def _rotate_left(checksum: str, n_bits: str) -> str:
    shift = f"int(pmod({n_bits}, 32))"
    return f"(shiftleft({checksum}, {shift}) & {2**32 - 1}) | shiftright({checksum}, 32 - {shift})"
