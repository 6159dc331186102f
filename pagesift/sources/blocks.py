"""Fallback reader for large files that Spark's text source cannot split exactly at record boundaries.

The text source still reads the raw bytes, in fragments. This module reassembles, decompresses and splits them into
blocks of complete records. Memory use is independent of file size.
"""

import bz2
import re
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pagesift.functions.paths import NO_CODEC
from pagesift.functions.text import BOM, BOM_BYTES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRUPTION_ERRORS = (EOFError, OSError, zlib.error)
_CHUNK_BYTES = 2**16
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "deflate": lambda: zlib.decompressobj(),
    "bzip2": lambda: bz2.BZ2Decompressor(),
}
_BLOCK_SCHEMA = "path string, block long, lines_before long, whole boolean, opening binary, content binary"


def get_piece_separator(delimiter: bytes) -> bytes:
    """Return the byte to split a file on: one in every record terminator but not in the byte-order mark (BOM)."""
    return delimiter.translate(None, BOM.encode())[:1] or b"\n"


def assemble_blocks(
    fragments_df: DataFrame,
    codec: str,
    block_bytes: int,
    delimiter: bytes,
    max_bytes: int | None,
) -> DataFrame:
    """Assemble ``(path, size, value)`` file fragments into blocks of complete records. Expects one file per task.

    ``opening`` holds the file's first line. It is set on the first block only, provided that the line ends within
    that block, or within the first chunk when ``max_bytes`` is set.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = first_batch["path"][0].as_py()
        size = first_batch["size"][0].as_py()
        n_lines = 0
        raw_chunks = _reassemble_bytes(
            chain([first_batch], batches),
            get_piece_separator(delimiter),
            size,
            codec == NO_CODEC,
        )
        try:
            chunks = filter(
                None,
                decompress_chunks(raw_chunks, codec, min(block_bytes, _CHUNK_BYTES)),
            )
            head = next(chunks, b"")
            blocks = split_into_blocks(
                chain([head], chunks), block_bytes, delimiter, max_bytes
            )
            for index, (content, is_last) in enumerate(blocks):
                first_line = (
                    None
                    if index
                    else (
                        _extract_first_line(head, False)
                        if max_bytes
                        else _extract_first_line(content, is_last)
                    )
                )
                metadata = {
                    "path": [path],
                    "block": [index],
                    "lines_before": [n_lines],
                    "whole": [is_last and not index],
                }
                yield pa.record_batch(
                    {
                        **metadata,
                        "opening": pa.array([first_line], pa.binary()),
                        "content": [content],
                    }
                )
                n_lines += count_line_ends(content)
        except CORRUPTION_ERRORS as error:
            raise OSError(f"cannot read {path}: {error}") from None

    return fragments_df.select("path", "size", "value").mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )


def find_valid_archives(fragments_df: DataFrame, codec: str) -> DataFrame:
    """Return the ``path`` of each archive that decompresses fully.

    Expects the same input as ``assemble_blocks`` with no delimiter.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        raw_chunks = _reassemble_bytes(
            chain([first_batch], batches),
            get_piece_separator(b""),
            first_batch["size"][0].as_py(),
            False,
        )
        with suppress(*CORRUPTION_ERRORS):
            deque(decompress_chunks(raw_chunks, codec), maxlen=0)
            yield first_batch.select(["path"]).slice(0, 1)

    return fragments_df.select("path", "size", "value").mapInArrow(
        verify, "path string"
    )


def decompress_chunks(
    raw_chunks: Iterable[bytes], codec: str, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield the decompressed data in chunks. An empty or corrupt archive raises one of ``CORRUPTION_ERRORS``."""
    source = (
        data[start : start + chunk_bytes]
        for data in raw_chunks
        for start in range(0, len(data), chunk_bytes)
    )
    if codec == NO_CODEC:
        yield from source
        return
    decompressor = _DECOMPRESSORS[codec]()
    pending = b""
    while True:
        yield (chunk := decompressor.decompress(pending, chunk_bytes))
        if decompressor.eof:
            decompressor, pending = _DECOMPRESSORS[
                codec
            ](), decompressor.unused_data or next(source, b"")
            if not pending:
                return
        elif chunk:
            pending = getattr(decompressor, "unconsumed_tail", b"")
        elif not (pending := next(source, b"")):
            raise EOFError("the archive ends early")


def split_into_blocks(
    chunks: Iterator[bytes],
    block_bytes: int,
    delimiter: bytes = b"",
    max_record_bytes: int | None = None,
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(block, is_last)`` pairs. Each block holds complete records and can be parsed as a standalone file.

    Records over ``max_record_bytes`` are skipped downstream, so their content is replaced with padding of that size.
    """
    buffer = bytearray()
    flush_threshold = block_bytes
    bom = BOM.encode()
    tail_bytes = max(len(delimiter) - 1, 1)
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= flush_threshold:
            if end := _find_last_record_end(buffer, delimiter):
                yield bytes(buffer[:end]), False
                # One leading BOM is stripped from every block, so prepend one to preserve the content.
                buffer[:end] = bom
            if (
                max_record_bytes
                and len(buffer) > BOM_BYTES + max_record_bytes + tail_bytes
            ):
                buffer[:-tail_bytes] = b"\xff" * max_record_bytes
            flush_threshold = max(block_bytes, 2 * len(buffer))
    if buffer:
        yield bytes(buffer), True


def count_line_ends(block: bytes) -> int:
    return block.count(b"\n") + block.count(b"\r") - block.count(b"\r\n")


def _extract_first_line(head: bytes, is_whole_file: bool) -> bytes | None:
    if line_end := re.search(rb"[\r\n]", head):
        return head[: line_end.end()]
    return head if is_whole_file else None


def _reassemble_bytes(
    batches: Iterator[pa.RecordBatch], separator: bytes, size: int, is_text: bool
) -> Iterator[bytes]:
    """Reassemble a file's bytes from its fragments, which omit any leading BOM and trailing separator.

    Text always gets a BOM prepended, to be stripped downstream. The file size determines whether there was a
    trailing separator.
    """
    prefix = BOM.encode() if is_text else b""
    remaining_bytes = size + len(prefix)
    for batch in batches:
        yield (
            data := prefix
            + separator.join(batch["value"].to_numpy(zero_copy_only=False))
        )
        prefix = separator
        remaining_bytes = remaining_bytes - len(data)
    if remaining_bytes >= BOM_BYTES and not is_text:
        raise OSError("not an archive")
    if remaining_bytes % BOM_BYTES:
        yield separator


def _find_last_record_end(data: bytes | bytearray, delimiter: bytes) -> int:
    """Return the offset just past the last complete record, or 0 if there is none.

    A delimiter may overlap itself, so it is matched from the left. A trailing CR is ignored, as it may start a CRLF.
    """
    if delimiter:
        return len(data) - len(data.split(delimiter)[-1])
    return max(data.rfind(b"\n"), data.rfind(b"\r", 0, -1)) + 1
