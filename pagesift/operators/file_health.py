"""Detect crawl files that would fail a job or yield no usable link."""

import codecs

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, pandas_udf, when

from pagesift.functions.paths import NO_CODEC, detect_codec, is_hidden
from pagesift.functions.text import BOM, has_bom, has_lines, strip_bom
from pagesift.sources.blocks import CORRUPTION_ERRORS, decompress_chunks

# Number of leading bytes needed to cover a byte-order mark and the longest supported URL scheme.
_HEAD_BYTES = len(f"{BOM}https://".encode())


def check_files(files: DataFrame) -> DataFrame:
    """Validate each raw file ``(path, content)`` and return ``(path, hidden, codec, status, n_bytes, has_bom)``.

    ``status`` is the first applicable value of ``damaged``, ``empty``, ``bad_encoding``, ``no_link`` and ``ok``.
    Sizes are in decompressed bytes. Only compressed files are sent to Python, and corrupt ones do not fail the job.
    """
    is_plain = col("codec") == NO_CODEC
    plain_stats = expr(
        f"struct(CAST(octet_length(content) AS bigint) AS n_bytes, substr(content, 1, {_HEAD_BYTES}) AS head, "
        "is_valid_utf8(CAST(content AS string)) AS is_utf8)"
    )
    archive_stats = _inspect_archive(col("codec"), when(~is_plain, col("content")))
    stats = files.withColumn("codec", detect_codec("path")).withColumn(
        "facts", when(is_plain, plain_stats).otherwise(archive_stats)
    )
    stats = stats.select("path", "codec", "facts.*").withColumn(
        "head", expr("make_valid_utf8(CAST(head AS string))")
    )
    status = (
        when(isnull("n_bytes"), "damaged")
        .when(~has_lines("head"), "empty")
        .when(~col("is_utf8"), "bad_encoding")
        .when(~strip_bom("head").rlike(r"\Ahttps?://"), "no_link")
        .otherwise("ok")
    )
    hidden = is_hidden("path").alias("hidden")
    return stats.select(
        "path",
        hidden,
        "codec",
        status.alias("status"),
        "n_bytes",
        has_bom("head").alias("has_bom"),
    )


def _inspect_archive(codec: Column, content: Column) -> Column:
    """Return the size, leading bytes and UTF-8 validity of the decompressed content, or nulls if it is corrupt.

    Archives are decompressed in chunks, so memory usage does not grow with the compression ratio.
    """

    def inspect_file(
        codec: str, compressed: bytes | None
    ) -> tuple[int | None, bytes | None, bool | None]:
        if compressed is None:
            return None, None, None
        n_bytes = 0
        n_valid_bytes = 0
        head = b""
        decoder = codecs.getincrementaldecoder("utf-8")("ignore")
        try:
            for chunk in decompress_chunks([compressed], codec):
                n_bytes += len(chunk)
                n_valid_bytes += len(decoder.decode(chunk).encode())
                head += chunk[: _HEAD_BYTES - len(head)]
        except CORRUPTION_ERRORS:
            return None, None, None
        return n_bytes, head, n_valid_bytes == n_bytes

    @pandas_udf("n_bytes bigint, head binary, is_utf8 boolean")
    def inspect_batch(codec_names: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(inspect_file, codec_names, contents),
            columns=["n_bytes", "head", "is_utf8"],
            dtype=object,
        )

    return inspect_batch.asNondeterministic()(codec, content)
