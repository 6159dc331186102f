"""Token counting with a cache keyed by text digest, so each text is encoded only once per tokenizer.

The cache is an append-only Parquet table of ``(digest, n_tokens)``, partitioned by tokenizer version.
Concurrent runs may write duplicate digests, which is harmless.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, sha2, unhex

from pagesift.llm.batches import broadcast_model, sanitized_text
from pagesift.llm.rows import select_rows_by_key, row_key
from pagesift.llm.tokenizer import Tokenizer
from pagesift.operators.joins import lookup_join, prefilter
from pagesift.sources.filesystem import Location
from pagesift.sources.tables import read_parquet
from pagesift.workspace import checkpoint

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache_dir: str
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row. Cache misses are encoded once each and cached.

    The digest is the SHA-256 of the normalised text. Normalisation must not change token counts, so it only
    converts null to an empty string (0 bytes, 0 tokens) and replaces invalid UTF-8. Texts are never truncated.
    """
    partition_path = f"{cache_dir}/tokenizer={tokenizer.digest()}"
    texts = documents.select("doc_id", sanitized_text())
    digest = unhex(sha2("text", 256)).alias("digest")
    keys = checkpoint(
        texts.select(
            "doc_id",
            row_key(),
            digest,
            octet_length("text").cast("long").alias("n_bytes"),
        )
    )

    representatives = keys.groupBy("digest").agg(F.min("row_key").alias("row_key"))
    misses = checkpoint(
        representatives.join(
            _read_cached_counts(keys, partition_path), "digest", "left_anti"
        )
    )
    if not misses.isEmpty():
        row_counts = keys.groupBy("row_key").agg(count("*").alias("copies"))
        selection = row_counts.join(misses, "row_key", "left").selectExpr(
            "row_key", "copies", "isnotnull(digest) AS chosen"
        )
        _count_uncached_tokens(
            select_rows_by_key(texts, selection).select(digest, "text"), tokenizer
        ).write.parquet(partition_path, "append")

    token_counts = (
        _read_cached_counts(keys, partition_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup_join(keys, token_counts, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(keys: DataFrame, partition_path: str) -> DataFrame:
    """Read cached token counts, filtering out other corpora at scan time to avoid shuffling a large cache."""
    spark = keys.sparkSession
    if Location(spark, partition_path).exists():
        return prefilter(
            read_parquet(spark, _CACHE_SCHEMA, partition_path), keys.select("digest")
        )
    return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)


def _count_uncached_tokens(misses: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = broadcast_model(misses.sparkSession, tokenizer)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _, offsets in broadcast_tokenizer.value.encode(batches):
            yield pa.RecordBatch.from_pydict(
                {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
            )

    return misses.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)
