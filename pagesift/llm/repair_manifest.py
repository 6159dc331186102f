"""Build a manifest with one row per repaired conversation: its defects, its edits and a digest for comparing runs."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pagesift.llm.conversations import (
    surviving_edits,
    repair_conversations,
    repair_report,
)

_DIGESTS_PER_BATCH = 1024


def repair_manifest(
    conversations: DataFrame, expected: DataFrame | None = None, **options
) -> DataFrame:
    """Return ``repair_report`` plus ``repaired_sha256``, the digest of the repaired ``role:text`` lines joined by LF.

    Any ``conv_id`` in ``expected`` that has no messages is included with zeros and the digest of the empty string.
    ``options`` are passed to ``repair_conversations``.
    """
    repairs = repair_conversations(conversations, **options)
    lines = transform(
        surviving_edits(), lambda edit: concat_ws(":", edit["role"], edit["text"])
    )
    repairs = repairs.withColumn("transcript", concat_ws("\n", lines).cast("binary"))
    single_part_digest = get(
        collect_list(when(col("whole"), sha2("transcript", 256))), 0
    ).alias("at_once")
    joined = _null_safe_join(
        repair_report(repairs, single_part_digest),
        _compute_streaming_digests(repairs.where("NOT whole")),
        "left",
    )
    manifest = joined.withColumn(
        "repaired_sha256", coalesce("at_once", "streamed")
    ).drop("at_once", "streamed")
    if expected is None:
        return manifest
    defaults = dict.fromkeys(manifest.columns[1:], 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return _null_safe_join(
        manifest, expected.select("conv_id").distinct(), "full"
    ).fillna(defaults)


def _compute_streaming_digests(parts: DataFrame) -> DataFrame:
    """Return ``(conv_id, streamed)``. SHA-256 is not parallelizable, so a conversation's parts are hashed in order."""
    output_schema = parts.select("conv_id", lit("").alias("streamed")).schema
    arrow_schema = to_arrow_schema(output_schema)

    def hash_conversation(rows: Iterator[dict]) -> str:
        digest = hashlib.sha256()
        for index, transcript in enumerate(
            filter(None, map(itemgetter("transcript"), rows))
        ):
            digest.update(b"\n" * (index > 0) + transcript)
        return digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for chunk in batched(
            ((conv_id, hash_conversation(rows)) for conv_id, rows in groups),
            _DIGESTS_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    partitioned = parts.select("conv_id", "part", "transcript").repartition("conv_id")
    return partitioned.sortWithinPartitions("conv_id", "part").mapInArrow(
        hash_partition, output_schema
    )


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``conv_id`` using null-safe equality."""
    joined = left.join(
        right.withColumnRenamed("conv_id", "other_id"),
        expr("conv_id <=> other_id"),
        how,
    )
    return joined.withColumn("conv_id", coalesce("conv_id", "other_id")).drop(
        "other_id"
    )
