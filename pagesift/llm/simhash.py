"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, and each task
emits only a spanning forest of the near-duplicate pairs it finds.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from pagesift.llm.batches import sizes_to_offsets, apply_text_udf
from pagesift.llm.components import connected_components
from pagesift.llm.rows import select_rows_by_key, row_key
from pagesift.operators.joins import lookup_join
from pagesift.workspace import checkpoint

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_VOTE = 2**15
_VARYING_BITS_EXPR = "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, fingerprint, component_id)`` for every row.

    All fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest id in the row's connected component (null if all its ids are null). Null or
    blank texts have fingerprint 0, which is matched like any other. Buckets larger than ``bucket_rows`` are
    split; this setting does not affect the result.
    """
    clustered = _assign_representatives(
        documents, shingle_words, max_distance, bucket_rows
    )
    return clustered.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest id (nulls last), breaking ties by text hash."""
    clustered = _assign_representatives(
        documents, shingle_words, max_distance, bucket_rows
    )
    selection = clustered.groupBy(
        "row_key", expr("row_key = first.row_key AS chosen")
    ).agg(count("*").alias("copies"))
    return select_rows_by_key(documents, selection)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash and return ``(doc_id, row_key, fingerprint)``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Texts are split on
    ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    fingerprint = apply_text_udf(documents.sparkSession, fingerprint_batch, "long")
    return documents.select("doc_id", row_key(), fingerprint.alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that, for any ``radius`` bit positions, some mask excludes them all.

    Each position is assigned a non-zero vector of ``radius + 1`` bits, and the mask for a vector ``v`` contains
    the positions whose dot product with ``v`` is odd. ``radius`` vectors cannot span the space, so some ``v`` is
    orthogonal to all of them. Every mask keeps about half of the bits, which makes random collisions rare.
    """
    vectors = range(1, 2 ** (radius + 1))
    masks = [
        sum(
            (vectors[bit % len(vectors)] & v).bit_count() % 2 << bit
            for bit in range(_BITS)
        )
        for v in vectors
    ]
    return np.unique(np.array(masks, np.uint64)).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as the full set of near-duplicate pairs.

    The input holds distinct ``fingerprint`` values. An oversized bucket is split by partitioning its varying
    bits into ``radius + 1`` groups; any near-duplicate pair agrees on at least one group. Each iteration fixes
    more bits, so no oversized buckets remain after a few iterations.
    """
    if radius < 0 or bucket_rows < 2**radius:
        raise ValueError(
            "the distance must not be negative, and a bucket must hold at least 2 ** distance rows"
        )
    bucket_cols = ["mask", "key"]
    key_exprs = {"key": expr("fingerprint & mask")}
    entries = fingerprints.select(
        explode(lit(covering_masks(radius))).alias("mask"), "fingerprint"
    )
    finalized = []
    while True:
        entries = entries.withColumns(key_exprs)
        sizes = entries.groupBy(*bucket_cols).agg(
            count("*").alias("size"), expr(_VARYING_BITS_EXPR)
        )
        oversized = checkpoint(
            sizes.filter(col("size") > bucket_rows).select(
                *bucket_cols, _refinement_masks(radius)
            )
        )
        if not oversized.count():
            break
        joined = lookup_join(entries, oversized, bucket_cols, "left")
        finalized.append(joined.filter("finer IS NULL").drop("finer"))
        entries = checkpoint(
            joined.select(explode("finer").alias("mask"), "fingerprint").distinct()
        )
    members = reduce(DataFrame.unionByName, finalized, entries).selectExpr(
        "bigint(mask) AS mask", "fingerprint"
    )
    sorted_members = members.repartition("mask", key_exprs["key"]).sortWithinPartitions(
        key_exprs["key"], "mask"
    )
    return sorted_members.mapInArrow(
        lambda batches: _link_buckets(batches, radius), "a long, b long"
    )


def _refinement_masks(radius: int) -> Column:
    bits = f"filter(sequence(0, {_BITS - 1}), bit -> bit_get(varying, bit) = 1)"
    part = f"filter({bits}, (bit, place) -> place % {radius + 1} = part)"
    mask = f"aggregate({part}, ~varying, (fixed, bit) -> fixed | shiftleft(1L, bit))"
    return expr(f"transform(sequence(0, {radius}), part -> {mask}) AS finer")


def _assign_representatives(
    documents: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Extend ``compute_fingerprints`` with ``first``, the cluster representative's ``doc_id`` and ``row_key``."""
    rows = checkpoint(compute_fingerprints(documents, shingle_words))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    distinct = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, radius, bucket_rows)
    ).toDF("fingerprint", "root")
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = checkpoint(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = (
        duplicates.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("root", "first.*")
    )
    representatives = representatives.selectExpr(
        "root", "doc_id AS first_id", "row_key AS first_key"
    )
    lookup = checkpoint(
        lookup_join(
            duplicates.select("fingerprint", "root"), representatives, ["root"]
        ).drop("root")
    )
    first = "if(first_key IS NULL, struct(doc_id, row_key), struct(first_id AS doc_id, first_key AS row_key)) AS first"
    return lookup_join(rows, lookup, ["fingerprint"], "left").selectExpr(
        "doc_id", "row_key", "fingerprint", first
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of one text. Using bytes restricts lowercasing and whitespace splitting to ASCII."""
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket. A batch's last bucket may be incomplete, so it is also carried over."""
    masks = values = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"])
        values = np.append(values, batch["fingerprint"])
        ends = np.append(
            np.flatnonzero(np.diff(masks) | np.diff(values & masks)) + 1, len(values)
        )
        sizes = np.diff(ends, prepend=0)
        yield _spanning_forest(
            values[np.repeat(sizes > 1, sizes)], sizes[sizes > 1], radius
        )
        masks = masks[-sizes[-1] :]
        values = values[-sizes[-1] :]


def _spanning_forest(
    values: np.ndarray, sizes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare all pairs in each bucket, merge near duplicates with union-find, and return node-to-root edges."""
    distinct, node = np.unique(values, return_inverse=True)
    root = np.arange(len(distinct))
    left = np.arange(len(values))
    end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < end[left]]
        matches = left[
            np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
            <= radius
        ]
        while len(
            matches := matches[root[node[matches]] != root[node[matches + offset]]]
        ):
            left_root = root[node[matches]]
            right_root = root[node[matches + offset]]
            np.minimum.at(
                root,
                np.maximum(left_root, right_root),
                np.minimum(left_root, right_root),
            )
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
    has_parent = root != np.arange(len(root))
    return pa.RecordBatch.from_pydict(
        {"a": distinct[has_parent], "b": distinct[root[has_parent]]}
    )
