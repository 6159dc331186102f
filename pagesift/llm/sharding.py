"""Partition documents into shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

A row's sort key is the hash of its text, which gives a deterministic shuffle that co-locates identical texts.
Splitters are computed from keys and sizes alone, so the full rows are shuffled only once.
"""

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from pagesift.operators.joins import lookup_join, quoted, unique_column_name
from pagesift.session import get_shuffle_partitions
from pagesift.sources.tables import write_table
from pagesift.workspace import checkpoint

_ROW_OVERHEAD_BYTES = 8
_KEY_BITS = 62
_PROBES_PER_SPLITTER = 64


def shard_documents(
    documents: DataFrame,
    n_shards: int,
    *,
    tolerance: float = 0.002,
    split_oversized: bool = False,
) -> DataFrame:
    """Add or replace the columns ``size``, ``shard`` and ``slot`` (a contiguous, 0-based index within the shard).

    A row's size is the UTF-8 byte length of its text (0 for null) plus 8. Identical texts form a group that stays in
    one shard, with null treated as empty. Each shard's size is within ``tolerance`` of the mean shard size, or else
    within one group of it. A group larger than that mean gets a dedicated shard, and the remaining data is balanced
    across the others. With ``split_oversized``, such a group is spread across shards by ``doc_id`` instead.
    """
    if n_shards < 1 or not 0 < tolerance < 1:
        raise ValueError(
            "there must be a shard, and the tolerance must lie between 0 and 1"
        )
    spark, documents = documents.sparkSession, documents.drop("size", "shard", "slot")
    group_col, key_col, pinned_shard_col, range_col, offset_col = (
        unique_column_name(documents, name)
        for name in ("group", "key", "home", "part", "base")
    )
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES
    with_sizes = documents.withColumns({group_col: xxhash64(text), "size": size})
    metadata = checkpoint(with_sizes.select("doc_id", group_col, "size"))
    target_size = (metadata.agg(F.sum("size")).first()[0] or 0) / n_shards

    # A splitter cannot divide a group of duplicates, so pin large groups to shards first.
    # There are at most n_shards / tolerance of them.
    groups = metadata.groupBy(group_col).agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    large_groups = (
        groups.filter((col("copies") > 1) & (col("size") > tolerance * target_size))
        .select("size", group_col)
        .collect()
    )
    assignments, loads = _assign_groups_to_shards(
        large_groups, n_shards, target_size if split_oversized else np.inf
    )
    columns = {
        group_col: pa.array(assignments.keys(), pa.int64()),
        pinned_shard_col: pa.array(assignments.values(), pa.int32()),
    }
    assignments_df = broadcast(spark.createDataFrame(pa.table(columns)))

    def add_sort_key(df: DataFrame) -> DataFrame:
        row_hash = when(isnull(pinned_shard_col), col(group_col)).otherwise(
            xxhash64(group_col, "doc_id")
        )
        return df.join(assignments_df, group_col, "left").withColumn(
            key_col, shiftrightunsigned(row_hash, 64 - _KEY_BITS)
        )

    unpinned = (
        add_sort_key(metadata)
        .filter(f"coalesce({pinned_shard_col}, -1) < 0")
        .select(col(key_col).alias("key"), "size")
    )
    splitters = find_splitters(
        unpinned,
        np.cumsum(_remaining_capacities(loads, target_size * n_shards))[:-1].tolist(),
        tolerance * target_size / 2,
    )

    # A shard is too large for one task, so slots are numbered per key range, starting from precomputed offsets.
    def assign_shards(df: DataFrame) -> DataFrame:
        shard = when(col(pinned_shard_col) >= 0, col(pinned_shard_col)).otherwise(
            _interval_index(key_col, splitters)
        )
        range_bits = (16 * get_shuffle_partitions(spark)).bit_length()
        return add_sort_key(df).withColumns(
            {"shard": shard, range_col: shiftright(key_col, _KEY_BITS - range_bits)}
        )

    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - col("count")
    offsets = checkpoint(
        assign_shards(metadata)
        .groupBy("shard", range_col)
        .count()
        .select("shard", range_col, preceding_count.alias(offset_col))
    )
    slot = (
        col(offset_col)
        + row_number().over(
            Window.partitionBy("shard", range_col).orderBy(key_col, "doc_id")
        )
        - 1
    )
    sharded = lookup_join(assign_shards(with_sizes), offsets, ["shard", range_col])
    return sharded.select(
        *map(quoted, documents.columns), "size", "shard", slot.alias("slot")
    )


def write_shards(
    documents: DataFrame, output_dir: str, n_shards: int, **options
) -> DataFrame:
    """Write the output of ``shard_documents`` as Parquet partitioned by shard, and return the written rows."""
    return write_table(
        shard_documents(documents, n_shards, **options), output_dir, ["shard"]
    )


def find_splitters(df: DataFrame, targets: list[float], slack: float) -> list[int]:
    """For each target, find a ``key`` such that the total ``size`` below it is within ``slack`` bytes of the target.

    Each pass builds an exact histogram of bytes between probe keys, then subdivides the intervals that contain an
    unmet target. If a single key straddles a target, the splitter is placed on whichever side is closer.
    """
    bytes_below = {0: 0}
    probes = _evenly_spaced_probes(0, 2**_KEY_BITS, _PROBES_PER_SPLITTER * len(targets))
    splitters = []
    while probes:
        histogram = df.groupBy(_interval_index("key", sorted(probes))).agg(
            F.min("key"), F.max("key"), F.sum("size")
        )
        running_total = 0
        for _, min_key, max_key, size in sorted(histogram.collect()):
            bytes_below[min_key], running_total = running_total, running_total + size
            bytes_below[max_key + 1] = running_total
        known_keys = sorted(bytes_below)
        splitters = []
        probes = set()
        for target in targets:
            index = bisect_right(known_keys, target, key=bytes_below.get)
            low = known_keys[index - 1]
            high = known_keys[min(index, len(known_keys) - 1)]
            splitters.append(
                low if target - bytes_below[low] <= bytes_below[high] - target else high
            )
            if abs(bytes_below[splitters[-1]] - target) > slack:
                probes |= _evenly_spaced_probes(low, high, _PROBES_PER_SPLITTER)
    return splitters


def _evenly_spaced_probes(low: int, high: int, count: int) -> set[int]:
    return {
        low + (high - low) * step // (count + 1) for step in range(1, count + 1)
    } - {low}


def _interval_index(key_col: str, boundaries: list[int]) -> Column:
    """Return the number of sorted ``boundaries`` that are less than or equal to each key."""
    boundary_array = np.array(boundaries, np.int64)

    @arrow_udf("int")
    def find_interval(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundary_array, keys.to_numpy(), "right").astype(np.int32)
        )

    return find_interval(key_col)


def _assign_groups_to_shards(
    groups: list[tuple[int, int]], n_shards: int, max_size: float
) -> tuple[dict[int, int], np.ndarray]:
    """Greedily assign groups to the least-loaded shard, largest group first.

    Returns each group's shard (-1 if its size exceeds ``max_size``) and the bytes assigned to each shard.
    """
    assignments, loads = {}, np.zeros(n_shards)
    for size, group in sorted(groups, reverse=True):
        least_loaded = int(loads.argmin())
        assignments[group] = least_loaded if size <= max_size else -1
        loads[least_loaded] += size * (size <= max_size)
    return assignments, loads


def _remaining_capacities(loads: np.ndarray, total_bytes: float) -> np.ndarray:
    """Return the bytes needed to fill each shard to a common level (water-filling), for ``total_bytes`` overall."""
    sorted_loads = np.sort(loads)
    fill_level = (
        (total_bytes - sorted_loads.sum() + np.cumsum(sorted_loads))
        / np.arange(1, len(loads) + 1)
    ).min()
    return np.maximum(fill_level - loads, 0)
