"""Join strategies for skewed keys.

Broadcast data is either size-checked first or bounded by design. Above the broadcast limit, hot keys are salted.
Adaptive query execution (AQE) is not enough: it does not split a skewed join whose other side is an aggregate
on the join key, which is the common case here.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from pagesift.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_shuffle_partitions

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_BYTES_PER_SLOT = 32
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and other special characters are treated literally."""
    return f"`{name.replace('`', '``')}`"


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema. Triggers a Spark job."""
    return df.agg(_total_bytes(df)).first()[0] or 0


def measured(df: DataFrame, *columns: str) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``df`` with an observation attached, and a callable that gives the ``size_in_bytes`` of ``columns``.

    The size is collected during the write, with no extra pass. The callable blocks, so call it only after the write.
    """
    observation = Observation()
    observed = df.observe(observation, _total_bytes(df.select(*columns)).alias("size"))
    return observed, lambda: observation.get["size"] or 0


def fits_broadcast(df: DataFrame) -> bool:
    return size_in_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


@dataclass(frozen=True)
class SaltedRows:
    """The large side of a join, salted to distribute each hot key across multiple tasks."""

    rows: DataFrame
    on: list[str]
    salts: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str]) -> "SaltedRows":
        """Count rows per join key and salt the hot keys.

        The salt is a hash of the row and its partition ID, so it is deterministic across task retries and
        still distributes identical rows.
        """
        spark = df.sparkSession
        rows_per_task = HOT_KEY_ROWS.of(spark)
        key_hash = _key_hash(on)
        key_counts = (
            df.groupBy(expr(key_hash)).count().filter(f"count > {rows_per_task}")
        )
        hot_keys = key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
        if not hot_keys:
            return cls(df, list(on))
        n_salts = (
            min(
                math.ceil(hot_keys[0]["count"] / rows_per_task),
                get_shuffle_partitions(spark),
            )
            * 4
        )
        salts_per_key = expr(
            f"if({key_hash} IN ({', '.join(f'{key}L' for key, _ in hot_keys)}), {n_salts}L, 1L)"
        )
        salt_col = unique_column_name(df, "salt")
        hashable_cols = [
            name for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
        ]
        salted = df.withColumn(
            salt_col,
            pmod(
                xxhash64(spark_partition_id(), *map(quoted, hashable_cols)),
                salts_per_key,
            ),
        )
        return cls(salted, [*on, salt_col], sequence(lit(0), salts_per_key - 1))

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, left-semi or left-anti join, replicating hot-key lookup rows once per salt."""
        if self.salts is None:
            return self.rows.join(lookup.hint("merge"), self.on, how)
        replicated = lookup.withColumn(self.on[-1], explode(self.salts))
        return self.rows.join(replicated.hint("merge"), self.on, how).drop(self.on[-1])

    @contextmanager
    def pinned(self) -> Iterator["SaltedRows"]:
        """Repartition and sort by join key once, and persist the result for reuse in iterative joins."""
        n_partitions = get_shuffle_partitions(self.rows.sparkSession)
        cached = (
            self.rows.repartition(n_partitions, *self.on)
            .sortWithinPartitions(*self.on)
            .persist()
        )
        try:
            yield replace(self, rows=cached)
        finally:
            cached.unpersist()


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if it fits the broadcast limit; otherwise the hot keys of ``df`` are salted.
    The size and skew checks each evaluate an input again, so checkpoint inputs that are expensive to compute.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return SaltedRows.of(df, on).join(lookup, how)


def vocabulary_join(
    df: DataFrame, vocabulary: DataFrame, on: Sequence[str], frequency_col: str
) -> DataFrame:
    """Inner join to a vocabulary with one row per key, where ``frequency_col`` is the key's row count in ``df``.

    The most frequent keys are broadcast, up to the broadcast limit. In natural-language text they cover
    nearly all rows. Only rows with rare keys are shuffled, so the shuffle is not skewed.
    """
    freq_bucket = floor(log2(frequency_col))
    remaining_bytes = BROADCAST_BYTES.of(df.sparkSession)
    max_rare_bucket = None
    for bucket, size in sorted(
        vocabulary.groupBy(freq_bucket).agg(_total_bytes(vocabulary)).collect(),
        reverse=True,
    ):
        remaining_bytes -= size
        if remaining_bytes < 0 and max_rare_bucket is None:
            max_rare_bucket = bucket
    if max_rare_bucket is None:
        return df.join(broadcast(vocabulary), list(on))
    frequent = broadcast(vocabulary.filter(freq_bucket > max_rare_bucket))
    rare = vocabulary.filter(freq_bucket <= max_rare_bucket)
    return df.join(frequent, list(on)).union(
        df.join(frequent, list(on), "left_anti").join(rare, list(on))
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Uses a Bloom filter in which each key sets three bits in one 64-bit slot. The slot count is derived from
    the broadcast limit, so the filter always fits. More keys only increase the false positive rate.
    """
    key_hash = _key_hash(keys.columns)
    n_slots = max(BROADCAST_BYTES.of(df.sparkSession) // _BYTES_PER_SLOT, 1)
    slot = f"pmod({key_hash}, {n_slots})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    slot_col = unique_column_name(df, "slot")
    bits_col = unique_column_name(df, "bits")
    bloom = broadcast(
        keys.groupBy(expr(slot).alias(slot_col)).agg(
            expr(f"bit_or({bitmask})").alias(bits_col)
        )
    )
    might_contain = expr(
        f"{slot} = {slot_col} AND ({bits_col} | {bitmask}) = {bits_col}"
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter at scan time to avoid shuffling rows that a later join with ``keys`` would discard."""
    return split_by_keys(df, keys)[0]


def _key_hash(key_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, key_cols))})"


def _total_bytes(df: DataFrame) -> Column:
    dtypes = df.dtypes
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in dtypes
        if dtype in ("string", "binary")
    ]
    return expr(f"sum({' + '.join([f'{16 + 8 * len(dtypes)}L', *length_exprs])})")
