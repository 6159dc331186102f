"""A Parquet table built from numbered batches, each committed exactly once."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64

from pagesift.operators.joins import (
    SaltedRows,
    fits_broadcast,
    prefilter,
    split_by_keys,
)
from pagesift.operators.ordering import get_last_row_per_group
from pagesift.session import BUCKET_BYTES
from pagesift.sources.filesystem import Location, escape_glob, is_complete
from pagesift.sources.segments import write_segments
from pagesift.sources.tables import write_parquet

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

BATCH_ID = "batch_id"
_BATCH, _COMPACTED = "batch", "compacted"
_GROWTH_FACTOR = 4
# Spark pushes up to this many IN values down to Parquet individually. Above that, it pushes only their min/max range.
_MAX_PUSHDOWN_KEYS = 10

_log = logging.getLogger(__name__)


def latest_batch(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge with upsert semantics: keep the row from the latest batch for each key."""
    return get_last_row_per_group(rows, key, [BATCH_ID])


def net_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge by summing the deltas in ``n`` for each key, dropping keys that net to zero."""
    return (
        rows.groupBy(*key)
        .agg(F.sum("n").alias("n"), F.max(BATCH_ID).alias(BATCH_ID))
        .filter("n != 0")
    )


class _TablePart(NamedTuple):
    """A table subfolder: ``batch-<last>``, or ``compacted-<last>-<first>-<buckets>`` for an inclusive batch range."""

    folder: str
    last: int
    first: int | None = None
    buckets: int = 1


@dataclass(frozen=True)
class BatchTable:
    """A table with one subfolder per batch. A batch becomes visible once Spark marks it complete.

    Without a ``key``, the table is the union of its batches. With one, each batch holds at most one row per key,
    and ``merge`` combines a key's rows across batches at read time. Every row records the ``batch_id`` that
    wrote it. Concurrent writers are not supported.

    Once recent batches reach a count or size threshold, they are compacted into a folder that is hash-partitioned
    on ``lookup`` into fixed-size buckets. Compaction is size-tiered: older folders are rewritten only when newer
    ones approach their size. Lookups therefore open few files regardless of history length, and write
    amplification stays low.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    merge: MergeFunction = latest_batch
    lookup: Sequence[str] = ()
    most_batches: int = 16
    least_buckets: int = 1

    def has(self, batch_id: int) -> bool:
        return is_complete(self.spark, self._batch_folder(batch_id))

    def is_started(self) -> bool:
        return any(self._parts(_BATCH))

    def newest(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return next((part.last for part in self._parts(_BATCH)), -1)

    def load(self, rows: DataFrame) -> None:
        """Write the initial load as batch 0, unless the table is already initialized."""
        if not self.is_started():
            self.commit(0, rows)

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Commit a batch idempotently: skip it if already committed, and rewrite it if partially written."""
        latest_batch_id = self.newest()
        if batch_id > latest_batch_id:
            self._write_batch(
                rows.withColumn(BATCH_ID, lit(batch_id).cast("long")),
                self._batch_folder(batch_id),
            )
        elif not self.has(batch_id):
            raise ValueError(
                f"batch {batch_id} cannot follow batch {latest_batch_id} of {self.folder}"
            )
        uncompacted = [part for part in self._live_parts() if part.first is None]
        if len(uncompacted) >= self.most_batches or self._slow_lookups(uncompacted):
            self.compact(fully=False)

    def compact(self, *, fully: bool = True) -> None:
        """Compact recent batches with older folders: all of them if ``fully``, otherwise those not much larger."""
        parts = self._live_parts()
        selected = []
        size = 0
        bucket_bytes = BUCKET_BYTES.of(self.spark)
        if not parts or parts[0].first is not None:
            return
        while parts and (
            fully
            or parts[0].first is None
            or self._bytes(parts[0]) <= _GROWTH_FACTOR * max(size, bucket_bytes)
        ):
            selected.append(parts.pop(0))
            size += self._bytes(selected[-1])
        folder = self._write_compacted(
            self._merged(selected),
            size,
            selected[0].last,
            parts[0].last + 1 if parts else 0,
        )
        names = ", ".join(part.folder.rpartition("/")[2] for part in selected)
        _log.warning(
            "%s supersedes %s, which can be removed after the next batch", folder, names
        )

    def superseded(self) -> list[str]:
        """List the subfolders that are safe to delete: those not needed for reads or to replay the latest batch."""
        live_parts = self._live_parts()
        needed = live_parts and {
            *live_parts,
            *self._live_parts(live_parts[0].last - 1),
            next(self._parts(_BATCH)),
        }
        return sorted(
            part.folder
            for kind in (_BATCH, _COMPACTED)
            for part in self._parts(kind)
            if part not in needed
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([self._batch_folder(batch_id)])

    def read(self, *, through: int | None = None) -> DataFrame:
        """Read the current snapshot of the table, or the snapshot as of batch ``through``."""
        return self._merged(self._live_parts(through))

    def find(self, keys_df: DataFrame, *, through: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows matching ``keys_df``, which must have the ``lookup`` columns.

        Only matching buckets are read. Buckets are sorted, so for a few keys Parquet also skips most pages.
        """
        parts = self._live_parts(through)
        max_buckets = max((part.buckets for part in parts), default=1)
        bucket_ids = (
            keys_df.agg(collect_set(self._bucket(max_buckets))).first()[0]
            if max_buckets > 1
            else [0]
        )
        rows = self._scan(
            [
                folder
                for part in parts
                for folder in self._bucket_folders(part, bucket_ids)
            ]
        )
        if (
            max_buckets > 1
            and len(key_rows := keys_df.take(_MAX_PUSHDOWN_KEYS + 1))
            <= _MAX_PUSHDOWN_KEYS
        ):
            rows = rows.filter(
                col(self.lookup[0]).isin([key[self.lookup[0]] for key in key_rows])
            )
        if fits_broadcast(keys_df):
            rows = rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
        else:
            rows = SaltedRows.of(prefilter(rows, keys_df), keys_df.columns).join(
                keys_df, "left_semi"
            )
        return self.merge(rows, self.key) if self.key and len(parts) > 1 else rows

    def _write_batch(self, rows: DataFrame, folder: str) -> None:
        write_parquet(rows, folder)

    def _slow_lookups(self, uncompacted: Sequence[_TablePart]) -> bool:
        return bool(self.lookup) and sum(
            map(self._bytes, uncompacted)
        ) > _GROWTH_FACTOR * BUCKET_BYTES.of(self.spark)

    def _write_compacted(
        self, rows: DataFrame, size: int, last_batch_id: int, first_batch_id: int
    ) -> str:
        n_full_buckets = size // BUCKET_BYTES.of(self.spark)
        n_buckets = (
            2 ** max(n_full_buckets, self.least_buckets - 1).bit_length()
            if self.lookup
            else 1
        )
        folder = self._compacted_folder(last_batch_id, first_batch_id, n_buckets)
        rows = rows.withColumn("bucket", self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        write_parquet(
            rows.sortWithinPartitions("bucket", *self.lookup), folder, ["bucket"]
        )
        return folder

    def _merged(self, parts: Sequence[_TablePart]) -> DataFrame:
        """Read and merge ``parts``. Rows in the oldest part are not shuffled unless a newer part has their key."""
        folders = [part.folder for part in parts]
        if not self.key or len(parts) < 2:
            return self._scan(folders)
        if parts[-1].first is None and self._bytes(parts[-1]) <= BUCKET_BYTES.of(
            self.spark
        ):
            return self.merge(self._scan(folders), self.key)
        updates_df = self._scan(folders[:-1])
        matched_df, unmatched_df = split_by_keys(
            self._scan(folders[-1:]), updates_df.select(*self.key)
        )
        return unmatched_df.unionByName(
            self.merge(matched_df.union(updates_df), self.key)
        )

    def _live_parts(self, through: int | None = None) -> list[_TablePart]:
        """Return the subfolders that make up the snapshot, newest first."""
        compacted, max_batch_id = [], through
        while part := next(self._parts(_COMPACTED, max_batch_id), None):
            compacted.append(part)
            max_batch_id = part.first - 1
        last_compacted_id = compacted[0].last if compacted else -1
        return [
            *takewhile(
                lambda batch: batch.last > last_compacted_id,
                self._parts(_BATCH, through),
            ),
            *compacted,
        ]

    def _parts(self, kind: str, through: int | None = None) -> Iterator[_TablePart]:
        """Lazily yield the committed subfolders of a kind, newest first, so older ones cost nothing until needed."""
        for name in (
            Location(self.spark, self.folder).names_descending(f"{kind}-")
            if through != -1
            else ()
        ):
            part = _TablePart(f"{self.folder}/{name}", *map(int, name.split("-")[1:]))
            if (through is None or part.last <= through) and is_complete(
                self.spark, part.folder
            ):
                yield part

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.lookup or [BATCH_ID]), lit(n_buckets))

    def _bucket_folders(self, part: _TablePart, bucket_ids: Sequence[int]) -> list[str]:
        """Return the folders of ``part`` to scan for ``bucket_ids``.

        Bucket counts are powers of two, so a key's bucket at the largest count determines its bucket in every part.
        """
        bucket_names = {
            f"bucket={bucket_id % part.buckets}" for bucket_id in bucket_ids
        }
        if 2 * len(bucket_names) > part.buckets:
            return [part.folder]
        return [
            f"{part.folder}/{name}"
            for name in sorted(bucket_names & Location(self.spark, part.folder).names())
        ]

    def _bytes(self, part: _TablePart) -> int:
        return Location(self.spark, part.folder).size()

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {BATCH_ID} bigint")
        return reader.parquet(*map(escape_glob, folders), recursiveFileLookup=True)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH}-{batch_id:08d}"

    def _compacted_folder(
        self, last_batch_id: int, first_batch_id: int, n_buckets: int
    ) -> str:
        return f"{self.folder}/{_COMPACTED}-{last_batch_id:08d}-{first_batch_id:08d}-{n_buckets}"


@dataclass(frozen=True)
class SegmentedTable(BatchTable):
    """An unkeyed batch table for rows with a ``path`` that arrive in ``segments``. Each segment is sorted locally.

    A lookup opens one bucket per compacted segment, and Parquet skips non-matching pages, even in uncompacted
    batches. Compaction is therefore triggered by batch count alone. It drops the rows that ``current`` filters out.
    """

    current: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def is_started(self) -> bool:
        return bool(self._live_parts())

    def load(self, rows: DataFrame) -> None:
        """Write the initial load as a compacted batch 0, unless the table is already initialized."""
        if not self.is_started():
            self._write_buckets(rows.withColumn(BATCH_ID, lit(0).cast("long")), 0, 0)

    def _write_batch(self, rows: DataFrame, folder: str) -> None:
        write_segments(rows, folder, self.lookup)

    def _slow_lookups(self, uncompacted: Sequence[_TablePart]) -> bool:
        return False

    def _write_compacted(
        self, rows: DataFrame, size: int, last_batch_id: int, first_batch_id: int
    ) -> str:
        n_segments = 1 + _GROWTH_FACTOR * size // BUCKET_BYTES.of(self.spark)
        return self._write_buckets(
            self.current(rows).repartition(n_segments, "path"),
            last_batch_id,
            first_batch_id,
        )

    def _write_buckets(
        self, rows: DataFrame, last_batch_id: int, first_batch_id: int
    ) -> str:
        folder = self._compacted_folder(
            last_batch_id, first_batch_id, self.least_buckets
        )
        write_segments(
            rows.withColumn("bucket", self._bucket(self.least_buckets)),
            folder,
            self.lookup,
            ["bucket"],
        )
        return folder
