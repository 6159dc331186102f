"""Compute the lines removed from and added to a page by each recrawl.

Changes are ordered without their content, so a frequently updated page is distributed across many tasks. Each
change is then joined to the previous version and diffed by longest common subsequence (LCS). The LCS uses divide
and conquer (Hirschberg, 1975) over bit vectors (Crochemore et al., 2001), with memory linear in the page lengths.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    transform,
)

from pagesift.functions.text import split_lines
from pagesift.operators.changes import CHANGE_ORDER
from pagesift.operators.joins import prefilter
from pagesift.operators.running import with_running_aggregates, max_preceding
from pagesift.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CACHED_MASKS = 1024
_UNMATCHED_TYPE = pa.struct({"old": pa.list_(pa.int32()), "new": pa.list_(pa.int32())})


def pair_consecutive_versions(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(change_id, path, old, new)``: the content before and after each distinct change, or null if absent."""
    change_keys = checkpoint(changes.select("path", *CHANGE_ORDER).distinct())
    transitions = with_running_aggregates(
        change_keys, ["path"], CHANGE_ORDER, before=max_preceding(struct(*CHANGE_ORDER))
    )
    transitions = checkpoint(
        transitions.select("change_id", "path", col("before.change_id").alias("before"))
    )
    contents = changes.selectExpr(
        "change_id", "if(deleted, NULL, content) AS new"
    ).dropDuplicates(["change_id"])
    first_changes = transitions.filter("before IS NULL")
    snapshot = prefilter(
        pages.selectExpr("path", "content AS old"), first_changes.select("path")
    )
    old_versions = first_changes.join(snapshot, "path", "left").unionByName(
        transitions.join(contents.toDF("before", "old"), "before")
    )
    return old_versions.join(contents, "change_id").select(
        "change_id", "path", "old", "new"
    )


def compute_line_diffs(version_pairs: DataFrame) -> DataFrame:
    """Replace the ``old`` and ``new`` columns with a minimal line diff: ``n_kept``, ``removed`` and ``added``.

    ``removed`` and ``added`` are arrays of ``(line_no, line)``, numbered by the old and the new version
    respectively. Lines are compared verbatim, excluding line terminators.
    """

    @arrow_udf("old array<int>, new array<int>")
    def diff_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_unmatched_indices(old.as_py(), new.as_py())
                for old, new in zip(old_batch, new_batch)
            ],
            _UNMATCHED_TYPE,
        )

    def get_unmatched_lines(side: str) -> Column:
        def build_line_struct(index: Column) -> Column:
            return struct(
                (index + 1).cast("long").alias("line_no"),
                get(side, index).alias("line"),
            )

        return transform(col("unmatched")[side], build_line_struct)

    lines = version_pairs.withColumns(
        {side: split_lines(coalesce(side, lit(""))) for side in ("old", "new")}
    )
    n_kept = (size("old") - size("unmatched.old")).cast("long")
    diff_cols = {
        "n_kept": n_kept,
        "removed": get_unmatched_lines("old"),
        "added": get_unmatched_lines("new"),
    }
    diffs = lines.withColumn("unmatched", diff_batch("old", "new"))
    return diffs.withColumns(diff_cols).drop("old", "new", "unmatched")


def find_unmatched_indices(
    old: Sequence[str], new: Sequence[str]
) -> tuple[list[int], list[int]]:
    """Compute an LCS and return the indices of the lines in ``old`` and in ``new`` that are not part of it."""
    line_ids = {
        line: line_id for line_id, line in enumerate(sorted(set(old) & set(new)))
    }
    shared_indices = [
        [index for index, line in enumerate(lines) if line in line_ids]
        for lines in (old, new)
    ]
    encoded = [
        [line_ids[lines[index]] for index in indices]
        for lines, indices in zip((old, new), shared_indices)
    ]
    unmatched_by_side = [set(range(len(old))), set(range(len(new)))]
    for *starts, length in _lcs_runs(*encoded, 0, 0):
        for unmatched, indices, start in zip(unmatched_by_side, shared_indices, starts):
            unmatched.difference_update(indices[start : start + length])
    return sorted(unmatched_by_side[0]), sorted(unmatched_by_side[1])


def _lcs_runs(
    old: list[int], new: list[int], old_start: int, new_start: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(old_start, new_start, length)`` for each contiguous run of an LCS."""
    prefix_len = len(commonprefix([old, new]))
    suffix_len = len(commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]]))
    yield old_start, new_start, prefix_len
    yield old_start + len(old) - suffix_len, new_start + len(
        new
    ) - suffix_len, suffix_len
    old = old[prefix_len : len(old) - suffix_len]
    new = new[prefix_len : len(new) - suffix_len]
    old_start = old_start + prefix_len
    new_start = new_start + prefix_len
    mid = len(old) // 2
    if len(old) == 1 and old[0] in new:
        yield old_start, new_start + new.index(old[0]), 1
    elif mid and new:
        split = int(
            (
                _lcs_lengths(old[:mid], new)
                + _lcs_lengths(old[mid:][::-1], new[::-1])[::-1]
            ).argmax()
        )
        yield from _lcs_runs(old[:mid], new[:split], old_start, new_start)
        yield from _lcs_runs(old[mid:], new[split:], old_start + mid, new_start + split)


def _lcs_lengths(old: list[int], new: list[int]) -> np.ndarray:
    """Return the LCS length of ``old`` and each prefix of ``new``. Each zero in the bit vector marks an increment."""
    indices_by_line = defaultdict(list)
    for index, line in enumerate(new):
        indices_by_line[line].append(index)

    @lru_cache(_CACHED_MASKS)
    def get_match_mask(line: int) -> int:
        return sum(1 << index for index in indices_by_line[line])

    bit_vector = all_ones = (1 << len(new)) - 1
    for line in old:
        matched = bit_vector & get_match_mask(line)
        bit_vector = ((bit_vector + matched) | (bit_vector - matched)) & all_ones
    increments = np.frombuffer(
        ((all_ones ^ bit_vector) << 1).to_bytes(len(new) // 8 + 1, "little"), np.uint8
    )
    return np.unpackbits(increments, count=len(new) + 1, bitorder="little").cumsum()
