"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Packing depends only on piece lengths, so a single global plan is built from the corpus's length histogram,
whose size is bounded by the capacity. This avoids the efficiency loss of packing each partition separately.
A range-partitioned sort then gives each piece a global index, which is used to look up its position in the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    expr,
    struct,
    transform,
    when,
)

from pagesift.llm.batches import (
    sizes_to_offsets,
    map_and_release,
    concat_ranges,
    broadcast_model,
    to_struct_array,
    sanitized_text,
)
from pagesift.llm.tokenizer import Tokenizer
from pagesift.operators.ordering import with_position
from pagesift.session import bind_to_session, create_isolated_session
from pagesift.workspace import checkpoint

_ID_BYTES = 4
# Tokenization does not benefit from large batches, and the JVM and Python each hold several copies of a batch in memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**21}


def tokenize_and_split(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, *, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``. ``ids`` holds little-endian uint32 token ids, and ``start`` is the
    piece's token offset in the document. Null or empty text yields one piece containing only ``end_id``.
    Input rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_bc = broadcast_model(documents.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokenizer_bc.value.encode(batches):
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * capacity, capacity
            )
            buffers = (sizes_to_offsets(piece_lengths) * _ID_BYTES).astype(
                np.int32
            ), np.insert(ids, offsets[1:], end_id)
            binary_ids = pa.Array.from_buffers(
                pa.binary(), len(row_idx), [None, *map(pa.py_buffer, buffers)]
            )
            columns = [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                piece_lengths,
                binary_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text()
    )
    return map_and_release(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    Pieces of equal ``length`` are assigned in ``(doc_id, piece)`` order. Other columns are preserved.
    """
    tokenizer_session = create_isolated_session(pieces.sparkSession, _SMALL_BATCH_CONF)
    pieces = bind_to_session(
        pieces.sparkSession,
        checkpoint(
            bind_to_session(tokenizer_session, pieces.drop("sequence_id", "offset"))
        ),
    )
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")
    plan_bc = broadcast_model(pieces.sparkSession, _PackingPlan(counts))

    @arrow_udf("sequence_id long, offset long")
    def assign_sequence(piece_indices: pa.Array) -> pa.Array:
        return plan_bc.value.place(piece_indices.to_numpy())

    sort_keys = ["length", "doc_id", "piece"]
    ranked_df = with_position(
        pieces.select(*sort_keys, struct("*").alias("whole")), sort_keys
    )
    return ranked_df.select(
        "whole", assign_sequence(col("position") - 1).alias("place")
    ).select("whole.*", "place.*")


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, *, end_id: int = 0
) -> DataFrame:
    """Return training sequences as ``(sequence_id, ids, pieces)``. ``pieces`` gives the boundaries for attention masking."""
    packed_df = pack_pieces(
        tokenize_and_split(documents, tokenizer, capacity, end_id=end_id), capacity
    )
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    ids_expr = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids"
    piece_metadata = transform("parts", lambda part: part.dropFields("ids")).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", expr(ids_expr), piece_metadata)
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[length]`` pieces of each length, yielding each bin pattern (a Counter of lengths) and its repeat count.

    Each bin is filled greedily with the longest piece that fits. Its smallest piece is then swapped for the best-fitting
    pair of remaining pieces if that reduces free space. Each pattern is repeated until too few pieces of some
    length remain, so the number of patterns depends on the capacity rather than the number of pieces.
    """
    remaining = counts.copy()
    while remaining.any():
        pattern, free_space = Counter(), len(counts) - 1
        while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
            smallest = int(candidate_lengths[-1])
            pattern[smallest] = min(int(remaining[smallest]), free_space // smallest)
            remaining[smallest] -= pattern[smallest]
            free_space -= smallest * pattern[smallest]
        pair = _best_fit_pair(remaining, free_space + smallest) if free_space else ()
        should_swap = sum(pair) > smallest
        if should_swap:
            np.subtract.at(remaining, list(pair), 1)
            pattern = pattern + Counter(pair) - Counter([smallest])
        extra_repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= extra_repeats * np.array(list(pattern.values()))
        remaining[smallest] += should_swap
        yield pattern, extra_repeats + 1


def _best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two remaining lengths with the largest sum within ``free_space``, preferring the most balanced pair on ties."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(longer[best_idx]), int(shorter[best_idx])


class _PackingPlan:
    """Maps length-sorted piece indices to sequences and offsets, stored as runs that fill the same slots in consecutive sequences."""

    def __init__(self, counts: np.ndarray):
        runs, sequence_id = [], 0
        for pattern, repeats in best_two_fit(counts):
            offset = 0
            for length, count in sorted(pattern.items(), reverse=True):
                runs.append((length, sequence_id, offset, count, count * repeats))
                offset += length * count
            sequence_id += repeats
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._bounds = sizes_to_offsets(self._runs[:, -1])

    def place(self, piece_indices: np.ndarray) -> pa.StructArray:
        run_idx = np.searchsorted(self._bounds, piece_indices, "right") - 1
        length, sequence_id, offset, count, _ = self._runs[run_idx].T
        repeat_idx, slot_idx = np.divmod(piece_indices - self._bounds[run_idx], count)
        return to_struct_array(
            sequence_id=sequence_id + repeat_idx, offset=offset + slot_idx * length
        )
