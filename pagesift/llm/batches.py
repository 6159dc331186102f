"""Utilities for running a model over Arrow batches of text with bounded memory."""

import gc
import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Character-level operations are fastest on slices that fit in the CPU cache. Operations vectorized across
# many texts need large slices.
SMALL_SLICE_BYTES = 2**18
LARGE_SLICE_BYTES = 2**25

Batches = Iterator[pa.RecordBatch]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks and would stay at peak usage.

    Reference cycles keep models from earlier stages alive, and array operations allocate too few objects to trigger GC.
    """
    gc.collect()
    _release_arrow_pools()


def trigger_executor_gc(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors so that each JVM releases its unused heap.

    An executor shares memory with its Python workers, but does not shrink its heap when they need more.
    """
    cores = spark.sparkContext.defaultParallelism
    gc_calls = spark.range(cores, numPartitions=cores).selectExpr(
        "java_method('java.lang.System', 'gc')"
    )
    gc_calls.write.format("noop").mode("append").save()


def _release_arrow_pools() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_and_release(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run a memory-intensive function with ``mapInArrow``, releasing memory so later stages do not inherit it."""

    def map_partition(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SMALL_SLICE_BYTES,
) -> Column:
    """Apply ``func``, usually a model method, to slices of the ``text`` column as an Arrow UDF."""
    broadcast_func = broadcast_model(spark, func)

    @arrow_udf(return_type)
    def apply_model(texts: pa.Array) -> pa.Array:
        release_memory()
        results = pa.concat_arrays(
            [
                broadcast_func.value(texts[chunk])
                for chunk in slice_by_bytes(texts, slice_bytes)
            ]
        )
        _release_arrow_pools()
        return results

    return apply_model(sanitized_text())


def total_counts(
    documents: DataFrame, extract_ids: Callable[[pa.Array], np.ndarray], n_ids: int
) -> np.ndarray:
    """Count how often ``extract_ids`` returns each id below ``n_ids`` over all texts, pre-aggregating per partition."""
    broadcast_func = broadcast_model(documents.sparkSession, extract_ids)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                np.add.at(counts, broadcast_func.value(batch["text"][chunk]), 1)
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select(sanitized_text()).mapInArrow(
        count_partition, "number long, count long"
    )
    ids, id_counts = partial_counts.groupBy("number").sum("count").toArrow().columns
    totals = np.zeros(n_ids, np.int64)
    totals[ids.to_numpy()] = id_counts.to_numpy()
    return totals


def slice_by_bytes(
    texts: pa.Array, slice_bytes: int = SMALL_SLICE_BYTES
) -> Iterator[slice]:
    """Split an array at text boundaries into slices of at most ``slice_bytes`` plus one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1`` of all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. An empty segment sums to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def text_buffer(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return a view of the texts' concatenated UTF-8 bytes and each text's offsets into it."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        memoryview(data or b"").toreadonly()[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and the per-text offsets.

    An empty text, or leading or trailing whitespace, produces an empty word at that position.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        sizes_to_offsets(word_lists.value_lengths().to_numpy()),
    )


def iter_lockstep_windows(
    starts: np.ndarray, ends: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Iterate over all segments in lockstep, longest first, in windows of about ``window_size`` total positions.

    Yields the active segments, their positions as ``[step, segment]``, and a mask of the in-bounds positions.
    Each window's segments are a prefix of the previous window's, so state can be carried over by slicing.
    """
    sizes = ends - starts
    active = np.argsort(-sizes, kind="stable")
    offset = 0
    while len(active := active[sizes[active] > offset]):
        n_steps = min(
            max(window_size // len(active), 1), sizes[active[len(active) // 2]] - offset
        )
        positions = starts[active] + np.arange(offset, offset + n_steps)[:, None]
        last_positions = ends[active] - 1
        yield active, np.minimum(positions, last_positions), positions <= last_positions
        offset += n_steps


class _PickleByValue:
    """Wrapper that unpickles as the model itself. The broadcast pickler would store the class only by reference."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
