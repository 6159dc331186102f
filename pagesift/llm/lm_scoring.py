"""Document log-likelihood scoring with a GRU language model and a unigram baseline.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. All training
tokens are counted and used for training. The network predicts the most frequent words directly. Every other word maps
to an open class by its last character, with an in-class probability based on its corpus count.
Vocabulary size is therefore unbounded: a bounded head is broadcast, and only rare words require a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from pagesift.llm.batches import (
    to_list_array,
    apply_text_udf,
    broadcast_model,
    slice_by_bytes,
    split_on_whitespace,
    to_struct_array,
    segment_sums,
    sanitized_text,
)
from pagesift.llm.gru import Trainer, RecurrentModel
from pagesift.workspace import materialize

_PSEUDOCOUNT = 0.5
_CLOSED_CLASSES = _OPEN_CLASSES = 32
_MAX_HEAD_WORD_LENGTH = 64
_FREQUENCY_BIN_EXPR = "floor(log2(count) * 4)"
# Weights diverge fastest early in training, so start with one worker and scale up workers and tokens per worker each round.
_FIRST_TOKENS_PER_LEARNER = 2**20
_MOST_TOKENS_PER_LEARNER = 2**24
_ROUND_GROWTH = 8
_WEIGHTS_PER_CHUNK = 2**11
_SLICE_BYTES = 2**24


class Lexicon:
    """The vocabulary head in descending frequency order, plus totals for the tail. The EOS token is the empty string."""

    def __init__(
        self, head: pa.Table, totals: pd.DataFrame, n_texts: int, shortlist: int
    ):
        """``totals`` holds the ``words`` and ``tokens`` counts of the full vocabulary by suffix class (``ending``)."""
        self.words = pa.concat_arrays(
            [pa.array([""]), head["word"].combine_chunks().cast(pa.string())]
        )
        self.counts = np.append(n_texts, head["count"].to_numpy())
        self.n_tokens = int(totals.tokens.sum()) + n_texts
        self.n_words = int(totals.words.sum()) + (n_texts > 0)
        self.n_closed = min(shortlist, len(self.words))
        closed_counts = self.counts[: self.n_closed] + _PSEUDOCOUNT
        total_by_suffix = np.bincount(
            totals.ending, totals.tokens + _PSEUDOCOUNT * totals.words, _OPEN_CLASSES
        )
        closed_by_suffix = np.bincount(
            _suffix_classes(self.words[1 : self.n_closed]),
            closed_counts[1:],
            _OPEN_CLASSES,
        )
        self.frequencies = np.append(
            closed_counts, total_by_suffix - closed_by_suffix + _PSEUDOCOUNT
        )

    def class_bounds(self) -> np.ndarray:
        """Return class boundaries. Closed classes have equal sqrt-frequency mass, so frequent words get smaller classes."""
        cumulative_mass = np.cumsum(np.sqrt(self.frequencies[: self.n_closed]))
        closed_bounds = np.searchsorted(
            cumulative_mass,
            cumulative_mass[-1] * np.arange(_CLOSED_CLASSES) / _CLOSED_CLASSES,
        )
        return np.unique(
            np.concatenate(
                [closed_bounds, [1], self.n_closed + np.arange(_OPEN_CLASSES + 1)]
            )
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol id and count. The count is -1 for words outside the vocabulary head."""
        rank = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        symbols = np.where(
            (rank >= 0) & (rank < self.n_closed),
            rank,
            self.n_closed + _suffix_classes(words),
        )
        return symbols.astype(np.int32), np.where(rank >= 0, self.counts[rank], -1)


@dataclass(frozen=True)
class Network:
    lexicon: Lexicon
    shape: RecurrentModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute partial scores for each text, excluding terms that need the counts of its ``rare`` words.

        Smoothed counts are divided by the pseudocount, so unseen words contribute zero to the sum of log counts.
        """
        vocab, tokens, offsets = _tokenize(texts)
        symbols, counts = self.lexicon.look_up(vocab)
        log_count = np.log10(1 + np.maximum(counts, 0) / _PSEUDOCOUNT)
        log_class_count = np.log10(self.lexicon.frequencies / _PSEUDOCOUNT)[symbols]
        in_class_log_probs = np.where(
            symbols < self.lexicon.n_closed, 0, log_count - log_class_count
        )
        symbol_log_likelihoods = self.shape.log_likelihoods(
            self.weights, symbols[tokens], offsets
        ) / np.log(10)
        rare_indices = np.flatnonzero((counts < 0)[tokens])
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_known=segment_sums((counts > 0)[tokens], offsets).astype(np.int64),
            log_counts=segment_sums(log_count[tokens], offsets),
            score=symbol_log_likelihoods
            + segment_sums(in_class_log_probs[tokens], offsets),
            rare=to_list_array(
                vocab.take(tokens[rare_indices]), np.searchsorted(rare_indices, offsets)
            ),
        )


@dataclass(frozen=True)
class TextModel:
    """A trained network and the materialized ``(word, count)`` table for the full training vocabulary."""

    network: Network
    counts: DataFrame


def train_text_model(
    documents: DataFrame,
    *,
    units: int = 16,
    shortlist: int = 2048,
    head_words: int = 2**18,
) -> TextModel:
    """Compute word counts, then train the model for one epoch.

    Training uses local SGD: in each round, workers train in parallel and their weights are averaged, weighted by token
    count. A hash of id and text determines each row's round, worker and order, so the result is independent of input
    partitioning. ``shortlist`` is the number of words the network predicts directly. ``head_words`` limits the number
    of word counts that are broadcast.
    """
    texts = documents.select(sanitized_text())
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    lexicon = _build_lexicon(counts, texts.count(), shortlist, head_words)
    architecture = RecurrentModel(lexicon.class_bounds(), units)
    network = Network(
        lexicon, architecture, architecture.initial_weights(lexicon.frequencies)
    )
    hashed_df = documents.select(
        sanitized_text(), xxhash64("doc_id", "text").alias("lot")
    )
    for start, stop, n_workers in _plan_training_rounds(lexicon.n_tokens):
        round_df = hashed_df.where(
            pmod("lot", lit(lexicon.n_tokens)).between(start, stop - 1)
        )
        partitioned_df = round_df.repartitionById(
            n_workers, pmod(F.hash("lot"), lit(n_workers))
        ).sortWithinPartitions("lot")
        network = Network(
            lexicon,
            architecture,
            _train_and_average(partitioned_df.select("text"), network),
        )
    return TextModel(network, counts)


def score_texts(documents: DataFrame, model: TextModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row, without truncating text.

    ``score`` is the text's log10 probability under the network. ``base_score`` is its unigram log10 probability, with
    add-0.5 smoothing over the vocabulary plus one unknown word. ``n_known`` counts the tokens seen in training.
    Null or blank text is scored as a single EOS token. For a model trained on an empty corpus, ``n_known`` and
    ``base_score`` are 0.
    """
    lexicon = model.network.lexicon
    return_schema = "n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    score_col = apply_text_udf(
        documents.sparkSession, model.network.score, return_schema, _SLICE_BYTES
    )
    scored_df = documents.select("doc_id", score_col.alias("scored")).select(
        "doc_id", "scored.*"
    )
    scored_df = materialize(
        scored_df.withColumn("row", monotonically_increasing_id()), "text-scores"
    )

    # Frequent words are excluded from this join. Both sides are plain scans, so Spark can split any remaining skewed partition.
    rare_words = scored_df.select("row", explode("rare").alias("word")).join(
        model.counts.hint("shuffle_hash"), "word"
    )
    rare_stats = rare_words.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("count") / _PSEUDOCOUNT)).alias("rare_logs"),
    )
    log_total = float(np.log10(lexicon.n_tokens / _PSEUDOCOUNT + lexicon.n_words + 1))
    return scored_df.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts") + zeroifnull("rare_logs") - col("n_tokens") * log_total
        ).alias("base_score"),
        (col("score") + zeroifnull("rare_logs")).alias("score"),
    )


def _build_lexicon(
    counts: DataFrame, n_texts: int, shortlist: int, head_words: int
) -> Lexicon:
    """Build the lexicon, choosing the head cutoff from a frequency histogram to avoid sorting the full vocabulary."""
    group_keys = expr(f"{_FREQUENCY_BIN_EXPR} AS level"), expr(
        f"ascii(right(word, 1)) % {_OPEN_CLASSES} AS ending"
    )
    totals = (
        counts.groupBy(*group_keys)
        .agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .toArrow()
        .to_pandas()
    )
    cumulative_words = totals.groupby("level").words.sum()[::-1].cumsum()
    cutoff_bin = max(cumulative_words.index[cumulative_words > head_words], default=-1)
    head = counts.where(
        f"{_FREQUENCY_BIN_EXPR} > {cutoff_bin} AND octet_length(word) <= {_MAX_HEAD_WORD_LENGTH}"
    ).toArrow()
    return Lexicon(
        head.sort_by([("count", "descending"), ("word", "ascending")]),
        totals,
        n_texts,
        shortlist,
    )


def _plan_training_rounds(n_tokens: int) -> Iterator[tuple[int, int, int]]:
    """Yield each round's token range and worker count as ``(start, stop, n_workers)``."""
    start = 0
    round_size = _FIRST_TOKENS_PER_LEARNER
    tokens_per_worker = _FIRST_TOKENS_PER_LEARNER
    while start < n_tokens:
        stop = min(start + round_size, n_tokens)
        yield start, stop, math.ceil((stop - start) / tokens_per_worker)
        start = stop
        round_size = round_size * _ROUND_GROWTH
        tokens_per_worker = min(2 * tokens_per_worker, _MOST_TOKENS_PER_LEARNER)


def _train_and_average(texts: DataFrame, network: Network) -> np.ndarray:
    """Run one round of local SGD and return the averaged weights.

    Updates are aggregated in chunks on the executors, so the driver collects only one copy of the weights.
    """
    network_bc = broadcast_model(texts.sparkSession, network)
    schema = "chunk long, n_tokens long, change binary"

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_network = network_bc.value
        trainer = Trainer(base_network.shape, base_network.weights)
        for vocab, tokens, _ in _tokenize_all(batches):
            trainer.learn(base_network.lexicon.look_up(vocab)[0][tokens])
        delta = trainer.weights - base_network.weights
        for start in range(
            0, len(delta) if trainer.n_tokens else 0, _WEIGHTS_PER_CHUNK
        ):
            yield _build_update_batch(
                start, trainer.n_tokens, delta[start : start + _WEIGHTS_PER_CHUNK]
            )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            weighted_sum += np.frombuffer(row["change"], np.float32) * np.float64(
                row["n_tokens"]
            )
            n_tokens += row["n_tokens"]
        yield _build_update_batch(row["chunk"], n_tokens, weighted_sum / n_tokens)

    weights = network.weights.copy()
    for start, _, delta in (
        texts.mapInArrow(train_partition, schema)
        .groupBy("chunk")
        .applyInArrow(average_updates, schema)
        .collect()
    ):
        weights[start : start + _WEIGHTS_PER_CHUNK] += np.frombuffer(delta, np.float32)
    network_bc.unpersist()
    return weights


def _build_update_batch(start: int, n_tokens: int, delta: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "chunk": [start],
            "n_tokens": [n_tokens],
            "change": [delta.astype(np.float32).tobytes()],
        }
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for vocab, tokens, _ in _tokenize_all(batches):
        word_counts = pa.record_batch(
            {"word": vocab, "count": np.bincount(tokens, minlength=len(vocab))}
        )
        yield word_counts.filter(pc.not_equal(vocab, ""))


def _tokenize_all(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    return (
        _tokenize(batch["text"][row_slice])
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase and apply ``split_on_whitespace``, then drop empty tokens and append EOS (the empty string) to each text."""
    vocab, word_ids, offsets = split_on_whitespace(pc.ascii_lower(texts))
    is_nonempty = (pc.binary_length(vocab).to_numpy() > 0)[word_ids]
    offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    tokens = np.insert(word_ids[is_nonempty], offsets[1:], len(vocab))
    return (
        pa.concat_arrays([vocab.cast(pa.string()), pa.array([""])]),
        tokens,
        offsets + np.arange(len(offsets)),
    )


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Return each word's open class from its last byte, whose low bits match those of its last code point."""
    last_bytes = pc.binary_slice(
        pc.binary_join_element_wise(b"\0", words.cast(pa.binary()), b""), -1
    ).cast(pa.binary(1))
    return (
        np.frombuffer(last_bytes.buffers()[1], np.uint8, len(last_bytes)).astype(
            np.int32
        )
        % _OPEN_CLASSES
    )
