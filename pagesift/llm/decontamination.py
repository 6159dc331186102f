"""Detect exact and fuzzy copies of benchmark items in training text using n-gram seeding and local alignment.

There are two kinds of seed. Every word 8-gram of an item is a seed, so no verbatim leak is missed, however many
items or documents share it. Rare word pairs (bigrams and 1-skip bigrams) are also seeds. An alignment's score can
only grow across such pairs, so they survive any edits that still qualify as a leak.

The first pass over the corpus counts the benchmark's words. Pair rarity is estimated from these unigram counts
rather than from pair counts, since a frequently copied leak makes its own pairs common. The second pass joins each
text to the broadcast seeds and aligns an item with every passage that reaches the seed weight threshold. The corpus
is not shuffled. A benchmark too large for one broadcast is processed in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)

from pagesift.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    slice_by_bytes,
    to_struct_array,
    total_counts,
    sanitized_text,
)
from pagesift.llm.rows import row_key
from pagesift.llm.tokens import Tokens, buckets, mix_hashes, ngrams
from pagesift.operators.joins import lookup_join, size_in_bytes, unique_column_name
from pagesift.workspace import checkpoint

MATCH, MISMATCH, GAP = 2, -1, -1
_CHUNK_WORDS = 128
_PASSAGE_CHUNKS = 4
_START_BITS = 12
_ALIGNMENTS_PER_CALL = 512
_UNSEEN_WORDS = 10**4
_MIN_ITEM_WORDS = 3
# Score gain between consecutive matches, by distance: adjacent (1), or one word apart in either sequence (2).
_PAIR_GAINS = {1: MATCH, 2: MATCH + GAP}
_HITS_PER_STEP = 2**20
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, similarity: double, start: long, end: long>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a copy of an item. Case, punctuation and whitespace are ignored.

    A matching word scores 2; a substitution, insertion or deletion scores -1. ``similarity`` is the best local
    alignment score divided by the score of an exact copy. A leak must reach ``min_similarity`` and the score of
    ``least_words`` matches, or match a shorter item in full. The score of ``enough_words`` matches always suffices.
    Items over 128 words are matched in overlapping chunks of that length. Items of one or two words never match,
    since they are indistinguishable from chance.

    An edited copy is detected if pairs rarer than ``seed_chance`` account for ``seeded_share`` of the required score.
    """

    min_similarity: float = 0.4
    least_words: int = 8
    enough_words: int = 13
    seed_chance: float = 1e-4
    seeded_share: float = 0.25
    block_bytes: int = 4 * 2**20

    def required_scores(self, sizes: np.ndarray) -> np.ndarray:
        required_words = np.clip(
            self.min_similarity * sizes, self.least_words, self.enough_words
        )
        return MATCH * np.minimum(required_words, sizes)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``(doc_id, leaks)`` for every document, matched against ``benchmark (item_id, text)``.

    ``leaks`` lists each matched item as ``(item_id, similarity, start, end)``, sorted by descending similarity and
    then by id. ``[start, end)`` is the character span of the best alignment. The list is empty for a clean, null or
    empty text. Items with identical text are deduplicated, keeping the smallest id; null items never match.
    """
    df, leaks = _with_leaks(documents.select("doc_id", "text"), benchmark, rule)
    sort_expr = "array_sort(transform(leaks, leak -> struct(-leak.similarity, leak))).leak AS leaks"
    return df.select("doc_id", leaks.alias("leaks")).selectExpr("doc_id", sort_expr)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak."""
    df, leaks = _with_leaks(documents, benchmark, rule)
    return df.where(F.size(leaks) == 0).drop(*set(df.columns) - set(documents.columns))


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, first column and last column of each item's best local alignment in its passage.

    Each cell packs its alignment's start column into its low bits. With a linear gap penalty, the gaps along a row
    reduce to a cumulative maximum, so each row is computed for all scoring matrices in one vectorized step.
    """
    match, mismatch, gap = (
        np.int32(score << _START_BITS) for score in (MATCH, MISMATCH, GAP)
    )
    initial_row = np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.tile(initial_row, (len(items), 1))
    best, gaps = row.copy(), initial_row * gap
    for word in items.T:
        row[:, 1:] = np.maximum(
            row[:, :-1] + np.where(passages == word[:, None], match, mismatch),
            row[:, 1:] + gap,
        )
        row = np.maximum.accumulate(np.maximum(row, initial_row) - gaps, axis=1) + gaps
        np.maximum(best, row, out=best)
    end = (best >> _START_BITS).argmax(axis=1)
    score, start = np.divmod(best[np.arange(len(items)), end], 1 << _START_BITS)
    return score, start, end - 1


def _with_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, Column]:
    items = checkpoint(
        benchmark.groupBy(sanitized_text()).agg(
            F.min("item_id").cast("long").alias("item_id")
        )
    )
    n_blocks = math.ceil(size_in_bytes(items) / rule.block_bytes)

    def match_block(block: DataFrame) -> Column:
        chunks = _ItemChunks(block.toArrow())
        seed_index = _SeedIndex(
            chunks,
            total_counts(documents, chunks.word_numbers, len(chunks.vocabulary) + 1),
            rule,
        )
        return apply_text_udf(
            documents.sparkSession, seed_index.find_leaks, _LEAKS_SCHEMA
        )

    if n_blocks <= 1:
        return documents, match_block(items)
    key_col = unique_column_name(documents, "row_key")
    leaks_col = unique_column_name(documents, "leaks")
    keyed = documents.withColumn(key_col, row_key())
    blocks = (
        items.where(pmod(xxhash64("text"), lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    matches = (
        checkpoint(keyed.select(key_col, explode(match_block(block)).alias(leaks_col)))
        for block in blocks
    )
    leaks_by_key = (
        reduce(DataFrame.union, matches)
        .groupBy(key_col)
        .agg(collect_set(leaks_col).alias(leaks_col))
    )
    return lookup_join(keyed, leaks_by_key, [key_col], "left"), coalesce(
        leaks_col, array().cast(_LEAKS_SCHEMA)
    )


class _ItemChunks:
    """A tokenized block of benchmark items, with long items split into chunks with 50% overlap."""

    def __init__(self, items: pa.Table):
        texts = items["text"].combine_chunks()
        tokenized = (Tokens(texts[batch]) for batch in slice_by_bytes(texts))
        words, sizes = map(
            np.concatenate,
            zip(*((tokens.hashes(), np.diff(tokens.bounds)) for tokens in tokenized)),
        )
        excess = np.maximum(sizes - _CHUNK_WORDS, 0)
        stride = _CHUNK_WORDS // 2
        n_chunks = np.where(sizes >= _MIN_ITEM_WORDS, -(-excess // stride) + 1, 0)
        self.item_ids = items["item_id"].combine_chunks()
        self.item = np.repeat(np.arange(len(sizes)), n_chunks)
        self.sizes = np.minimum(sizes, _CHUNK_WORDS)[self.item]
        starts = sizes_to_offsets(sizes)[self.item] + np.minimum(
            concat_ranges(0, n_chunks) * stride, excess[self.item]
        )
        self.words, self.starts = (
            words[concat_ranges(starts, self.sizes)],
            sizes_to_offsets(self.sizes)[:-1],
        )
        self.vocabulary = pd.Index(np.unique(self.words))

    def word_numbers(self, texts: pa.Array) -> np.ndarray:
        """Return each word's 1-based vocabulary index, or 0 for out-of-vocabulary words."""
        return self.vocabulary.get_indexer(Tokens(texts).hashes()) + 1


class _SeedIndex:
    """Inverted index from each seed hash to the chunks that contain it and its weight in each.

    A pair's weight is its alignment score gain. The rarer half of a chunk's pairs are indexed regardless of their
    probability, in case all its words have become common. A full n-gram meets the weight threshold on its own.
    """

    def __init__(self, chunks: _ItemChunks, word_counts: np.ndarray, rule: LeakRule):
        self._parts = chunks
        self._required = rule.required_scores(chunks.sizes)
        self._needed = self._required * rule.seeded_share
        ngram_sizes = np.minimum(chunks.sizes, rule.least_words)
        self._run_words = np.unique(ngram_sizes).tolist()
        self._run_weight = MATCH * _CHUNK_WORDS
        chunk_ids = np.repeat(np.arange(len(chunks.sizes)), chunks.sizes)
        freq = (word_counts[chunks.vocabulary.get_indexer(chunks.words) + 1] + 1) / (
            word_counts.sum() + _UNSEEN_WORDS
        )
        seeds = []
        for starts, distance, hashes, weight in self._grams_in(chunks.words, chunk_ids):
            if weight == self._run_weight:
                is_seed = ngram_sizes[chunk_ids[starts]] == distance + 1
            else:
                prob = pd.Series(freq[starts] * freq[starts + distance])
                is_seed = prob <= prob.groupby(chunk_ids[starts]).transform(
                    "median"
                ).clip(lower=rule.seed_chance)
            seeds.append(
                pd.DataFrame(
                    {"gram": hashes, "part": chunk_ids[starts], "weight": weight}
                )[is_seed]
            )
        seeds = pd.concat(seeds).groupby(["gram", "part"], as_index=False).max()
        seed_ids, self._grams = pd.factorize(seeds.gram)
        self._entries = seed_ids * len(chunks.sizes) + seeds.part.to_numpy()
        self._weights, self._filter_bits = (
            seeds.weight.to_numpy(np.int16),
            (4 * len(self._grams) + 1).bit_length(),
        )
        self._filter = np.zeros(2**self._filter_bits, bool)
        self._filter[buckets(self._grams.to_numpy(np.uint64), self._filter_bits)] = True

    def find_leaks(self, texts: pa.Array) -> pa.ListArray:
        tokens = Tokens(texts)
        words = tokens.hashes()
        matches = pd.concat(
            [
                self._aligned(tokens, words, *passages)
                for passages in self._passages(tokens, words)
            ]
        )
        best = matches.sort_values(
            ["text", "similarity"], ascending=[True, False]
        ).drop_duplicates(["text", "item"])
        start, end = tokens.offsets(best["first"].to_numpy(), best["last"].to_numpy())
        item_ids = self._parts.item_ids.take(best["item"].to_numpy())
        leaks = to_struct_array(
            item_id=item_ids,
            similarity=best["similarity"].to_numpy(),
            start=start,
            end=end,
        )
        return to_list_array(
            leaks, np.searchsorted(best["text"], np.arange(len(texts) + 1))
        )

    def _grams_in(
        self, words: np.ndarray, seq_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, int]]:
        """Yield the start positions, first-to-last word distance, hashes and maximum weight for each seed pattern."""
        mixed_hashes = mix_hashes(words)
        for distance, gain in _PAIR_GAINS.items():
            starts = np.flatnonzero(seq_ids[:-distance] == seq_ids[distance:])
            yield starts, distance, (mixed_hashes[:-distance] + words[distance:])[
                starts
            ], gain
        for n_words in self._run_words:
            starts, hashes = ngrams(words, seq_ids, n_words)
            yield starts, n_words - 1, hashes, self._run_weight

    def _hits(
        self, tokens: Tokens, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the position, chunk id and weight of each hit, batched by chunk range when many chunks share a seed."""
        matches, n_chunks = [], len(self._parts.sizes)
        for pos, _, hashes, weight in self._grams_in(words, tokens.text):
            candidates = np.flatnonzero(
                self._filter[buckets(hashes, self._filter_bits)]
            )
            seed = self._grams.get_indexer(hashes[candidates])
            matches.append(
                np.stack(
                    [pos[candidates], seed * n_chunks, np.full(len(seed), weight)]
                )[:, seed >= 0]
            )
        pos, base, weight = np.hstack(matches)
        n_hits = np.diff(
            np.searchsorted(self._entries, [base, base + n_chunks]), axis=0
        ).sum()
        for low, high in pairwise(
            np.linspace(0, n_chunks, n_hits // _HITS_PER_STEP + 2).astype(np.int64)
        ):
            start, stop = np.searchsorted(self._entries, [base + low, base + high])
            entry = concat_ranges(start, stop - start)
            hit = np.repeat(np.arange(len(pos)), stop - start)
            yield pos[hit], self._entries[entry] - base[hit], np.minimum(
                weight[hit], self._weights[entry]
            )

    def _passages(
        self, tokens: Tokens, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the chunk ids, start tokens and lengths of candidate passages.

        Each candidate surrounds a window of twice the chunk length whose hits reach the seed weight threshold.
        """
        for pos, chunk_ids, weight in self._hits(tokens, words):
            length = self._parts.sizes[chunk_ids]
            n_chunks = len(self._parts.sizes)
            tile = pos - (pos - tokens.bounds[tokens.text[pos]]) % length
            has_prev_tile = tile > tokens.bounds[tokens.text[pos]]
            keys = np.append(
                tile * n_chunks + chunk_ids,
                ((tile - length) * n_chunks + chunk_ids)[has_prev_tile],
            )
            keys, window = np.unique(keys, return_inverse=True)
            tile, chunk_ids = np.divmod(keys, max(n_chunks, 1))
            is_candidate = (
                np.bincount(window, np.append(weight, weight[has_prev_tile]))
                >= self._needed[chunk_ids]
            )
            tile = tile[is_candidate]
            chunk_ids = chunk_ids[is_candidate]
            text_ids = tokens.text[tile]
            length = self._parts.sizes[chunk_ids]
            start = np.maximum(tile - length, tokens.bounds[text_ids])
            yield chunk_ids, start, np.minimum(
                tile + (_PASSAGE_CHUNKS - 1) * length, tokens.bounds[text_ids + 1]
            ) - start

    def _aligned(
        self,
        tokens: Tokens,
        words: np.ndarray,
        chunk_ids: np.ndarray,
        start: np.ndarray,
        size: np.ndarray,
    ) -> pd.DataFrame:
        """Align the candidates and return ``(text, item, similarity, first, last)`` for those that score as leaks."""
        chunks = self._parts
        alignments = np.zeros((3, len(chunk_ids)), np.int64)
        for offset in range(0, len(chunk_ids), _ALIGNMENTS_PER_CALL):
            batch = slice(offset, offset + _ALIGNMENTS_PER_CALL)
            items = _pad_sequences(
                chunks.words,
                chunks.starts[chunk_ids[batch]],
                chunks.sizes[chunk_ids[batch]],
                0,
            )
            alignments[:, batch] = smith_waterman(
                items, _pad_sequences(words, start[batch], size[batch], 1)
            )
        score, first, last = alignments
        columns = {
            "text": tokens.text[start],
            "item": chunks.item[chunk_ids],
            "first": start + first,
            "last": start + last,
        }
        return pd.DataFrame(columns).assign(
            similarity=score / (MATCH * chunks.sizes[chunk_ids])
        )[score >= self._required[chunk_ids]]


def _pad_sequences(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pad_value: int
) -> np.ndarray:
    columns = np.arange(sizes.max())
    return np.where(
        columns < sizes[:, None],
        words.take(starts[:, None] + columns, mode="clip"),
        np.uint64(pad_value),
    )
