"""Tests that histogram-based bin packing matches sequential packing and that every token is packed exactly once."""

import os
import zlib
from collections import Counter
from itertools import batched, combinations

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.packing import best_two_fit, pack_documents, pack_pieces
from pagesift.llm.queries import best_fit_packing, packing_manifest
from pagesift.llm.tokenizer import Tokenizer
from tests.brute_force import table
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows

CAPACITY = 20


def pack_sequentially(lengths: list[int]) -> list[list[int]]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= CAPACITY:
                current_bin.append(length)
                unpacked.remove(length)
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= CAPACITY - sum(current_bin[:-1])
        ]
        if pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (
                    Counter([*unpacked, current_bin.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        bins.append(sorted(current_bin))
    return bins


def reference_token_chunks(
    tokenizer_file: str, rows: list[tuple], capacity: int
) -> list[tuple[int | None, int, bytes]]:
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    encodings = reference_tokenizer.encode_batch_fast(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    chunked_docs = (
        (row[0], enumerate(batched([*encoding.ids, 0], capacity)))
        for row, encoding in zip(rows, encodings)
    )
    return [
        (doc_id, chunk_index, np.array(ids, "<u4").tobytes())
        for doc_id, chunks in chunked_docs
        for chunk_index, ids in chunks
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=12), st.integers(1, 5))
def test_histogram_packing_matches_sequential_packing(lengths, copies):
    counts = np.bincount(np.array(lengths * copies, int), minlength=CAPACITY + 1)
    bins = [
        sorted(pattern.elements())
        for pattern, repeats in best_two_fit(counts)
        for _ in range(repeats)
    ]
    assert bins == pack_sequentially(lengths * copies)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert (
        list(best_two_fit(np.bincount([4, 4, 3, 3, 3, 3], minlength=11)))
        == [(Counter([4, 3, 3]), 1)] * 2
    )


def test_plan_stays_compact_for_a_trillion_chunks():
    counts = np.append(0, np.random.default_rng(0).integers(0, 10**9, 2048))
    plan = list(best_two_fit(counts))
    assert len(plan) < 10 * 2048
    assert sum(pattern.total() * repeats for pattern, repeats in plan) == counts.sum()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_token_ids_of_edge_case_rows(spark, name):
    tokenizer, actual = Tokenizer.from_file(name), []
    for _, ids, chunks in pack_documents(
        make_documents_df(spark, make_edge_case_rows()), tokenizer, 64
    ).collect():
        assert len(ids) == 4 * sum(chunk.length for chunk in chunks) <= 4 * 64
        actual += [
            (
                chunk.doc_id,
                chunk.piece,
                bytes(ids[4 * chunk.offset :][: 4 * chunk.length]),
            )
            for chunk in chunks
        ]
    assert Counter(actual) == Counter(
        reference_token_chunks(name, make_edge_case_rows(), 64)
    )


def test_query_packs_sequences_near_capacity(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    chunks = reference_token_chunks("word_bpe_49k.json", rows, 2048)
    actual = best_fit_packing(spark, sample_dir).toArrow()
    expected = [
        (doc_id, chunk_index, 2048 * chunk_index, len(ids) // 4, zlib.crc32(ids))
        for doc_id, chunk_index, ids in chunks
    ]
    assert_rows(
        actual.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    packed_pdf = actual.to_pandas().sort_values("offset")
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset + packed_pdf.length == end_offsets
    ).all() and end_offsets.max() <= 2048
    assert (
        packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 2048 + 1
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert packing_manifest(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )
