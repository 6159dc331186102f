"""Tests that token counts match the tokenizer libraries and that cached texts are not re-encoded."""

import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from pagesift.llm.queries import token_counts
from pagesift.llm.token_counts import count_tokens
from pagesift.llm.tokenizer import Tokenizer
from tests.brute_force import table
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def reference_token_counts(rows: list[tuple]) -> list[tuple[int | None, int, int]]:
    processor = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    )
    return [
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text, *_ in rows
    ]


def test_token_counts_query_matches_sentencepiece(spark, sample_dir):
    counts = reference_token_counts(
        [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    )
    assert_rows(
        token_counts(spark, sample_dir), [(*row, row[-1] > 4096) for row in counts]
    )


def test_each_distinct_text_is_encoded_once_across_runs(spark, tmp_path, each_plan):
    for rows in (make_edge_case_rows()[:9], make_edge_case_rows()):
        counts_df = count_tokens(
            make_documents_df(spark, rows),
            Tokenizer.from_file(SENTENCEPIECE_MODEL),
            str(tmp_path),
        )
        assert_rows(counts_df, reference_token_counts(rows))
        assert len(pq.read_table(tmp_path)) == len({text or "" for _, text, _ in rows})


def test_cached_counts_are_scoped_to_their_tokenizer(spark, tmp_path):
    piece_tokenizer = Tokenizer.from_file(SENTENCEPIECE_MODEL)
    word_tokenizer = Tokenizer.from_file("word_bpe_49k.json")
    # Seed the cache with two copies of a fake count that only a cache hit can return.
    cache_entries = pa.table(
        {"digest": [hashlib.sha256(b"cat").digest()] * 2, "n_tokens": [99] * 2}
    )
    pq.write_to_dataset(
        cache_entries, tmp_path / f"tokenizer={piece_tokenizer.digest()}"
    )
    documents_df = make_documents_df(spark, [(1, "cat")])
    assert_rows(
        count_tokens(documents_df, piece_tokenizer, str(tmp_path)), [(1, 3, 99)]
    )
    assert_rows(count_tokens(documents_df, word_tokenizer, str(tmp_path)), [(1, 3, 1)])


def test_accepts_empty_table_and_rejects_unknown_tokenizer_format(spark, tmp_path):
    assert count_tokens(
        make_documents_df(spark, []),
        Tokenizer.from_file(SENTENCEPIECE_MODEL),
        str(tmp_path),
    ).isEmpty()
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.from_file("ranks.tiktoken")
