"""Tests that the piece-table fill-in-the-middle transform matches string slicing and is reversible."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.infilling import InfillRule, fill_in_middle, restore_texts
from pagesift.llm.queries import INFILLING_SQL, infilling
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

ALWAYS_INFILL_RULE = InfillRule(percent=100)
RULES = [
    ALWAYS_INFILL_RULE,
    InfillRule(50, 80, 42),
    InfillRule(100, 50, 7, "«pre»", "«middle»", "§"),
]
FRAGMENTS = [*" \t\n\r\v\f\x1c\x85\xa0aé😀<>PSM«", "<P>", "<S", "M>", "pre»"]
COLUMNS = [
    "n_tokens",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "output_sha256",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id: int | None, text: str | None, rule: InfillRule) -> tuple:
    text, digest = text or "", sha256(f"{rule.seed}:{'' if doc_id is None else doc_id}")
    tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
    first_split_hash, second_split_hash, sample_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in rule.marks)
        or sample_hash % 100 >= rule.percent
    ):
        return len(tokens), "plain", None, None, text, sha256(text)
    middle_start, middle_end = sorted(
        split_hash % (len(tokens) + 1)
        for split_hash in (first_split_hash, second_split_hash)
    )
    prefix, middle, suffix = map(
        "".join,
        (tokens[:middle_start], tokens[middle_start:middle_end], tokens[middle_end:]),
    )
    parts = {
        "p": rule.prefix_mark + prefix,
        "m": rule.middle_mark + middle,
        "s": rule.suffix_mark + suffix,
    }
    form = "spm" if form_hash % 100 < rule.spm_percent else "psm"
    output = "".join(parts[letter] for letter in form)
    return len(tokens), form, len(prefix), len(middle), output, sha256(output)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    st.integers(),
    st.sampled_from(RULES),
)
def test_transform_matches_reference_and_round_trips(texts, first_id, rule):
    ids = range(first_id, first_id + len(texts))
    transformed = rule.transform(
        pa.array(["before", *texts, "after"])[1:-1], pa.array(map(str, ids))
    )
    assert [tuple(row.values()) for row in transformed.to_pylist()] == [
        reference_infill(*row, rule) for row in zip(ids, texts)
    ]
    restored = rule.restore(
        transformed.field("output"), transformed.field("form")
    ).to_pylist()
    assert [tuple(row.values()) for row in restored] == [
        (text, sha256(text)) for text in texts
    ]


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [row[:2] for row in make_edge_case_rows()] + [
        (20, "has <M> already"),
        (21, f"{generate_text(21, 2000, 'east')}\n" * 500),
    ]
    corpus_df = make_documents_df(spark, rows)
    transformed_df = fill_in_middle(corpus_df, ALWAYS_INFILL_RULE)
    assert set(transformed_df.columns) == {*corpus_df.columns, *COLUMNS}
    transformed_df.drop("text").write.parquet(str(tmp_path / "transformed"))
    stored_df = spark.read.parquet(str(tmp_path / "transformed"))
    assert_rows(
        stored_df.select("doc_id", *COLUMNS),
        [(row[0], *reference_infill(*row, ALWAYS_INFILL_RULE)) for row in rows],
    )
    restored_df = restore_texts(stored_df, ALWAYS_INFILL_RULE).select(
        "doc_id", "restored", "_result"
    )
    assert_rows(restored_df, [(doc_id, text or "", "_result") for doc_id, text in rows])


def test_restore_returns_null_for_malformed_output(spark):
    # All rows except the first are deliberately malformed.
    rows = [
        ("<P>a<S>c<M>b", "psm"),
        ("<P>a<S>c<M>b", "spm"),
        ("<P>a<S>c", "psm"),
        ("x<P>a<S>c<M>b", "psm"),
    ]
    rows += [("<S>c<P>a<M>b", "other"), ("abc", None), (None, "plain")]
    restored_df = restore_texts(
        spark.createDataFrame(rows, "output string, form string").coalesce(1)
    )
    assert_rows(
        restored_df.select("restored", "restored_sha256"),
        [("abc", sha256("abc"))] + [(None, None)] * 6,
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(infilling(spark, sample_dir), sample_dir, INFILLING_SQL)


def test_handles_empty_input_and_rejects_ambiguous_sentinels(spark):
    assert restore_texts(fill_in_middle(make_documents_df(spark, []))).collect() == []
    for sentinel in ("", "<S>", "<S>2", "<<P>"):
        with pytest.raises(ValueError, match="sentinel"):
            InfillRule(prefix_mark=sentinel)
