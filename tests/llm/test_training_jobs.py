"""Tests that job outputs match their reports and pure-Python references. All chat turns are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagesift.llm.__main__ import main
from pagesift.llm.infilling import InfillRule
from pagesift.llm.jobs import infill_corpus, mix_corpus, repair_chats
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import generate_text
from tests.llm.dialogues import (
    find_best_edit_script,
    group_and_sort_messages,
    build_expected_manifest,
)
from tests.llm.test_conversations import generate_conversation_rows
from tests.llm.test_infilling import reference_infill

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "size": pa.int64(),
    }
)
CHAT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


@pytest.fixture
def save(tmp_path):
    def save_rows(rows: list[tuple], schema: pa.Schema) -> str:
        path = tmp_path / f"{schema.names[0]}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            path,
        )
        return str(path)

    return save_rows


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_mix_by_token_count_matches_its_report(spark, save, output):
    rows = [
        (doc_id, "one", "books" if doc_id % 4 else "web", doc_id % 7 + 1)
        for doc_id in range(400)
    ]
    rows += [
        (400, None, "web", None),
        (401, "", "web", -5),
        (402, "unnamed", None, 9),
        rows[0],
    ]
    main(
        [
            "mix",
            save(rows, DOCUMENT_SCHEMA),
            output,
            "web=3",
            "books=1",
            "--share",
            "0.5",
            "--size-column",
            "size",
        ]
    )
    budget = sum(max(row[3] or 0, 0) for row in rows) / 2
    data = collect_rows(pq.read_table(f"{output}/data"))
    report = {
        row["source"]: row for row in pq.read_table(f"{output}/report").to_pylist()
    }
    assert {row[:4] for row in data} <= set(rows) and len(report) == 3
    for source, target in {"web": budget * 3 / 4, "books": budget / 4, None: 0}.items():
        source_rows = [row for row in data if row[2] == source]
        sampled_size = sum(max(row[3] or 0, 0) for row in source_rows)
        n_documents = sum(row[4] == 0 for row in source_rows)
        actual = [
            report[source][name]
            for name in ("target", "taken", "n_documents", "n_rows")
        ]
        assert actual == [
            pytest.approx(target),
            sampled_size,
            n_documents,
            len(source_rows),
        ]
        assert abs(sampled_size - target) <= 3.5


def test_chats_over_max_cost_are_reported_but_not_written(
    spark, save, output, each_plan
):
    rows = [
        row
        for conv_id in range(1, 40)
        for row in generate_conversation_rows(conv_id, conv_id % 6)
    ] + generate_conversation_rows(None, 25)
    main(["repair", save(rows, CHAT_SCHEMA), output, "--max-cost", "6"])
    edit_scripts = {
        conv_id: find_best_edit_script([row[1:] for row in messages])
        for conv_id, messages in group_and_sort_messages(rows).items()
    }
    retained_ids = sorted(
        conv_id for conv_id, script in edit_scripts.items() if script[0] <= 6
    )
    assert 0 < len(retained_ids) < len(edit_scripts) - 1
    assert_rows(
        pq.read_table(f"{output}/report"),
        [(*row[:-1], row[0] in retained_ids) for row in build_expected_manifest(rows)],
    )
    data = pq.read_table(f"{output}/data").sort_by(
        [(name, "ascending") for name in ("conv_id", "part", "step")]
    )
    expected = [
        (conv_id, *message)
        for conv_id in retained_ids
        for message in edit_scripts[conv_id][2]
    ]
    assert collect_rows(data.select(["conv_id", "role", "text"])) == expected


def test_infill_overwrites_existing_output(spark, save, output):
    rows = [
        *((doc_id, generate_text(doc_id, 20)) for doc_id in range(40)),
        (40, None),
        (41, ""),
        (42, "a <M> b"),
        (None, "é"),
    ]
    input_path = save(rows, DOCUMENT_SCHEMA)
    assert [
        row.form
        for row in infill_corpus(spark, input_path, output, percent=0).collect()
    ] == ["plain"]
    main(["infill", input_path, output, "--percent", "90", "--seed", "3"])
    reference_rows = [
        (doc_id, *reference_infill(doc_id, text, InfillRule(percent=90, seed=3)))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, form, text) for doc_id, _, form, _, _, text, _ in reference_rows
    ]
    assert_rows(pq.read_table(f"{output}/data"), expected)
    form_counts = Counter(form for _, form, _ in expected)
    bytes_by_form = {
        form: sum(len(row[2].encode()) for row in expected if row[1] == form)
        for form in form_counts
    }
    assert_rows(
        pq.read_table(f"{output}/report"),
        [(form, form_counts[form], bytes_by_form[form]) for form in form_counts],
    )


def test_empty_input_gives_empty_report_and_overlapping_paths_are_rejected(
    spark, save, output, tmp_path
):
    assert repair_chats(spark, save([], CHAT_SCHEMA), output).isEmpty()
    assert infill_corpus(spark, save([], DOCUMENT_SCHEMA), output).isEmpty()
    assert mix_corpus(spark, save([], DOCUMENT_SCHEMA), output, {"web": 1}).isEmpty()
    with pytest.raises(ValueError, match="overlaps"):
        infill_corpus(spark, save([], DOCUMENT_SCHEMA), str(tmp_path))
