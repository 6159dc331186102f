"""Tests that repairs have minimum cost and break ties consistently for any partitioning. All chat turns are synthetic."""

import random
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, lit, size

from pagesift.llm import repair_paths as paths
from pagesift.llm.batches import sizes_to_offsets
from pagesift.llm.conversations import repair_conversations, repaired_messages
from pagesift.llm.repair_manifest import repair_manifest
from pagesift.llm.repair_paths import RepairCosts
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import generate_text
from tests.llm.dialogues import (
    find_best_edit_script,
    group_and_sort_messages,
    build_expected_manifest,
)

SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_ROLES = ["system", "user", "assistant", "tool"]
CODES = st.integers(0, 11)
COSTS = st.just(RepairCosts()) | st.builds(
    RepairCosts, *[st.integers(1, 4)] * 3, st.integers(0, 3)
)


def build_messages(codes: list[int]) -> list[tuple[str, str]]:
    return [
        (MESSAGE_ROLES[code // 3], (f"{i}.", f"{i}", "")[code % 3])
        for i, code in enumerate(codes)
    ]


def run_repair(
    costs: RepairCosts,
    segments: list[list[int]],
    boundary_states: list[tuple[int, int]],
) -> tuple[int, str]:
    entry_states, exit_states = np.array(boundary_states).T
    result = costs.repairs(
        np.array(sum(segments, []), int),
        sizes_to_offsets(list(map(len, segments))),
        entry_states[:, None],
        exit_states,
    )
    return result.cost.sum(), "".join(paths.EDITS[edit][0] for edit in result.edit)


def generate_conversation_rows(conv_id: int | None, n_rows: int) -> list[tuple]:
    rng = random.Random(conv_id or 0)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "sys",
        "tool",
        "User",
        "😀",
        "",
        None,
    ]
    texts = [
        "{}.",
        "{}?",
        "{}! \n",
        "{}.",
        "{}",
        "{}.\xa0",
        "Same.",
        "same",
        "",
        " \t\v",
        None,
    ]
    turns = [None, *range(-1, n_rows)]
    samples = (
        (rng.choice(turns), rng.choice(roles), rng.choice(texts)) for _ in range(n_rows)
    )
    return [
        (conv_id, turn, role, text and text.format(i))
        for i, (turn, role, text) in enumerate(samples)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    short_conversation_rows = [
        row
        for conv_id in range(1, 120)
        for row in generate_conversation_rows(conv_id, conv_id % 11)
    ]
    edge_case_rows = [
        (200, None, "user", "Only nulls?"),
        (201, 0, "user", generate_text(1, 100_000)),
        *[(202, 3, "user", "Again.")] * 30,
    ]
    return [
        *short_conversation_rows,
        *edge_case_rows,
        *generate_conversation_rows(None, 25),
        *generate_conversation_rows(-1, 300),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(CODES, max_size=4), COSTS)
def test_repair_matches_exhaustive_search(codes, costs):
    expected = find_best_edit_script(build_messages(codes), costs, try_all=True)
    assert expected == find_best_edit_script(build_messages(codes), costs)
    assert run_repair(costs, [codes], [(paths.START, paths.CLOSE)]) == expected[:2]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(CODES, min_size=1, max_size=7), min_size=2, max_size=6), COSTS)
def test_segmented_repair_matches_full_conversation_repair(segments, costs):
    transfers = costs.transfers(
        np.array(sum(segments, [])), sizes_to_offsets(list(map(len, segments)))
    )
    halves = np.array_split(transfers, 2)
    half_boundaries = costs.seams(
        [reduce(paths.compose, half) for half in halves], paths.START, paths.CLOSE
    )
    boundary_states = [
        states
        for half, endpoints in zip(halves, half_boundaries)
        for states in costs.seams(half, *endpoints)
    ]
    assert (
        run_repair(costs, segments, boundary_states)
        == find_best_edit_script(build_messages(sum(segments, [])), costs)[:2]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(CODES, max_size=20),
    st.lists(st.lists(CODES, max_size=4), min_size=2, max_size=6),
)
def test_edit_scripts_with_common_prefix_are_ranked_lexicographically(prefix, suffixes):
    segments = [prefix + suffix for suffix in suffixes]
    n_segments = len(suffixes)
    boundary_states = np.full((n_segments, 1), paths.START), np.full(
        n_segments, paths.CLOSE
    )
    ranks = (
        RepairCosts()
        .repairs(
            np.array(sum(segments, []), int),
            sizes_to_offsets(list(map(len, segments))),
            *boundary_states,
        )
        .rank
    )
    edit_scripts = [
        find_best_edit_script(build_messages(segment))[1] for segment in segments
    ]
    assert np.unique(ranks, return_inverse=True)[1].tolist() == list(
        map(sorted(set(edit_scripts)).index, edit_scripts)
    )


@pytest.mark.parametrize("part_messages", [1024, 7])
def test_manifest_matches_reference_for_edge_cases_and_long_conversations(
    spark, rows, part_messages, request
):
    if part_messages < 1024:
        request.getfixturevalue("large_data_plans")
    conflicting_columns = dict.fromkeys(
        ["key", "part", "seen", "position", "cost", "edits", "_part", "a.b"], lit("x")
    )
    messages_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    expected_ids_df = spark.range(125).toDF("conv_id")
    assert_rows(
        repair_manifest(messages_df, expected_ids_df, part_messages=part_messages),
        build_expected_manifest(rows, range(125)),
    )


def test_long_conversation_is_repaired_in_bounded_parts(spark, rows):
    costs = RepairCosts(rerole=5, delete=2)
    repairs_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), costs, part_messages=40
    ).cache()
    assert repairs_df.agg(F.max(size(array_compact("edits.old_role")))).first()[0] == 40
    actual = {conv_id: [] for conv_id, *_ in rows}
    for conv_id, *_, role, text in collect_rows(
        repaired_messages(repairs_df).orderBy("part", "step")
    ):
        actual[conv_id].append((role, text))
    repairs_df.unpersist()
    assert actual == {
        key: list(find_best_edit_script([row[1:] for row in messages], costs)[2])
        for key, messages in group_and_sort_messages(rows).items()
    }


def test_deletes_duplicate_message_and_reassigns_role(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (4, "tool", "Hello"),
    ]
    repairs = repair_conversations(
        spark.createDataFrame([(1, *turn) for turn in turns], SCHEMA)
    ).first()
    assert repairs.cost == 3 + 2 + 1
    assert list(map(tuple, repairs.edits)) == [
        ("Keep", 0, None, "system", "system", "Be brief."),
        ("Keep", 1, None, "user", "user", "Hi!"),
        ("Delete", 1, "duplicate", "user", "user", "Hi!"),
        ("Rerole", 4, "truncated", "tool", "assistant", "Hello"),
    ]


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    assert repair_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="cost"):
        RepairCosts(insert=0)
