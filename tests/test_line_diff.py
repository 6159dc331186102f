"""Tests that line diffs are minimal and transform the old version of a page into the new version."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.jobs.recrawl import write_line_diffs
from pagesift.operators.line_diff import find_unmatched_indices
from pagesift.plans.crawl import recrawl_line_diff
from pagesift.sources.tables import read_table
from tests.brute_force import page_lines, table
from tests.comparison import assert_rows


def lcs_length(old: list[str], new: list[str]) -> int:
    row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, row = row, [0]
        for i, new_line in enumerate(new):
            row.append(
                prev_row[i] + 1
                if old_line == new_line
                else max(prev_row[i + 1], row[-1])
            )
    return row[-1]


def drop_lines_at(lines: list[str], indices: list[int]) -> list[str]:
    dropped_indices = set(indices)
    return [line for i, line in enumerate(lines) if i not in dropped_indices]


def replay_changes(tables_dir: str) -> list[tuple[int, str, list[str], list[str]]]:
    """Replay deduplicated changes in order and return (change_id, path, old lines, new lines) for each."""
    lines_by_path = {
        row["path"]: page_lines(row["content"])
        for row in table(tables_dir, "crawl_pages")
    }
    unique_changes = {
        (row["changed_at"], row["change_id"]): row
        for row in table(tables_dir, "crawl_changes")
    }
    transitions = []
    for _, row in sorted(unique_changes.items()):
        old, lines_by_path[row["path"]] = lines_by_path.get(row["path"], []), (
            [] if row["deleted"] else page_lines(row["content"])
        )
        transitions.append(
            (row["change_id"], row["path"], old, lines_by_path[row["path"]])
        )
    return transitions


def counts(transitions: list[tuple]) -> list[tuple]:
    return [
        (
            *key,
            n_common := lcs_length(old, new),
            len(old) - n_common,
            len(new) - n_common,
        )
        for *key, old, new in transitions
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from("abcdx"), max_size=40),
    st.lists(st.sampled_from("abcdy"), max_size=40),
)
def test_unchanged_lines_form_longest_common_subsequence(old, new):
    removed, added = find_unmatched_indices(old, new)
    assert drop_lines_at(old, removed) == drop_lines_at(new, added) and len(old) - len(
        removed
    ) == lcs_length(old, new)


def test_diff_handles_long_page_with_moved_and_duplicate_lines():
    rng = random.Random(0)
    old = [rng.choice(["", "</p>", f"line {i}"]) for i in range(30_000)]
    new = old[300:] + old[:300]
    removed, added = find_unmatched_indices(old, new)
    assert (
        drop_lines_at(old, removed) == drop_lines_at(new, added) and len(removed) <= 300
    )


def test_recrawl_line_diff_returns_line_counts_per_change(spark, sample_dir):
    assert_rows(
        recrawl_line_diff(spark, sample_dir), counts(replay_changes(sample_dir))
    )


def test_applying_saved_diffs_reproduces_next_page_version(
    spark, awkward_dir, tmp_path, large_data_plans
):
    pages_df, changes_df = (
        read_table(spark, awkward_dir, name)
        for name in ("crawl_pages", "crawl_changes")
    )
    transitions = replay_changes(awkward_dir)
    edits = defaultdict(list)
    assert_rows(
        write_line_diffs(pages_df, changes_df, str(tmp_path / "edits")),
        counts(transitions),
    )
    for row in pq.read_table(tmp_path / "edits").sort_by("line_no").to_pylist():
        edits[row["change_id"], row["edit"]].append((row["line_no"] - 1, row["line"]))
    for change_id, _, old, new in transitions:
        patched_lines = list(old)
        assert all(
            patched_lines.pop(i) == line
            for i, line in reversed(edits[change_id, "removed"])
        )
        for i, line in edits[change_id, "added"]:
            patched_lines.insert(i, line)
        assert patched_lines == new
