"""Tests that SimHash near-duplicate clusters match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.components import connected_components
from pagesift.llm.queries import simhash_near_dedup
from pagesift.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    compute_fingerprints,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from tests.brute_force import table
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def reference_simhash(text: str | None, shingle_length: int = 4) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + shingle_length])
        for start in range(max(len(words) - shingle_length + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(fingerprints: list[int], radius: int = 4) -> list[int]:
    """Label each fingerprint with the lowest index reachable through pairs within the Hamming radius."""
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(bits))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(bits)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=6))
def test_some_mask_excludes_all_flipped_bits_within_radius(bits):
    assert any(
        mask & sum(1 << bit for bit in bits) == 0 for mask in covering_masks(len(bits))
    )


def test_masks_keep_about_half_of_the_bits():
    assert {(mask % 2**64).bit_count() for mask in covering_masks(4)} <= {32, 33, 34}


@pytest.mark.parametrize("length", [1, 4, 7])
def test_edge_case_fingerprints_match_reference_across_shingle_lengths(spark, length):
    tied_row = (20, "heads tails")
    repeated_shingle_row = (21, "again " * 70_000 + generate_text(21, 9000))
    rows = [*make_edge_case_rows(), tied_row, repeated_shingle_row]
    expected = [
        (row[0], to_signed_int64(reference_simhash(row[1], length))) for row in rows
    ]
    assert_rows(
        compute_fingerprints(make_documents_df(spark, rows), length).select(
            "doc_id", "fingerprint"
        ),
        expected,
    )


def test_near_dedup_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], reference_simhash(row["text"]))
        for row in table(sample_dir, "documents")
    )
    roots = find_connected_components([fingerprint for _, fingerprint in rows])
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root][0])
        for (doc_id, fingerprint), root in zip(rows, roots)
    ]
    assert_rows(simhash_near_dedup(spark, sample_dir), expected)


def test_skewed_buckets_preserve_connectivity(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(1, 9)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    )
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        4,
        bucket_rows=16,
    )
    roots = find_connected_components(fingerprints)
    expected = [
        (fingerprint, fingerprints[root])
        for fingerprint, root in zip(fingerprints, roots)
        if roots.count(root) > 1
    ]
    assert 100 < len(expected) < len(fingerprints)
    assert_rows(connected_components(edges_df), expected)


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (5, 5),
        (777, 777),
    ]
    expected = [
        *((node, 0) for node in path_nodes),
        *((node, 100) for node in [999, *range(100, 200)]),
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges * 2, "a long, b long")),
        expected,
    )


@pytest.fixture(scope="module")
def odd_and_edited() -> list[tuple]:
    """Return ``(doc_id, text, fingerprint, index of the cluster's first row)`` tuples, with null IDs last."""
    near_duplicates = [(100 + i, f"{generate_text(1, 400)} {i}") for i in range(20)]
    rows = sorted(
        [row[:2] for row in make_edge_case_rows()] + near_duplicates,
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    fingerprints = [to_signed_int64(reference_simhash(text)) for _, text in rows]
    return [
        (*row, fingerprint, root)
        for row, fingerprint, root in zip(
            rows, fingerprints, find_connected_components(fingerprints)
        )
    ]


def test_assigns_every_edge_case_row_to_its_cluster(spark, odd_and_edited):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, [row[:2] for row in odd_and_edited])
    )
    assert_rows(
        clusters_df,
        [
            (doc_id, fingerprint, odd_and_edited[root][0])
            for doc_id, _, fingerprint, root in odd_and_edited
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(
    spark, odd_and_edited, large_data_plans
):
    documents_df = make_documents_df(spark, [row[:2] for row in odd_and_edited])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {odd_and_edited[root][:2] for *_, root in odd_and_edited},
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
