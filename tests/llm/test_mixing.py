"""Tests that histogram thresholds match a full sort, targets follow the weights, and smaller mixes are subsets of larger ones."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

import pytest
from pyspark.sql import functions as F

from pagesift.llm.mixing import cyclic_weights, find_thresholds, named_weights, plan_mix
from pagesift.llm.queries import source_mixing
from tests.brute_force import table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

SOURCES = ["hot"] * 12 + ["b", "b", "b", "Z", "Z", "é", "😀", "～", "", None]


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    targets = {}
    active_weights = {source: weight for source, weight in weights.items() if weight}
    while active_weights:
        budget_per_weight = Fraction(budget - sum(targets.values())) / sum(
            active_weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in active_weights
                if budget_per_weight * active_weights[source]
                > max_epochs * sizes[source]
            ]
        ):
            targets |= {
                source: float(budget_per_weight * weight)
                for source, weight in active_weights.items()
            }
            break
        targets |= {
            source: max_epochs * sizes[source]
            for source in capped_sources
            if active_weights.pop(source)
        }
    return dict.fromkeys(sizes, 0) | targets


def assign_round_robin_weights(sizes: dict) -> dict:
    return dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )


def select_closest_prefix(sizes_by_key: dict[int, int], target_size: float) -> set[int]:
    """Return the prefix of sorted sampling keys whose total size is closest to the target, preferring the longer on ties."""
    keys = sorted(sizes_by_key)
    errors = [
        abs(total - target_size)
        for total in accumulate((sizes_by_key[key] for key in keys), initial=0)
    ]
    return set(
        keys[: min(range(len(errors)), key=lambda count: (errors[count], -count))]
    )


def create_corpus_df(spark, rows: list[tuple]):
    return make_documents_df(spark, rows).withColumnRenamed("lang", "source")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    regular_rows = [
        (100 + seed, generate_text(seed, rng.randint(1, 200)), rng.choice(SOURCES))
        for seed in range(1500)
    ]
    return [
        *regular_rows,
        *make_edge_case_rows(),
        (50, "so few", "tiny"),
        (51, " ", "wordless"),
    ]


def test_allocations_match_sort_based_reference_for_each_budget(spark, rows, each_plan):
    mix = plan_mix(
        create_corpus_df(spark, rows), cyclic_weights([1, 2, 3]), shares=[0.3, 1]
    )
    doc_stats = collect_rows(mix.measured.select("doc_id", "source", "size", "lot"))
    key_sizes_by_source = defaultdict(Counter)
    assert Counter(row[:3] for row in doc_stats) == Counter(
        (row[0], row[2], count_tokens(row[1])) for row in rows
    )
    for _, source, size, sampling_key in doc_stats:
        key_sizes_by_source[source][sampling_key] += size
    sizes = {
        source: sizes_by_key.total()
        for source, sizes_by_key in key_sizes_by_source.items()
    }
    for share in mix.shares:
        targets, copies = (
            reference_budget_allocation(
                sizes, assign_round_robin_weights(sizes), share * sum(sizes.values())
            ),
            {},
        )
        assert targets["tiny"] == 3 * sizes["tiny"] and targets["wordless"] == 0
        for source, sizes_by_key in key_sizes_by_source.items():
            epochs, remainder = divmod(targets[source], sizes[source] or 1)
            partial_epoch_keys = select_closest_prefix(+sizes_by_key, remainder)
            copies |= {
                (source, sampling_key): epochs + (sampling_key in partial_epoch_keys)
                for sampling_key in sizes_by_key
            }
        expected = [
            (
                *row[:3],
                sizes[row[1]],
                float(targets[row[1]]),
                int(copies[row[1], row[3]]),
            )
            for row in doc_stats
        ]
        assert_rows(
            mix.allotments(share).filter("size > 0"),
            [row for row in expected if row[2]],
        )
        assert mix.allotments(share).filter("copies BETWEEN 0 AND 3").count() == len(
            rows
        )


def test_thresholds_distinguish_sampling_keys_differing_only_in_low_bits(spark):
    sampling_keys_df = spark.range(1000).selectExpr(
        "'a' AS source_key", "10L AS size", "123456789 + id AS lot"
    )
    targets_df = spark.createDataFrame(
        [("a", 1.0, 2504.0), ("a", 2.0, 2505.0)], ["source_key", "share", "wanted"]
    )
    assert_rows(
        find_thresholds(sampling_keys_df, targets_df),
        [("a", 1.0, 123456789 + 250), ("a", 2.0, 123456789 + 251)],
    )


def test_mixes_are_nested_and_independent_of_partitioning(spark, rows):
    corpus_df = create_corpus_df(spark, rows)
    weight_fn = named_weights({"hot": 1, "b": 4, None: 2, "Z": 0}, others=0.5)
    mix = plan_mix(corpus_df, weight_fn, shares=[0, 0.1, 1, 50])
    samples = [
        Counter(
            collect_rows(
                mix.apply(corpus_df, share).select("doc_id", "source", "epoch")
            )
        )
        for share in mix.shares
    ]
    assert not samples[0] and all(
        smaller < larger for smaller, larger in pairwise(samples)
    )
    assert samples[-1].total() == 3 * sum(
        source not in ("Z", "wordless") for *_, source in rows
    )
    assert samples[2].total() == mix.allotments().agg(F.sum("copies")).first()[0]
    resampled_df = plan_mix(corpus_df.repartition(7), weight_fn).apply(corpus_df)
    assert resampled_df.columns == [*corpus_df.columns, "epoch"]
    assert (
        Counter(collect_rows(resampled_df.select("doc_id", "source", "epoch")))
        == samples[2]
    )


def test_query_totals_are_within_half_a_document_of_each_target(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in table(sample_dir, "documents")}
    sizes = defaultdict(list)
    sampled_tokens = Counter()
    for row in docs_by_id.values():
        sizes[row["source"]].append(count_tokens(row["text"]))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = reference_budget_allocation(
        totals, assign_round_robin_weights(totals), sum(totals.values())
    )
    actual = source_mixing(spark, sample_dir).toArrow()
    source_stats = {
        source: (total, float(targets[source])) for source, total in totals.items()
    }
    expected = [
        (doc_id, count_tokens(row["text"]), *source_stats[row["source"]])
        for doc_id, row in docs_by_id.items()
    ]
    assert_rows(actual.drop_columns("taken"), expected)
    for doc_id, size, *_, n_tokens in collect_rows(actual):
        assert n_tokens in (0, size, 2 * size, 3 * size)
        sampled_tokens[docs_by_id[doc_id]["source"]] += n_tokens
    assert all(
        abs(sampled_tokens[source] - target) <= max(sizes[source]) / 2
        for source, target in targets.items()
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    mix = plan_mix(create_corpus_df(spark, []), cyclic_weights([1]))
    assert mix.allotments().isEmpty()
    with pytest.raises(ValueError, match="not among"):
        mix.allotments(0.5)
    with pytest.raises(ValueError, match="negative"):
        plan_mix(create_corpus_df(spark, [(1, "a", "a")]), named_weights({"a": -1}))
