"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a sampling hash (``lot``) of its id and text. A source sampled for 2.4 epochs contributes every
document twice, plus a third copy of those whose hash is below a threshold. The threshold comes from a histogram of the
source's word counts by hash, refining only the bucket that contains it. No text is sorted or shuffled, reruns
select the same documents, and the mix for a smaller budget is a subset of the mix for a larger one.

All per-source computation uses DataFrames, so it scales to one source per website.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pagesift.operators.joins import lookup_join, quoted, unique_column_name
from pagesift.operators.ordering import with_position
from pagesift.workspace import checkpoint

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPIES_EXPR = "(epochs + int(lot < threshold))"
_LOT_BITS, _BITS_PER_LEVEL = 60, 12
_SEARCHES_PER_TASK = 256


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``quotas`` holds ``(source, share, source_size, target, epochs, threshold)`` per source and share."""

    measured: DataFrame
    quotas: DataFrame
    shares: tuple[float, ...]
    seed: int

    def allotments(self, share: float = 1.0) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies)`` for each planned row without rescanning text."""
        joined_df = lookup_join(
            self.measured, self._quotas_of(share).drop("source"), ["source_key"]
        )
        return joined_df.selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            f"{_COPIES_EXPR} AS copies",
        )

    def report(self) -> DataFrame:
        """Return ``(share, source, source_size, target, taken, n_documents, n_rows)`` for each share and source.

        ``taken`` and ``n_rows`` include repeated copies; ``n_documents`` does not. Text is not rescanned.
        """
        joined_df = lookup_join(
            self.measured, self.quotas.drop("source"), ["source_key"]
        )
        agg_exprs = (
            f"sum(size * {_COPIES_EXPR}) taken",
            f"count_if({_COPIES_EXPR} > 0) n_documents",
            f"sum({_COPIES_EXPR}) n_rows",
        )
        return joined_df.groupBy("share", "source", "source_size", "target").agg(
            *map(expr, agg_exprs)
        )

    def apply(self, documents: DataFrame, share: float = 1.0) -> DataFrame:
        """Return one row per sampled copy, with a zero-based ``epoch`` that replaces any existing column of that name.

        Rows from sources that are not in the plan are dropped.
        """
        key_col = unique_column_name(documents, "source_key")
        quota_col = unique_column_name(documents, "quota")
        quotas = (
            self._quotas_of(share)
            .select("source_key", struct("epochs", "threshold"))
            .toDF(key_col, quota_col)
        )
        joined_df = lookup_join(
            documents.withColumn(key_col, _source_key()), quotas, [key_col]
        )
        copies = col(quota_col)["epochs"] + (
            _sampling_hash(self.seed) < col(quota_col)["threshold"]
        ).cast("int")
        return (
            joined_df.filter(copies > 0)
            .withColumn("epoch", explode(sequence(lit(0), copies - 1)))
            .drop(key_col, quota_col)
        )

    def _quotas_of(self, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"the share {share} is not among those planned, {self.shares}"
            )
        return self.quotas.filter(col("share") == share)


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    shares: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    seed: int = 0,
    size_column: str | None = None,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` for each budget in one pass. ``shares`` are fractions of the total word count.

    Each budget is allocated to sources by weight. Targets are capped at ``max_epochs`` times the source size; the excess
    is redistributed, and is dropped only if every source is capped. Each source's sampled word count is within half a
    document of its target, and copy counts within a source differ by at most one.

    Document size is the number of words separated by ASCII whitespace, with no length limit; null text has size 0. Null
    is a valid source. Sources with zero size or weight are not sampled. Rows with the same id and text have the same
    hash, so they are treated as one document of their combined size. Empty input produces an empty plan.

    If ``size_column`` is set (e.g. ``n_tokens`` from ``count_tokens``), budgets use its units instead of words.
    Null or negative sizes are treated as 0.
    """
    shares = tuple(sorted(set(map(float, shares))))
    if not shares or shares[0] < 0 or max_epochs <= 0:
        raise ValueError(
            "there must be a share, none may be negative, and max_epochs must be positive"
        )
    doc_sizes = checkpoint(
        documents.select(
            "doc_id",
            "source",
            _source_key(),
            _document_size(size_column),
            _sampling_hash(seed),
        )
    )
    sources = checkpoint(
        weight_fn(
            doc_sizes.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
    )
    targets = _compute_targets(sources, shares, max_epochs).withColumns(
        {"epochs": expr("int(coalesce(floor(try_divide(target, source_size)), 0))")}
    )
    remainders = targets.selectExpr(
        "source_key", "share", "target - epochs * source_size AS wanted"
    ).filter("wanted > 0")
    quotas = targets.join(
        find_thresholds(doc_sizes, remainders), ["source_key", "share"], "left"
    ).fillna({"threshold": 0})
    return MixPlan(
        doc_sizes,
        _compact_and_checkpoint(quotas, sources.count() * len(shares)),
        shares,
        seed,
    )


def named_weights(
    weights: Mapping[str | None, float], others: float = 0
) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others``. The key ``None`` matches the null source."""
    weights_table = pa.table(
        {
            "source": pa.array(weights.keys(), pa.string()),
            "weight": pa.array(weights.values(), "float64"),
        }
    )

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = sources.sparkSession.createDataFrame(weights_table).select(
            _source_key(), "weight"
        )
        return sources.join(weights_df, "source_key", "left").fillna({"weight": others})

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        ranked_df = with_position(sources, [asc_nulls_last("source")])
        return ranked_df.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        ).drop("position")

    return add_weights


def find_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``(source_key, share, wanted)``, find the ``threshold`` on ``lot`` whose sample size is closest to ``wanted``.

    Each iteration splits the active buckets into 4096 sub-buckets and keeps only those where the cumulative size reaches
    a target. A bucket with a single hash value is included if the remaining target is at least half its size.
    """
    doc_sizes = doc_sizes.filter("size > 0").select("source_key", "size", "lot")
    searches = targets.withColumn("parent", lit(0))
    resolved_dfs = []
    bucket_key = ["source_key", "parent"]
    active_df = doc_sizes
    n_searches = targets.count()
    preceding_size = F.sum("size").over(
        Window.partitionBy(*bucket_key).orderBy("bucket")
    ) - col("size")
    for shift in range(_LOT_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        bucket = shiftright("lot", shift)
        parent = shiftright("lot", shift + _BITS_PER_LEVEL)
        histogram = active_df.groupBy(
            "source_key", parent.alias("parent"), bucket.alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("lot").alias("lowest"),
            F.max("lot").alias("highest"),
        )
        candidates = histogram.withColumn("below", preceding_size).join(
            searches, bucket_key
        )
        candidates = candidates.withColumn("wanted", expr("wanted - below"))
        boundaries = _compact_and_checkpoint(
            candidates.filter("wanted > 0 AND wanted <= size"), n_searches
        )
        threshold_expr = "lowest + int(2 * wanted >= size) AS threshold"
        resolved_dfs.append(
            boundaries.filter("lowest = highest").selectExpr(
                "source_key", "share", threshold_expr
            )
        )
        searches = boundaries.filter("lowest < highest").selectExpr(
            "source_key", "share", "wanted", "bucket AS parent"
        )
        if searches.isEmpty():
            break
        active_df = lookup_join(
            doc_sizes.withColumn("parent", bucket),
            searches.select(bucket_key),
            bucket_key,
            "left_semi",
        )
    return reduce(DataFrame.union, resolved_dfs)


def _compute_targets(
    sources: DataFrame, shares: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute the ``target`` size per source and share, proportional to weight and capped at ``max_epochs`` epochs."""
    total_size, min_weight = (
        sources.agg(F.sum("source_size"), F.min("weight")).fillna(0).first()
    )
    if min_weight < 0:
        raise ValueError("a weight must not be negative")
    cap = col("source_size") * float(max_epochs)
    levels = [
        struct(
            lit(share).alias("share"),
            _words_per_unit_weight(sources, cap, share * total_size),
        )
        for share in shares
    ]
    source_shares = sources.select("*", inline(array(*levels)))
    target = least(cap, col("level") * col("weight")).alias("target")
    return source_shares.select("source_key", "source", "share", "source_size", target)


def _words_per_unit_weight(sources: DataFrame, cap: Column, budget: float) -> Column:
    """Find the words per unit weight that exhaust the budget by water-filling, iterating until no more sources are capped."""
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * level
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_capped, capped_size, uncapped_weight = (
            sources.filter("weight > 0").agg(*agg_exprs).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return lit(level).alias("level")
        level = max(level, (budget - (capped_size or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _compact_and_checkpoint(df: DataFrame, n_searches: int) -> DataFrame:
    """Checkpoint one row per source and share, coalescing to avoid small files regardless of the shuffle partition count."""
    return checkpoint(df.coalesce(n_searches // _SEARCHES_PER_TASK + 1))


def _source_key() -> Column:
    """Return a non-null join key for ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _document_size(column: str | None) -> Column:
    if column:
        return greatest(col(quoted(column)).cast("long"), lit(0)).alias("size")
    return (
        regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _LOT_BITS
    ).alias("lot")
