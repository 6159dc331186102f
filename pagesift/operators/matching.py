"""Match many keywords against many texts without a cross join."""

from collections.abc import Iterator
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    collect_set,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pagesift.functions.text import first_line, split_lines
from pagesift.operators.automaton import KeywordAutomaton, match_tiles
from pagesift.operators.joins import SaltedRows
from pagesift.session import AUTOMATON_BYTES
from pagesift.workspace import checkpoint

# Upper bound on automaton memory, assuming one node per byte of each keyword.
_AUTOMATON_SIZE = "sum(64 * (octet_length(keyword) + 1L) + octet_length(scope))"


def match_keywords(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each text to the keywords found in its lines, counting the matching lines as ``hits``.

    ``texts`` needs an array column ``lines`` and ``keywords`` a string column ``keyword``; other columns are
    passed through. If ``keywords`` has a ``scope`` column, each keyword applies only to texts whose ``scopes``
    array (ordered broadest first) contains that scope. Empty keywords match every line; null keywords never match.

    If the keywords fit the automaton size limit, they are sent to every task and the texts are scanned once with
    no shuffle. Otherwise both sides are shuffled, and each task receives only the keywords relevant to its texts.
    """
    if "scope" not in keywords.columns:
        scoped_texts = texts.withColumn("scopes", expr("array('')"))
        return match_keywords(scoped_texts, keywords.withColumn("scope", lit(""))).drop(
            "scope"
        )
    keywords = keywords.dropna(subset=["keyword", "scope"])
    max_bytes = AUTOMATON_BYTES.of(texts.sparkSession)
    if (keywords.selectExpr(_AUTOMATON_SIZE).first()[0] or 0) <= max_bytes:
        return _match_without_sharding(texts, keywords)
    return _match_with_sharding(texts, keywords, max_bytes)


def match_pages(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per page and matching keyword, replacing the ``content`` column with ``link``."""
    texts = pages.withColumns(
        {"link": first_line("content"), "lines": split_lines("content")}
    )
    return match_keywords(texts.drop("content"), keywords)


def match_lines(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per input row and matching keyword, dropping the ``line`` column."""
    texts = lines.filter("line IS NOT NULL").withColumn("lines", array("line"))
    return match_keywords(texts.drop("line"), keywords).drop("hits")


def _match_without_sharding(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Match all keywords in every task. Only lines and scopes are sent to Python; other columns stay in the JVM."""
    keyword_table = keywords.toArrow().combine_chunks()

    @arrow_udf(_matches_type(keywords))
    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return starmap(KeywordAutomaton(keyword_table).match, batches)

    return texts.select(
        *_get_passthrough_columns(texts), inline(match_batches("lines", "scopes"))
    )


def _match_with_sharding(
    texts: DataFrame, keywords: DataFrame, max_bytes: int
) -> DataFrame:
    """Match a keyword list of any size by sharding both inputs.

    Texts are range-partitioned into balanced shards that co-locate each folder, so narrowly scoped keywords are
    routed to only one or two shards. If a shard's keywords do not fit in one automaton, they are hashed into buckets
    and the shard is searched once per bucket. A tile is one keyword bucket followed by a stream of the shard's texts.
    """
    partitioned = texts.repartitionByRange("scopes", xxhash64(*texts.columns))
    sharded = checkpoint(partitioned.withColumn("_shard", spark_partition_id()))
    shard_scopes = sharded.select("_shard", explode("scopes").alias("scope"))
    shards_by_scope = checkpoint(
        shard_scopes.groupBy("scope").agg(collect_set("_shard").alias("_shards"))
    )
    routed_keywords = SaltedRows.of(checkpoint(keywords), ["scope"]).join(
        shards_by_scope
    )
    shard_keywords = checkpoint(
        routed_keywords.select(*keywords.columns, explode("_shards").alias("_shard"))
    )
    bucket_counts = broadcast(
        shard_keywords.groupBy("_shard").agg(
            expr(f"ceil({_AUTOMATON_SIZE} / {max_bytes}) AS _shares")
        )
    )
    keyword_rows = shard_keywords.join(bucket_counts, "_shard").select(
        "_shard",
        pmod(xxhash64(*keywords.columns), "_shares").alias("_share"),
        struct(*keywords.columns).alias("_keyword"),
    )
    text_rows = sharded.join(bucket_counts, "_shard").withColumn(
        "_share", expr("explode(sequence(0, _shares - 1))")
    )
    combined = keyword_rows.unionByName(text_rows, allowMissingColumns=True)
    combined = combined.withColumn(
        "_tile", expr("shiftleft(bigint(_shard), 32) + _share")
    )
    tiles = combined.repartition("_tile").sortWithinPartitions(
        "_tile", isnull("_keyword")
    )
    match_udf = arrow_udf(match_tiles, _matches_type(keywords)).asNondeterministic()
    matched = tiles.withColumn(
        "_matches", match_udf("_tile", "_keyword", "lines", "scopes")
    )
    return matched.select(*_get_passthrough_columns(texts), inline("_matches"))


def _matches_type(keywords: DataFrame) -> ArrayType:
    return ArrayType(keywords.schema.toNullable().add("hits", "long"))


def _get_passthrough_columns(texts: DataFrame) -> list[str]:
    return [name for name in texts.columns if name not in ("lines", "scopes")]
