"""Label, sample and select documents, avoiding shuffles of the text column where possible."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    expr,
    octet_length,
    xxhash64,
)

from pagesift.operators.joins import (
    SaltedRows,
    fits_broadcast,
    lookup_join,
    split_by_keys,
    unique_column_name,
)
from pagesift.operators.ordering import get_top_n_per_group
from pagesift.workspace import checkpoint


def row_key() -> Column:
    """Return a non-null string key that distinguishes rows by ``doc_id`` and ``text``."""
    return concat_ws(":", "doc_id", F.hex(xxhash64("text"))).alias("row_key")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_label(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(text, label)`` using a 0/1 column of ``labels``. Null labels are ignored and conflicts resolve to 1."""
    doc_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(col(label_col) > 0).alias("label"))
    )
    return lookup_join(
        documents.select("doc_id", "text"), doc_labels, ["doc_id"]
    ).select("text", "label")


def sample_by_text(
    df: DataFrame, group_col: str, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample one row per distinct text, taking the lowest hashes up to ``max_texts`` and ``max_bytes`` per group."""
    hashed = df.withColumn("hash", xxhash64("text"))
    sizes = hashed.groupBy(group_col, "hash").agg(
        F.max(octet_length("text")).alias("size")
    )
    sizes = checkpoint(sizes.filter(col("size") <= max_bytes))
    # Hashes are uniform, so a group's count gives a threshold that keeps about twice as many texts as needed.
    # Only those candidates are shuffled to a single task.
    with_counts = lookup_join(
        sizes, checkpoint(sizes.groupBy(group_col).count()), [group_col]
    )
    candidates = with_counts.filter(
        (col("hash") / 2.0**64 + 0.5) * col("count") < 2 * max_texts + 32
    )
    # Sort very long texts last so that one of them cannot use up the byte budget ahead of the rest.
    window = Window.partitionBy(group_col).orderBy(
        col("size") > max_bytes // 16, "hash"
    )
    sampled = get_top_n_per_group(
        candidates, [group_col], ["hash"], max_texts
    ).withColumn("used", F.sum("size").over(window))
    sampled = checkpoint(
        sampled.filter(col("used") <= max_bytes).select(group_col, "hash")
    )
    return (
        lookup_join(hashed, sampled, [group_col, "hash"], "left_semi")
        .dropDuplicates([group_col, "hash"])
        .drop("hash")
    )


def select_rows_by_key(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one row of ``documents`` for each key marked ``chosen`` in ``selection``.

    ``selection`` has one ``(row_key, copies, chosen)`` row per key. Uses a semi join on the keys to keep or an anti
    join on the keys to drop, whichever set is smaller. If that set is too large to broadcast, only the documents
    that pass a Bloom filter of its keys are shuffled.
    """
    key_col, selection = unique_column_name(documents, "row_key"), checkpoint(selection)
    keyed = documents.withColumn(key_col, row_key())
    chosen_unique = expr("chosen AND copies = 1")
    chosen_duplicate = expr("chosen AND copies > 1")
    n_keys, n_unique, n_duplicate = selection.agg(
        count("*"), count_if(chosen_unique), count_if(chosen_duplicate)
    ).first()

    def filter_by_keys(condition: Column, how: str) -> DataFrame:
        keys = selection.filter(condition).select(col("row_key").alias(key_col))
        if fits_broadcast(keys):
            return keyed.join(broadcast(keys), key_col, how)
        candidates, unmatched = split_by_keys(keyed, keys)
        joined = SaltedRows.of(candidates, [key_col]).join(keys, how)
        return joined.unionByName(unmatched) if how == "left_anti" else joined

    selected = (
        filter_by_keys(chosen_unique, "left_semi")
        if 2 * n_unique <= n_keys
        else filter_by_keys(~chosen_unique, "left_anti")
    )
    if n_duplicate:
        selected = selected.union(
            filter_by_keys(chosen_duplicate, "left_semi").dropDuplicates([key_col])
        )
    return selected.drop(key_col)
