"""Select documents similar to a trusted target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora each get a generative model over hashed unigrams and bigrams of words and symbols, fitted
on all of their rows. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise
to the log weights and taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from pagesift.llm.batches import apply_text_udf, total_counts
from pagesift.llm.rows import select_rows_by_key, row_key
from pagesift.llm.tokens import Tokens, buckets, mix_hashes, ngrams
from pagesift.operators.ordering import with_position
from pagesift.workspace import checkpoint


def importance_weights(
    documents: DataFrame, target: DataFrame, *, bucket_bits: int = 14
) -> DataFrame:
    """Return ``(doc_id, row_key, log_weight)`` with the natural log of each row's importance weight.

    ``target`` is any DataFrame with a ``text`` column. The target model is smoothed towards the raw model, so all
    log weights are 0 if ``target`` is empty. Null or empty texts always have a log weight of 0.
    """
    n_buckets = 2**bucket_bits

    def get_bucket_ids(texts: pa.Array) -> np.ndarray:
        return hashed_ngrams(texts, bucket_bits)[1]

    raw_counts, target_counts = (
        total_counts(df, get_bucket_ids, n_buckets) for df in (documents, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    log_ratio = np.log(
        (target_counts / raw_probs + n_buckets) / (target_counts.sum() + n_buckets)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        text_indices, bucket_ids = hashed_ngrams(texts, bucket_bits)
        return pa.array(
            np.bincount(text_indices, log_ratio[bucket_ids], len(texts)), pa.float64()
        )

    return documents.select(
        "doc_id",
        row_key(),
        apply_text_udf(documents.sparkSession, score_batch, "double").alias(
            "log_weight"
        ),
    )


def gumbel_top_k(weights: DataFrame, k: int, *, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed ``priority`` to the ``importance_weights`` output and flag the top ``k`` as ``selected``.

    The noise is a hash of the seed, id and text, so it is deterministic across task retries. Exactly ``k`` rows are
    selected, or all rows if there are fewer. Duplicate rows tie, so only some may be selected at the cutoff.
    Ranking uses a range-partitioned sort, so ``k`` can be as large as the table.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "row_key"), 12) + 0.5) / 2**52
    perturbed = checkpoint(
        weights.withColumn("priority", col("log_weight") - log(-log(uniform)))
    )
    ranked = with_position(perturbed, [desc("priority"), "row_key"])
    return ranked.withColumn("selected", col("position") <= k).drop("position")


def resample(
    documents: DataFrame,
    target: DataFrame,
    k: int,
    *,
    seed: int = 0,
    bucket_bits: int = 14
) -> DataFrame:
    """Sample ``k`` rows by importance weight, keeping all columns. The result is deduplicated by id and text."""
    ranked = gumbel_top_k(
        importance_weights(documents, target, bucket_bits=bucket_bits), k, seed=seed
    )
    selection = ranked.groupBy("row_key").agg(
        count("*").alias("copies"), F.max("selected").alias("chosen")
    )
    return select_rows_by_key(documents, selection)


def hashed_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = Tokens(texts, symbols=True)
    unigram_hashes = tokens.hashes()
    bigram_starts, bigram_hashes = ngrams(unigram_hashes, tokens.text, 2)
    return np.append(tokens.text, tokens.text[bigram_starts]), buckets(
        np.append(unigram_hashes, mix_hashes(bigram_hashes)), bucket_bits
    )
