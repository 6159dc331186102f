"""Named queries that apply each operator, with its production parameters, to a directory of Parquet tables.

The tables are ``documents (doc_id, text, lang, source, ...)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)`` and ``embeddings (vec_id, embedding)``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    inline,
    lit,
    lower,
    lpad,
    to_json,
)

from pagesift.llm.decontamination import find_leaks
from pagesift.llm.infilling import InfillRule, fill_in_middle, restore_texts
from pagesift.llm.language_id import identify_languages, train_language_id_model
from pagesift.llm.lm_scoring import score_texts, train_text_model
from pagesift.llm.mixing import cyclic_weights, plan_mix
from pagesift.llm.neighbours import build_index, split_by_dimension, search
from pagesift.llm.packing import tokenize_and_split, pack_documents, pack_pieces
from pagesift.llm.quality import gumbel_top_k, importance_weights
from pagesift.llm.rows import in_fold, with_label
from pagesift.llm.sharding import shard_documents
from pagesift.llm.simhash import cluster_near_duplicates
from pagesift.llm.token_counts import count_tokens
from pagesift.llm.tokenizer import Tokenizer
from pagesift.llm.toxicity import THRESHOLD, score_toxicity, train_on_labels
from pagesift.sources.filesystem import escape_glob
from pagesift.sources.tables import repartition_for_parallelism, write_table
from pagesift.workspace import new_scratch_folder

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096
SHARDS = 24
NEIGHBOURS = 20
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
INFILLING = InfillRule(percent=50, spm_percent=80, seed=42)


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<tables_dir>/<name>.parquet``."""
    path = f"{tables_dir}/{name}.parquet"
    df = spark.read.parquet(escape_glob(path))
    return (
        repartition_for_parallelism(df, path, ["doc_id"]) if name == "documents" else df
    )


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    clusters = cluster_near_duplicates(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def lm_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a word-count model.

    One fifth of the documents are held out from training.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = in_fold(5, 1)
    scores = score_texts(documents, train_text_model(documents.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its toxic spans as JSON.

    One third of the documents are held out from training.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_on_labels(
        documents.filter(~held_out), read_corpus_table(spark, tables_dir, "labels")
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    spans = to_json("spans").alias("spans")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, spans
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the closest match's id, similarity and span."""
    documents, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    matches = find_leaks(documents, benchmark).selectExpr(
        "doc_id", "size(leaks) AS n_items", "get(leaks, 0) AS closest"
    )
    return matches.selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "coalesce(closest.similarity, 0D) AS similarity",
        "closest.item_id",
        "closest.start AS span_start",
        "closest.end AS span_end",
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language from its text alone.

    One quarter of the documents are held out from training.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, train_language_id_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_corpus_table(spark, tables_dir, "documents"))


def packing_manifest(
    documents: DataFrame, sequences_dir: str | None = None
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, with a token id checksum per piece.

    If ``sequences_dir`` is given, write the packed sequences there and derive the manifest from that output.
    """
    tokenizer = Tokenizer.from_file("word_bpe_49k.json")
    if not sequences_dir:
        pieces = tokenize_and_split(documents, tokenizer, SEQUENCE_TOKENS)
        return pack_pieces(
            pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
        )
    sequences = write_table(
        pack_documents(documents, tokenizer, SEQUENCE_TOKENS), sequences_dir
    )
    start = f"piece * {SEQUENCE_TOKENS}L AS start"
    checksum = "crc32(substr(ids, 4 * offset + 1, 4 * length))"
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.selectExpr(
        "doc_id",
        "piece",
        start,
        "length",
        f"{checksum} AS ids_crc32",
        "sequence_id",
        "offset",
    )


def token_counts(
    spark: SparkSession, tables_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Uses a new, empty cache unless ``cache_folder`` is given.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    tokenizer = Tokenizer.from_file("piece_bpe_32k.model")
    counts = count_tokens(
        documents, tokenizer, cache_folder or new_scratch_folder(spark, "token-counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by bytes, so no assignment is predicted for a larger shard count and ``grown_shard`` is null.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    checksummed = documents.select(
        "doc_id", "text", crc32(coalesce("text", lit(""))).alias("text_crc32")
    )
    return shard_documents(checksummed, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for each vector whose id is divisible by 20.

    Only other vectors of the same dimension are candidates.
    """
    indexes = map(
        build_index,
        split_by_dimension(read_corpus_table(spark, tables_dir, "embeddings")),
    )
    results = (
        search(index, index.entries.filter("vec_id % 20 = 0"), NEIGHBOURS)
        for index in indexes
    )
    return reduce(DataFrame.union, results)


def quality_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's importance weight against those labelled high quality, and whether it is sampled.

    The sampling fraction is the fraction of labelled documents that are high quality, or 1 if there are no labels.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    labelled = with_label(
        documents, read_corpus_table(spark, tables_dir, "labels"), "quality"
    )
    positive_rate = labelled.agg(expr("coalesce(avg(int(label)), 1D)")).first()[0]
    ranked = gumbel_top_k(
        importance_weights(documents, labelled.filter("label")),
        round(positive_rate * documents.count()),
    )
    return ranked.select("doc_id", "log_weight", "priority", "selected")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with its source's size and target."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    allocations = plan_mix(
        documents, cyclic_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).allotments()
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and restored texts."""
    transformed = fill_in_middle(
        read_corpus_table(spark, tables_dir, "documents"), INFILLING
    )
    return restore_texts(transformed, INFILLING).selectExpr(
        "doc_id",
        "n_tokens AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


INFILLING_SQL = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
               len(tokens) AS n,
               [('0x' || substr(sha256('42:' || doc_id), first, 8))::bigint FOR first IN [1, 9, 17, 25]] AS h
        FROM documents),
    cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               coalesce(array_to_string(tokens[1 : low], ''), '') AS prefix,
               coalesce(array_to_string(tokens[low + 1 : high], ''), '') AS middle,
               coalesce(array_to_string(tokens[high + 1 : n], ''), '') AS suffix,
               CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                    WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT doc_id, n, form,
           if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                            WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM cut"""
