"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
fits any model it needs on its input documents. Every stage except the last filters rows without modifying any
column. The first stage drops texts that are null, empty or have no letters, and the third drops duplicate rows.
Texts are processed in full regardless of length; only the last stage splits them. Ties are broken by the first name
for languages, by the smallest id for duplicates, and by id for pieces of equal length.
Every stage returns an empty table for empty input.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from pagesift.llm.batches import trigger_executor_gc
from pagesift.llm.decontamination import decontaminate
from pagesift.llm.language_id import filter_by_language, train_language_id_model
from pagesift.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    packing_manifest,
    read_corpus_table,
)
from pagesift.llm.simhash import drop_near_duplicates
from pagesift.llm.toxicity import drop_toxic, train_on_labels
from pagesift.sources.filesystem import require_disjoint_paths
from pagesift.workspace import materialize


def language_id(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents written in one of ``languages``, which defaults to all language labels in the input."""
    trigger_executor_gc(spark)
    return filter_by_language(docs, train_language_id_model(docs), languages)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to be toxic. Nothing is dropped if there are no toxic training examples."""
    trigger_executor_gc(spark)
    return drop_toxic(
        docs, train_on_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    trigger_executor_gc(spark)
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    trigger_executor_gc(spark)
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def best_fit_packing(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    sequences_folder: str | None = None,
) -> DataFrame:
    """Tokenize the documents and assign each piece a sequence and offset. Write the token ids if a folder is given."""
    trigger_executor_gc(spark)
    return packing_manifest(docs, sequences_folder)


STAGES = [
    ("language_id", language_id),
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    languages: Collection[str] | None = None,
    sequences_folder: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder.

    Returns the packing manifest. Training data ``(sequence_id, ids, pieces)`` is written to ``sequences_folder``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_options = {}
    if languages is not None:
        stage_options["language_id"] = {"languages": languages}
    if sequences_folder:
        require_disjoint_paths(spark, sf_dir, sequences_folder)
        stage_options["best_fit_packing"] = {"sequences_folder": sequences_folder}
    for name, stage in STAGES:
        docs = materialize(
            stage(spark, docs, sf_dir, **stage_options.get(name, {})), name
        )
    return docs
