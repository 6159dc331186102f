"""Jobs that turn a Parquet table into training data: source mixing, chat repair and fill-in-the-middle.

Each job overwrites its output directory with two tables, ``data`` and ``report``, and returns the saved report. Any
previous output stays in place until both are complete. The input and output paths must not overlap.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    lit,
    raise_error,
    to_json,
    when,
)

from pagesift.llm.batches import sanitized_text
from pagesift.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_messages,
)
from pagesift.llm.infilling import InfillRule, fill_in_middle, restore_texts
from pagesift.llm.mixing import named_weights, plan_mix
from pagesift.operators.joins import lookup_join
from pagesift.sources.filesystem import escape_glob, replacing, require_disjoint_paths
from pagesift.sources.tables import read_parquet, write_parquet, write_table
from pagesift.workspace import checkpoint, materialize


def mix_corpus(
    spark: SparkSession,
    table: str,
    output: str,
    weights: Mapping[str | None, float],
    *,
    others: float = 0,
    share: float = 1,
    max_epochs: float = 3,
    seed: int = 0,
    size_column: str | None = None,
) -> DataFrame:
    """Write each ``(doc_id, text, source, ...)`` row as many times as ``plan_mix`` samples it, with its ``epoch``.

    ``others`` is the default weight for sources missing from ``weights``. The report is ``Mix.report``.
    """
    documents = _read_input_table(spark, table, output)
    weight_fn = named_weights(dict(weights), others)
    mix = plan_mix(
        documents,
        weight_fn,
        shares=[share],
        max_epochs=max_epochs,
        seed=seed,
        size_column=size_column,
    )
    with replacing(spark, output) as staging_dir:
        write_parquet(mix.apply(documents, share), f"{staging_dir}/data")
        write_parquet(report := mix.report(), f"{staging_dir}/report")
    return read_parquet(spark, report.schema, f"{output}/report")


def repair_chats(
    spark: SparkSession, table: str, output: str, *, max_cost: int | None = None
) -> DataFrame:
    """Run ``repair_conversations`` on ``(conv_id, turn, role, text)`` and write the ``repaired_messages``.

    A conversation whose repair cost exceeds ``max_cost`` is dropped entirely. The report is ``repair_report``
    for every conversation, plus a ``kept`` flag.
    """
    repairs = materialize(
        repair_conversations(_read_input_table(spark, table, output)), "repairs"
    )
    messages = repaired_messages(repairs)
    within_max_cost = lit(True)
    if max_cost is not None:
        # Encode the join key as JSON to make the join null-safe.
        within_max_cost = col("cost") <= max_cost
        join_key = to_json(array("conv_id")).alias("key")
        rejected_keys = checkpoint(
            repairs.groupBy("conv_id")
            .agg(F.sum("cost").alias("cost"))
            .filter(~within_max_cost)
            .select(join_key)
        )
        messages = repaired_messages(
            lookup_join(
                repairs.select("*", join_key), rejected_keys, ["key"], "left_anti"
            )
        )
    with replacing(spark, output) as staging_dir:
        write_parquet(messages, f"{staging_dir}/data")
        write_parquet(
            report := repair_report(repairs).withColumn("kept", within_max_cost),
            f"{staging_dir}/report",
        )
    return read_parquet(spark, report.schema, f"{output}/report")


def infill_corpus(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    percent: int = 50,
    spm_percent: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Apply ``fill_in_middle`` to each ``(doc_id, text)`` row and write ``(doc_id, form, text)``.

    Every text is round-trip checked during the write, and the job fails if one cannot be restored to its original.
    The report has the columns ``(form, n_documents, n_bytes)``.
    """
    rule = InfillRule(percent, spm_percent, seed)
    original = sanitized_text()
    restored = restore_texts(
        fill_in_middle(
            _read_input_table(spark, table, output).select("doc_id", original), rule
        ),
        rule,
    )
    restore_error = raise_error(
        concat_ws(" ", lit("cannot restore document"), "doc_id")
    )
    text = (
        when(expr("restored = text"), col("output"))
        .otherwise(restore_error)
        .alias("text")
    )
    with replacing(spark, output) as staging_dir:
        data = write_table(
            restored.select("doc_id", "form", text), f"{staging_dir}/data"
        )
        report = data.groupBy("form").agg(
            expr("count(*) n_documents"), expr("sum(octet_length(text)) n_bytes")
        )
        write_parquet(report, f"{staging_dir}/report")
    return read_parquet(spark, report.schema, f"{output}/report")


def _read_input_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    require_disjoint_paths(spark, table, output)
    return spark.read.parquet(escape_glob(table))
