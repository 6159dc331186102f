"""The command line: ``python -m pagesift.llm JOB TABLE OUTPUT``, or ``QUERY TABLES_DIR OUTPUT``."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagesift.llm import queries
from pagesift.llm.jobs import infill_corpus, mix_corpus, repair_chats
from pagesift.session import build_session
from pagesift.sources.filesystem import require_disjoint_paths
from pagesift.sources.tables import write_parquet

QUERIES = [
    queries.simhash_near_dedup,
    queries.lm_scoring,
    queries.toxicity,
    queries.benchmark_decontamination,
    queries.language_id,
    queries.best_fit_packing,
    queries.token_counts,
    queries.sharding,
    queries.nearest_neighbours,
    queries.quality_resampling,
    queries.source_mixing,
    queries.infilling,
]


def main(argv: list[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    options.pop("job")(SparkSession.getActiveSession() or build_session(), **options)


def _save_query(
    spark: SparkSession, query: Callable[..., DataFrame], tables_dir: str, output: str
) -> None:
    require_disjoint_paths(spark, tables_dir, output)
    write_parquet(query(spark, tables_dir), output)


def _source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagesift.llm",
        description="Prepare training data, or save a query's rows.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, summary: str, source: str, **defaults
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(**defaults)
        command.add_argument(source)
        command.add_argument("output")
        return command

    mix = add("mix", "Store a mix of the sources by weight.", "table", job=mix_corpus)
    mix.add_argument("weights", nargs="+", type=_source_weight, metavar="SOURCE=WEIGHT")
    mix.add_argument(
        "--others", type=float, help="the weight of each source that is not named"
    )
    mix.add_argument(
        "--share", type=float, help="the size of the mix, as a share of the table's"
    )
    mix.add_argument(
        "--max-epochs", type=float, help="how often a source may be repeated"
    )
    mix.add_argument(
        "--size-column", help="a column of token counts, to measure in place of words"
    )
    repair = add(
        "repair",
        "Store conversations with their structure repaired.",
        "table",
        job=repair_chats,
    )
    repair.add_argument(
        "--max-cost", type=int, help="leave out conversations whose repair costs more"
    )
    infill = add(
        "infill",
        "Store texts rearranged to fill in the middle.",
        "table",
        job=infill_corpus,
    )
    infill.add_argument("--percent", type=int, help="the share of texts to rearrange")
    infill.add_argument(
        "--spm-percent", type=int, help="the share of those that put the suffix first"
    )
    for drawing in (mix, infill):
        drawing.add_argument("--seed", type=int)
    for query in QUERIES:
        add(
            query.__name__,
            query.__doc__.splitlines()[0],
            "tables_dir",
            job=_save_query,
            query=query,
        )
    return parser


if __name__ == "__main__":
    main()
