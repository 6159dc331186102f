"""Command-line interface: ``python -m pagesift <command>``."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pagesift.jobs.ingest import compact_pages, ingest_lines
from pagesift.jobs.search import rank_hits, search_directory
from pagesift.jobs.word_count import count_directory
from pagesift.operators.file_health import check_files
from pagesift.operators.search import build_report_lines
from pagesift.plans.catalog import QUERIES, Query
from pagesift.session import build_session
from pagesift.sources.filesystem import require_disjoint_paths
from pagesift.sources.packed_files import pack_files
from pagesift.sources.tables import write_parquet, write_table
from pagesift.streaming.files import LiveWordCount


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success and 1 if the job failed."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except (OSError, ValueError, PySparkException) as error:
        print(f"pagesift: {error}", file=sys.stderr)
        return 1
    except Py4JJavaError as error:
        print(f"pagesift: {error.java_exception.getMessage()}", file=sys.stderr)
        return 1
    return 0


def _print_results(
    job: Callable[..., DataFrame], spark: SparkSession, **options
) -> None:
    results = job(spark, **options)
    if not options["report_folder"]:
        for row in build_report_lines(results).toLocalIterator():
            print(row.line)


def _run_file_check(spark: SparkSession, input_folder: str, report_folder: str) -> None:
    require_disjoint_paths(spark, input_folder, report_folder)
    report = write_table(check_files(pack_files(spark, input_folder)), report_folder)
    report.groupBy("hidden", "status").count().orderBy("hidden", "status").show()


def _run_streaming_word_count(
    spark: SparkSession, input_folder: str, state_folder: str, every: str | None
) -> None:
    LiveWordCount(spark, state_folder).watch(input_folder, every=every)


def _run_query(
    spark: SparkSession, query: Query, tables_dir: str, output: str | None, **options
) -> None:
    if output:
        require_disjoint_paths(spark, tables_dir, output)
        write_parquet(query(spark, tables_dir, **options), output)
    else:
        query(spark, tables_dir, **options).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagesift", description="Search and count the text of crawled pages."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command, summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    run_search = partial(_print_results, search_directory)
    run_rank = partial(_print_results, rank_hits)
    search = add_command(
        "search",
        run_search,
        "rank a crawl's links for a keyword",
        "input_folder",
        "output_folder",
        "keyword",
    )
    search.add_argument(
        "--delimiter", help="text that ends a record, in place of line ends"
    )
    search.add_argument(
        "--max-line-bytes", type=int, help="skip records of this many bytes or more"
    )
    search.add_argument(
        "--full-paths",
        action="store_true",
        help="save fully qualified paths, not relative ones",
    )
    rank = add_command(
        "rank",
        run_rank,
        "rank the links of a search's saved hits",
        "input_folder",
        "hits",
        "keyword",
    )
    for command_parser in (search, rank):
        command_parser.add_argument(
            "--report-folder",
            help="write the listing here, in parallel, instead of printing it",
        )
    add_command(
        "count",
        count_directory,
        "save every word's frequency",
        "input_folder",
        "output_folder",
    )
    add_command(
        "ingest",
        ingest_lines,
        "load files into a table of numbered lines",
        "input_folder",
        "table_folder",
    )
    add_command(
        "compact",
        compact_pages,
        "pack files into a table of pages",
        "input_folder",
        "table_folder",
    )
    add_command(
        "check",
        _run_file_check,
        "find hidden, damaged and linkless files",
        "input_folder",
        "report_folder",
    )
    watch = add_command(
        "watch",
        _run_streaming_word_count,
        "add newly landed files to running word counts",
        "input_folder",
        "state_folder",
    )
    watch.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    queries = add_command(
        "query", _run_query, "run a named query on Parquet tables"
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        _add_query_arguments(
            queries.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            ),
            query,
        )
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser, query: Query) -> None:
    """Expose each optional parameter of the query as a command-line option."""
    parser.set_defaults(query=query)
    parser.add_argument("tables_dir")
    parser.add_argument(
        "--output",
        help="save the whole result here as Parquet, instead of showing its first rows",
    )
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.default is not parameter.empty:
            type_args = typing.get_args(parameter.annotation)
            kwargs = (
                {"type": type_args[0], "nargs": "*"}
                if type_args
                else {"type": parameter.annotation}
            )
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)r", **kwargs
            )
