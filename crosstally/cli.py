"""Command-line interface: compare standalone files, or run a named query against a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally.jobs.files import compare_files
from crosstally.jobs.report import manifest
from crosstally.layout import Layout
from crosstally.plans.catalog import discover_queries
from crosstally.session import build_session
from crosstally.sinks.workbooks import DEFAULT_SYSTEM_NAMES, get_workbook_folder
from crosstally.validation import InputError

_OPTION_HELP = {
    "output": "where to store the tables; by default a new folder in spark.checkpoint.dir",
    "every": 'keep running at this interval, such as "1 minute"',
    "strict": "fail on an unreadable hours cell",
    "loose": "read the loose files in data_dir instead of its table of requests",
    "redo": "replace the months in the range even if they are finished",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with an error message that identifies the input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options)
    except InputError as error:
        raise SystemExit(str(error)) from error


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: a ``compare`` subcommand, plus one per named query with its parameters as options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--year",
        type=int,
        default=Layout().year,
        help="the year of labels such as 03-Mar",
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser = argparse.ArgumentParser(
        prog="crosstally", description="Reconcile the worked hours of two systems."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    compare_parser = subparsers.add_parser(
        "compare", parents=[common_parser], help=_docstring_summary(compare_files)
    )
    for name in ("primary", "secondary", "mapping", "output"):
        compare_parser.add_argument(name)
    compare_parser.add_argument(
        "--strict", action="store_true", help=_OPTION_HELP["strict"]
    )
    compare_parser.add_argument(
        "--systems",
        nargs=2,
        default=DEFAULT_SYSTEM_NAMES,
        metavar="NAME",
        help="what the workbook calls the sides",
    )
    compare_parser.add_argument(
        "--no-workbook",
        dest="workbook",
        action="store_false",
        help="store only the tables",
    )
    compare_parser.set_defaults(run=_run_compare)

    for name, query in discover_queries().items():
        query_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=_docstring_summary(query),
            description=query.__doc__,
        )
        query_parser.add_argument("data_dir")
        query_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder, as Parquet",
        )
        for parameter, default in _get_query_parameters(query).items():
            help_text = _OPTION_HELP.get(parameter, "default: %(default)s")
            query_parser.add_argument(
                f"--{parameter.replace('_', '-')}",
                default=default,
                help=help_text,
                **_argparse_kwargs(default),
            )
        query_parser.set_defaults(run=_run_query, query=query)
    return parser


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = (options.primary, options.secondary, options.mapping)
    layout = Layout(year=options.year)
    systems = tuple(options.systems)
    store = compare_files(
        spark, *paths, layout, options.output, options.strict, systems, options.workbook
    )
    manifest(store).orderBy("report_table", "section").show(truncate=False)
    if rejected_count := store.read("quarantine").count():
        print(f"Rejected files: {rejected_count}")
        store.read("quarantine").show(truncate=False)
    if options.workbook:
        print(f"Workbook: {get_workbook_folder(store)}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = {
        name: getattr(options, name) for name in _get_query_parameters(options.query)
    }
    result_df = options.query(
        spark, options.data_dir, Layout(year=options.year), **parameters
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_query_parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(query).parameters
    common_names = ("spark", "data_dir", "layout")
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in common_names
    }


def _argparse_kwargs(default: object) -> dict[str, object]:
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, date):
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {"type": str if default is None else type(default)}
