"""Command-line interface for running a job on a catalog schema or a built-in query on a directory of tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from exposurelink.commands import JOBS
from exposurelink.plans.listing import QUERIES
from exposurelink.session import build_session
from exposurelink.sources.store import Store

# Job parameters of these types are exposed as CLI options; all others keep their defaults.
OPTION_TYPES = {str: str, int: int, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    options.pop("run")(**options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and two for the built-in queries."""
    parser = argparse.ArgumentParser(prog="exposurelink", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the folder of tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=_get_docstring(job),
        )
        job_parser.add_argument(
            "--catalog", default="spark_catalog", help="default: %(default)s"
        )
        job_parser.add_argument(
            "--schema", required=True, help="the schema that holds the job's tables"
        )
        _add_options(job_parser, job)
        job_parser.set_defaults(run=_run_job, job=job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if not (isinstance(arg_type, type) and arg_type in OPTION_TYPES):
            continue
        flag = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=OPTION_TYPES[arg_type], required=True)
        else:
            parser.add_argument(
                flag,
                type=OPTION_TYPES[arg_type],
                default=parameter.default,
                help="default: %(default)s",
            )


def _list_queries() -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {_get_doc_summary(query)}")


def _run_query(name: str, data: str, output: str | None) -> None:
    result = QUERIES[name](build_session(), data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _run_job(job: Callable, catalog: str, schema: str, **options) -> None:
    job(Store(build_session(), catalog, schema), **options)


def _get_docstring(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_doc_summary(function: Callable) -> str:
    return _get_docstring(function).splitlines()[0]
