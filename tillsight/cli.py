"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tillsight.jobs import (
    articles,
    basket_rules,
    baskets,
    best_sellers,
    clusters,
    item_names,
    loan_data,
    loan_models,
    members,
    orders,
    rain,
    ratings,
    recommendations,
    streams,
    topics,
    weather,
)
from tillsight.session import build_session

JOB_MODULES = (
    orders,
    members,
    ratings,
    recommendations,
    baskets,
    basket_rules,
    best_sellers,
    item_names,
    articles,
    topics,
    weather,
    rain,
    clusters,
    loan_data,
    loan_models,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result as Parquet or print its first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name, result_dir, num_rows = (
        options.pop(key) for key in ("job", "save_result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)

    result_df = JOBS[job_name](build_session(f"tillsight {job_name}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Run a Tillsight job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--save-result", metavar="DIR", help="new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if it is not saved"
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` keyword arguments from a parameter's annotation and default."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if parameter.default is inspect.Parameter.empty:
        return {"type": _get_type_converter(annotation), "required": True}
    options = {"default": parameter.default}
    if parameter.default is not None:
        options["help"] = "default: %(default)s"
    if get_origin(annotation) is Sequence:
        return {
            **options,
            "type": _get_type_converter(get_args(annotation)[0]),
            "nargs": "+",
        }
    return {**options, "type": _get_type_converter(annotation)}


def _get_type_converter(annotation: Any) -> Callable[[str], Any]:
    if not isinstance(annotation, UnionType):
        return date.fromisoformat if annotation is date else annotation
    (inner_type,) = set(get_args(annotation)) - {NoneType}

    def optional(text: str) -> Any:
        return _get_type_converter(inner_type)(text) if text else None

    return optional
