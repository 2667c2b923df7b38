"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from featureyard.jobs import (
    crawl,
    flowers,
    housing,
    market,
    monitoring,
    passengers,
    price_models,
    sales,
    speech,
    speech_models,
    survival,
    valuation,
)
from featureyard.session import build_session
from featureyard.sources.deliveries import UnknownLayout
from featureyard.sources.feature_store import UnknownView
from featureyard.sources.registry import UnknownModel
from featureyard.streaming import flowers as flower_streams
from featureyard.streaming import listings as listing_streams
from featureyard.streaming import survival as survival_streams
from featureyard.streaming import valuation as valuation_streams

type Job = Callable[..., DataFrame]

_MODULES = (
    crawl,
    sales,
    housing,
    market,
    price_models,
    valuation,
    passengers,
    survival,
    flowers,
    monitoring,
    speech,
    speech_models,
    listing_streams,
    valuation_streams,
    survival_streams,
    flower_streams,
)
_OPTION_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs registered in each module's ``JOBS``, keyed by name."""
    return {job.__name__: job for module in _MODULES for job in module.JOBS}


def build_parser(jobs: Iterable[Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="featureyard", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs or get_all_jobs().values():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--conf",
            action="append",
            metavar="KEY=VALUE",
            help="override a Spark setting",
        )
        for name, (option_type, default) in _get_job_options(job).items():
            fields = default._asdict() if _is_option_group(default) else {name: default}
            for field, value in fields.items():
                parse = (
                    _OPTION_PARSERS[type(value)]
                    if _is_option_group(default)
                    else _OPTION_PARSERS[option_type]
                )
                command.add_argument(
                    f"--{_to_kebab_case(field)}",
                    type=parse,
                    default=value,
                    help=f"default: {value}",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Iterable[Job] | None = None) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("featureyard").setLevel(logging.INFO)

    job = args["job"]
    job_kwargs = {
        name: (
            default._make(args[field] for field in default._fields)
            if _is_option_group(default)
            else args[name]
        )
        for name, (_, default) in _get_job_options(job).items()
    }
    conf_overrides = dict(pair.split("=", 1) for pair in args["conf"] or [])
    try:
        result = job(
            build_session(job.__name__, settings=conf_overrides),
            args["data_dir"],
            **job_kwargs,
        )
    except (UnknownLayout, UnknownModel, UnknownView) as error:
        raise SystemExit(str(error)) from None
    if args["output"]:
        result.write.parquet(args["output"])
    else:
        result.show(truncate=40)


def _get_job_options(job: Job) -> dict[str, tuple[type | None, Any]]:
    """Return the type and default of each optional job parameter that can be parsed from the command line."""
    hints, options = get_type_hints(job), {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option_type = next(
            (
                hint
                for hint in get_args(hints[name]) or [hints[name]]
                if hint in _OPTION_PARSERS
            ),
            None,
        )
        if option_type or _is_option_group(parameter.default):
            options[name] = option_type, parameter.default
    return options


def _is_option_group(default: Any) -> bool:
    """Return whether ``default`` is a named tuple of scalars, like ``ForestParams``. Each field gets its own option."""
    return hasattr(default, "_fields") and all(
        type(value) in _OPTION_PARSERS for value in default
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
