"""Command-line interface: ``python -m curbflow JOB --data-dir FOLDER [options]``.

Each job is exposed as a subcommand, with options derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from curbflow.plans import (
    backfill,
    companies,
    demand,
    enrichment,
    estimates,
    exploration,
    forecast,
    geography,
    ingest,
    loads,
    maps,
    market,
    operations,
    publishing,
    quality,
    reporting,
    segments,
    storage,
)
from curbflow.session import build_session
from curbflow.streaming import clustering, expiry, monitor, records, rolling, windows

_JOB_MODULES = (
    ingest,
    storage,
    quality,
    loads,
    geography,
    enrichment,
    exploration,
    market,
    demand,
    maps,
    companies,
    operations,
    estimates,
    segments,
    forecast,
    publishing,
    reporting,
    backfill,
    records,
    windows,
    monitor,
    expiry,
    rolling,
    clustering,
)

_OPTION_HELP = {
    "data_dir": "folder that holds the input tables",
    "output_dir": "folder to write below (default: a new one in spark.checkpoint.dir)",
    "cleaned_dir": "folder of the stored cleaned tables (default: clean the raw trips)",
    "topic": "a folder, or kafka://host:port/name",
    "plane": "the zones' Lambert plane: two parallels, origin latitude and longitude, and"
    " optionally false easting, false northing and metres per unit, separated by commas",
    "live": "keep running instead of stopping at the end of the topic",
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Find public functions defined in ``modules`` whose signatures start with ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("curbflow", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet files"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job, then save its result or print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job, save_path, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("curbflow").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if result_df is None:
        return
    if save_path:
        result_df.write.parquet(save_path)
    elif show_rows:
        result_df.show(show_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = _OPTION_HELP.get(parameter.name)
    if default is False:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is None or default is parameter.empty:
        parser.add_argument(flag, required=default is not None, help=help_text)
    else:
        converter = getattr(default, "parse", type(default))
        help_text = help_text or "default: %(default)s"
        parser.add_argument(flag, type=converter, default=default, help=help_text)
