"""Command-line interface: `python -m holdfast JOB DATA_DIR [options]`.

Each job is a subcommand whose arguments are derived from the job function's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date

from holdfast.catalog import Job, discover_jobs
from holdfast.session import build_session

# Keyword arguments for `add_argument`, keyed by the parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
}
# Required on the CLI: their Python default is a scratch directory, which would be lost on exit.
_OUTPUT_DIR_PARAMS = ("output_dir", "state_dir")


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `offered` (default: the settlement jobs)."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = _ARGPARSE_OPTIONS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.name in _OUTPUT_DIR_PARAMS
                subparser.add_argument(
                    flag, default=parameter.default, required=required, **kwargs
                )
        subparser.add_argument(
            "--result-dir", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.mode("errorifexists").parquet(result_dir)
    else:
        result_df.show(truncate=40)
