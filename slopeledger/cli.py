"""Command-line interface: ``python -m slopeledger JOB INPUT_DIR [OUTPUT_DIR] [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from slopeledger.functions.seasons import Season
from slopeledger.jobs import discover_jobs
from slopeledger.plans.database import load_updated_tables
from slopeledger.session import build_session
from slopeledger.sources.outputs import publishing


def _parse_season(year: str) -> Season:
    return Season.starting(int(year))


# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Season: {"type": _parse_season, "metavar": "YEAR"},
    tuple[Season, ...]: {"type": _parse_season, "metavar": "YEAR", "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="slopeledger", description="Run one rental data job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="the folder of <table>.parquet inputs")
        subparser.add_argument(
            "output_dir", nargs="?", help="the folder to publish the output in"
        )
        subparser.add_argument(
            "--after",
            action="append",
            default=[],
            metavar="DIR",
            help="first apply the changes that an earlier job published there; may be repeated",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows.

    If the job does not write its own output, its result is published as ``result`` when an output
    directory is given.
    """
    options = vars(build_parser().parse_args(argv))
    job, source, output_dir = (
        options.pop(name) for name in ("job", "input_dir", "output_dir")
    )
    spark = build_session()
    for upstream_dir in options.pop("after"):
        source = load_updated_tables(spark, source, upstream_dir)

    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, source, output_dir=output_dir, **options)
    else:
        result_df = job(spark, source, **options)
        if output_dir is not None:
            with publishing(spark, output_dir) as out:
                result_df = out.write("result", result_df)
    result_df.show(truncate=False)
