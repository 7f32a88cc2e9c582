"""Command-line interface for running jobs by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from gangway.plans import (
    bookings,
    checkout,
    offers,
    passengers,
    payments,
    predictions,
    privacy,
    profiles,
    support,
    traffic,
)
from gangway.session import get_session
from gangway.sources.folders import Folder
from gangway.sources.store import publish_snapshot
from gangway.streaming import backfill

_BATCH_MODULES = (
    checkout,
    profiles,
    privacy,
    offers,
    bookings,
    passengers,
    payments,
    traffic,
    support,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public job module functions whose first parameters are `spark` and `input_dir`."""
    return {
        name: function
        for module in (*_BATCH_MODULES, backfill)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# argparse settings for the optional parameters that some jobs accept.
_OPTIONS = {
    "seed": {"type": int, "help": "seed of the confirmation numbers"},
    "batches": {"type": int, "help": "number of batches to cut the write log into"},
    "cutoff": {
        "type": _instant,
        "help": "learn from before this ISO time; UTC unless it has an offset",
    },
    "instants": {
        "type": _instant,
        "nargs": "+",
        "help": "ISO times to restore; UTC unless they have an offset",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gangway", description="Run a job on a folder of the site's tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "input_dir", help="folder that holds <table>.parquet for each input table"
        )
        subparser.add_argument(
            "--output-dir",
            help="folder for the result and the job's tables; else print a preview",
        )
        for option in sorted(
            _OPTIONS.keys() & inspect.signature(job).parameters.keys()
        ):
            subparser.add_argument(
                f"--{option}", default=argparse.SUPPRESS, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its output under `results` or print a preview."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gangway").setLevel(logging.INFO)
    job = discover_jobs()[args.job]
    spark = get_session()
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        **{name: value for name, value in vars(args).items() if name in job_params},
    )
    if args.output_dir:
        publish_snapshot(
            Folder(spark, args.output_dir) / "results" / args.job, result_df
        )
    else:
        result_df.show(truncate=40)
