"""Command-line interface to build a registry, run a single job, or list the available jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orgweave import session
from orgweave.plans import (
    build,
    extract,
    geography,
    linkage,
    load,
    normalize,
    predictions,
    profiles,
    quality,
    refresh,
    release,
    reload,
    searching,
    serving,
    validate,
)
from orgweave.registry.validation import Expectations
from orgweave.sources import snapshots
from orgweave.streaming import ingest, requests, updates
from orgweave.warehouse import Warehouse

PHASE_MODULES = (build, extract, normalize, load, validate, reload, release)
BATCH_MODULES = (
    serving,
    searching,
    linkage,
    geography,
    profiles,
    quality,
    refresh,
    predictions,
)
STREAM_MODULES = (ingest, updates, requests)

# Maps each phase or job that runs checks to the report that determines its exit code.
REPORT_NAMES = {
    "verify": "landing",
    "verify_landing_files": "landing",
    "validate": "validation",
    "validate_registry": "validation",
    "build_registry_from_archives": "validation",
    "release_registry": "release",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name: public functions that take a session and input directory and return a DataFrame."""
    return {
        name: job
        for module in (*PHASE_MODULES, *BATCH_MODULES, *STREAM_MODULES)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if job.__annotations__.get("spark") is SparkSession
        and job.__annotations__["return"] is DataFrame
    }


def _threshold(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    Expectations({name: int(value)})
    return name, int(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orgweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", required=True, help="folder of the output tables"
    )
    common_parser.add_argument(
        "--threshold",
        type=_threshold,
        action="append",
        default=[],
        metavar="CHECK=COUNT",
        help="replace the threshold of a validation check",
    )
    build_parser = subparsers.add_parser(
        "build", parents=[common_parser], help="build a registry from landed archives"
    )
    build_parser.add_argument(
        "--landing", required=True, help="folder of the archives and their manifest"
    )
    build_parser.add_argument(
        "--phase", choices=build.PHASES, help="run only this phase"
    )
    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser],
        help="run one job and keep its result in results/JOB",
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--record-checks",
        metavar="FOLDER",
        help="folder of record_checks that a release must meet",
    )
    run_parser.add_argument(
        "--discard",
        action="store_true",
        help="keep only the tables that the job publishes itself",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if its last step is a check that fails, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orgweave").setLevel(logging.INFO)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or session.start(), args.output
    )
    expectations = Expectations(dict(args.threshold))
    if args.command == "build":
        build.run_phases(warehouse, args.landing, args.phase, expectations)
        last_step = args.phase or build.PHASES[-1]
    else:
        last_step, job = args.job, discover_jobs()[args.job]
        available_kwargs = {"output_dir": args.output, "expected": expectations}
        if args.record_checks:
            available_kwargs["record_checks"] = snapshots.read(
                warehouse.spark, args.record_checks, "record_checks"
            )
        job_kwargs = {
            name: value
            for name, value in available_kwargs.items()
            if name in inspect.signature(job).parameters
        }
        result = job(warehouse.spark, args.data, **job_kwargs)
        if not args.discard:
            result = warehouse.table(f"results/{args.job}").publish(result).read()
        result.show()
    return int(
        last_step in REPORT_NAMES
        and warehouse.report(REPORT_NAMES[last_step]).counts()["failed"] > 0
    )
