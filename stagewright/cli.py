"""Command-line interface to list jobs, set up an output folder, run a job or maintain a table."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from typing import Any

from stagewright.jobs import JOBS
from stagewright.plans.run import Settings, create_targets
from stagewright.session import build_session
from stagewright.sources.catalog import append_to_catalog
from stagewright.sources.tables import Table

_INPUT_HELP = "a folder of NAME.parquet tables, or catalog:NAMESPACE"
_PARAM_PARSERS = {
    bool: {"true": True, "false": False}.__getitem__,
    date | None: date.fromisoformat,
    Decimal: Decimal,
    float: float,
    int: int,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stagewright").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stagewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="say what each job does").set_defaults(
        command=_list_jobs
    )

    init_parser = subparsers.add_parser(
        "init", help="create the target tables that do not exist yet"
    )
    init_parser.add_argument("--input", required=True, help=_INPUT_HELP)
    init_parser.add_argument(
        "--output", required=True, help="the folder of the published tables"
    )
    init_parser.set_defaults(command=_create_targets)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run_parser.add_argument("--input", required=True, help=_INPUT_HELP)
    run_parser.add_argument(
        "--output", help="the folder of the published tables; omit it for a trial"
    )
    run_parser.add_argument(
        "--run-date",
        required=True,
        type=_parse_utc_timestamp,
        help="an ISO date or time",
    )
    run_parser.add_argument(
        "--landing", help="a folder tree to use in place of landing_files"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on conflicting input"
    )
    run_parser.add_argument(
        "--target",
        action="append",
        default=[],
        metavar="TARGET=TABLE",
        help="a catalog table to change in place of a target in the output folder",
    )
    run_parser.add_argument(
        "--from-archive", action="store_true", help="take fee loads from the archive"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    result_group = run_parser.add_mutually_exclusive_group()
    result_group.add_argument(
        "--result", help="write the result to this new Parquet folder"
    )
    result_group.add_argument(
        "--append-to", help="append the result to this catalog table"
    )
    run_parser.set_defaults(command=_run_job)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a table as few, well-sized files"
    )
    compact_parser.add_argument("table", help="the path of a published table")
    compact_parser.set_defaults(command=_compact)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders a table no longer uses"
    )
    superseded_parser.add_argument("table", help="the path of a published table")
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `NAME=VALUE` strings into keyword arguments using the job's type annotations."""
    job_params = list(inspect.signature(job).parameters.values())[3:]
    parsers = {
        p.name: _PARAM_PARSERS[p.annotation]
        for p in job_params
        if p.annotation in _PARAM_PARSERS
    }
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"cannot set {name}; the job has: {', '.join(parsers) or 'nothing'}"
            )
        try:
            kwargs[name] = parsers[name](text)
        except (KeyError, ValueError, ArithmeticError):
            raise SystemExit(f"{text!r} is not a valid value for {name}") from None
    return kwargs


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _create_targets(options: argparse.Namespace) -> None:
    create_targets(build_session("stagewright init"), options.input, options.output)


def _run_job(options: argparse.Namespace) -> None:
    settings = Settings(
        options.output,
        options.run_date,
        options.landing,
        options.strict,
        named_targets=dict(text.partition("=")[::2] for text in options.target),
        from_archive=options.from_archive,
    )
    job = JOBS[options.job]
    job_kwargs = _parse_job_parameters(job, options.set)
    result_df = job(
        build_session(f"stagewright {options.job}"),
        options.input,
        settings,
        **job_kwargs,
    )
    if options.result:
        result_df.write.parquet(options.result)
    elif options.append_to:
        append_to_catalog(result_df, options.append_to)
    else:
        result_df.show()


def _compact(options: argparse.Namespace) -> None:
    Table(build_session("stagewright compact"), options.table).compact()


def _list_superseded(options: argparse.Namespace) -> None:
    table = Table(build_session("stagewright superseded"), options.table)
    for folder in table.superseded_folders():
        print(folder)
