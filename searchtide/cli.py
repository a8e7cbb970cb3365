"""Build and update search analytics tables with Spark, and run reports."""

import argparse
import inspect
import logging
import os
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from searchtide.plans.history import backfill_dashboard, roll_archive_forward
from searchtide.plans.incremental import merge_buckets, merge_dashboard, merge_usage
from searchtide.plans.landing import land_sources
from searchtide.plans.refresh import RefreshRun
from searchtide.registry import QUERIES, STREAM_JOBS
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.session import build_session
from searchtide.sinks.target import Target, TargetBusyError
from searchtide.sources.tables import Sources

# Standard exit code for a temporary failure, so schedulers can distinguish it from a hard failure.
EXIT_TEMPFAIL = 75

_MERGE_FUNCTIONS = {
    "usage": merge_usage,
    "buckets": merge_buckets,
    "dashboard": merge_dashboard,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searchtide").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except TargetBusyError as error:
        logging.getLogger(__name__).error("%s", error)
        return EXIT_TEMPFAIL


def _refresh(args: argparse.Namespace) -> int:
    """Rebuild the bucket, usage and dashboard tables."""
    refresh = RefreshRun(
        _sources(args),
        _build_target(args),
        args.rules,
        run_id=args.run_id,
        approximate=args.approximate,
        retries=args.retries,
        retry_wait=timedelta(seconds=args.retry_wait),
    )
    is_ready = refresh.run()
    refresh.report().show(truncate=False)
    return 0 if is_ready else EXIT_TEMPFAIL


def _merge(args: argparse.Namespace) -> None:
    """Merge newly loaded rows into one table."""
    _MERGE_FUNCTIONS[args.table](
        _sources(args), _build_target(args), args.rules, args.loaded_before
    )


def _land(args: argparse.Namespace) -> None:
    """Copy source events in a load-time range into tables partitioned by load date."""
    land_sources(
        _sources(args), _build_target(args), args.loaded_since, args.loaded_before
    )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the dashboard for a date range."""
    backfill_dashboard(
        _sources(args), _build_target(args), args.first, args.last, args.rules
    )


def _roll_forward(args: argparse.Namespace) -> None:
    """Archive dashboard rows before a new cutoff date."""
    roll_archive_forward(_sources(args), _build_target(args), args.cutoff, args.rules)


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[args.job]
    sources = _sources(args).streaming(job.streamed, args.landing, args.batch_files)
    job.start(sources, _build_target(args), args.rules, args.every).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a query by name."""
    query = QUERIES[args.name]
    cli_options = {"rules": args.rules, "target_dir": args.target}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} has no use for {' or '.join(sorted(unsupported))}"
        )
    result_df = query(build_session(), args.sources, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _list(args: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    print(
        "\n".join(
            f"{name}: {_docstring_summary(query)}" for name, query in QUERIES.items()
        )
    )


def _list_unused(args: argparse.Namespace) -> None:
    """List target folders referenced only by old table versions."""
    target = _build_target(args)
    with target.exclusive():
        for table in target.published().values():
            for folder in table.unused_folders(args.keep_versions):
                print(folder)


def _sources(args: argparse.Namespace) -> Sources:
    if args.source_schema:
        return Sources.from_catalog(build_session(), args.source_schema)
    return Sources.from_folder(build_session(), args.sources)


def _build_target(args: argparse.Namespace) -> Target:
    return Target(build_session(), args.target, getattr(args, "views", None))


def _resolve_path(path: str) -> str:
    return path if ":" in path else os.path.abspath(path)


def _load_rules(path: str) -> Rules:
    return Rules.from_toml(Path(path).read_text(encoding="utf-8"))


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_job_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--sources", help="folder with one <table>.parquet per source table"
    )
    source_group.add_argument(
        "--source-schema", help="catalog schema that holds the source tables"
    )
    parser.add_argument(
        "--target", type=_resolve_path, required=True, help="folder to publish to"
    )
    parser.add_argument(
        "--views", metavar="SCHEMA", help="catalog schema in which to name the tables"
    )
    parser.add_argument(
        "--rules", type=_load_rules, default=DEFAULT_RULES, help="TOML file of rules"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="searchtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parser = _build_job_parser()

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(command), parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_arg = add_command("refresh", _refresh, job_parser)
    add_arg(
        "--run-id",
        default=uuid.uuid4().hex,
        help="give the same id again to resume a run",
    )
    add_arg(
        "--approximate", action="store_true", help="estimate visit and session counts"
    )
    add_arg("--retries", type=int, default=3, help="further tries of a failed build")
    add_arg("--retry-wait", type=float, default=600, help="seconds between tries")

    add_arg = add_command("merge", _merge, job_parser)
    add_arg("table", choices=_MERGE_FUNCTIONS)
    add_arg(
        "--loaded-before",
        type=datetime.fromisoformat,
        help="leave later loads for next time",
    )

    add_arg = add_command("land", _land, job_parser)
    add_arg(
        "--loaded-since", type=datetime.fromisoformat, help="first load time to take"
    )
    add_arg(
        "--loaded-before",
        type=datetime.fromisoformat,
        help="leave later loads for next time",
    )

    add_arg = add_command("backfill", _backfill, job_parser)
    add_arg("first", type=date.fromisoformat)
    add_arg("last", type=date.fromisoformat)

    add_arg = add_command("roll-forward", _roll_forward, job_parser)
    add_arg("cutoff", type=date.fromisoformat)

    add_arg = add_command("stream", _stream, job_parser)
    add_arg("job", choices=STREAM_JOBS)
    add_arg(
        "--landing",
        required=True,
        help="folder in whose <table>.parquet/ new files arrive",
    )
    add_arg("--every", help='run for good at this interval, such as "10 minutes"')
    add_arg("--batch-files", type=int, help="most files of a table in one batch")

    add_arg = add_command("query", _query)
    add_arg("name", choices=QUERIES, metavar="name")
    add_arg(
        "--sources",
        required=True,
        help="folder with one <table>.parquet per source table",
    )
    add_arg(
        "--target",
        type=_resolve_path,
        help="where a query that publishes tables puts them",
    )
    add_arg("--rules", type=_load_rules, help="TOML file of rules")
    add_arg(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )

    add_arg = add_command("unused", _list_unused)
    add_arg("--target", type=_resolve_path, required=True)
    add_arg("--keep-versions", type=int, default=2)

    add_command("list", _list)
    return parser
