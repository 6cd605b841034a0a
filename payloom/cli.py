"""Run a payments job on feeds in a folder or a catalog, and show or write its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from payloom.catalog import Job, get_jobs, get_job_options
from payloom.config import DEFAULT_PROCESSING_DATE
from payloom.session import build_session
from payloom.sources.feeds import TABLE_SETTING_PREFIX
from payloom.sources.parquet import write_parquet
from payloom.sources.schemas import FEED_SCHEMAS


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def feed_table(text: str) -> tuple[str, str]:
    """Parse ``FEED=DATABASE.TABLE`` into a feed name and a catalog table name."""
    name, _, table = text.partition("=")
    if name not in FEED_SCHEMAS or not table:
        raise argparse.ArgumentTypeError(
            f"expected FEED=TABLE with one of {', '.join(FEED_SCHEMAS)}"
        )
    return name, table


_OPTION_PARSERS = {date: date.fromisoformat, datetime: instant}


def _configure_command(command: argparse.ArgumentParser, job: Job) -> None:
    command.add_argument(
        "data_dir", nargs="?", help="the folder of the feeds without --table"
    )
    command.add_argument(
        "--table",
        action="append",
        default=[],
        type=feed_table,
        metavar="FEED=DATABASE.TABLE",
        help="take a feed from the catalog; may be repeated",
    )
    command.add_argument(
        "--result", help="a new folder for the result; by default it is shown"
    )
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    for option in get_job_options(job):
        required = option.default is option.empty
        default = option.default
        if default is DEFAULT_PROCESSING_DATE:
            default = datetime.now(UTC).date()
        command.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_OPTION_PARSERS.get(option.annotation, str),
            required=required,
            default=default,
            help=None if required else "default: %(default)s",
        )
    command.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="payloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _configure_command(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("payloom").setLevel(logging.INFO)
    options = {
        option.name: getattr(args, option.name) for option in get_job_options(args.job)
    }
    spark = build_session(args.master)
    for name, table in args.table:
        spark.conf.set(TABLE_SETTING_PREFIX + name, table)
    result = args.job(spark, args.data_dir, **options)
    if args.result:
        write_parquet(result, args.result)
    else:
        result.show()
