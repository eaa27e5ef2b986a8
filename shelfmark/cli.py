"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.plans import exports
from shelfmark.plans.audit import queries as audit
from shelfmark.plans.audit.load import AuditLoad
from shelfmark.plans.changes import queries as changes
from shelfmark.plans.feeds import queries as feeds
from shelfmark.plans.feeds.archive import MAX_RETAINED_FILES
from shelfmark.plans.feeds.marks import AUDIT_FEED
from shelfmark.plans.models import queries as models
from shelfmark.plans.price_areas import queries as price_areas
from shelfmark.plans.triage import queries as triage
from shelfmark.session import build_session
from shelfmark.sources.catalog import open_table
from shelfmark.sources.schemas import LINES_TABLE
from shelfmark.sources.stored import Options
from shelfmark.streaming import audit_lines
from shelfmark.streaming.audit_files import load_arriving_files
from shelfmark.streaming.price_areas import refresh_price_areas
from shelfmark.streaming.runner import read_stream
from shelfmark.streaming.triage import triage_arrivals

# Maps stream parameters to source tables. On the CLI, each takes the landing directory of the table's Parquet files.
STREAMED_TABLES = {
    "lines": LINES_TABLE,
    "assignments": "retail_store_section_price_area",
    "issues": "issues",
}
OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Options: json.loads,
}


def audit_load(
    spark: SparkSession,
    inbox: str,
    archive: str,
    control: str,
    target: str,
    staging: str | None = None,
    feed: str = AUDIT_FEED,
    keep: int = MAX_RETAINED_FILES,
    format: str = "parquet",
    options: Options = None,
) -> dict[str, Any]:
    """Load and archive a feed's new gzip files, advance the watermark and list the files purged from the archive."""
    return asdict(
        AuditLoad(
            spark, inbox, archive, control, target, staging, feed, keep, format, options
        ).run()
    )


def audit_catalog_load(
    spark: SparkSession,
    namespace: str,
    inbox: str,
    archive: str,
    target: str,
    feed: str = AUDIT_FEED,
    keep: int = MAX_RETAINED_FILES,
    format: str = "parquet",
    options: Options = None,
) -> dict[str, Any]:
    """Run the audit load with control and staging tables in a catalog namespace, where SQL can query and edit them."""
    settings = {"feed": feed, "keep": keep, "format": format, "options": options}
    return asdict(
        AuditLoad.in_catalog(spark, namespace, inbox, archive, target, **settings).run()
    )


def audit_recover(
    spark: SparkSession,
    inbox: str,
    archive: str,
    control: str,
    target: str,
    feed: str = AUDIT_FEED,
    format: str = "parquet",
    options: Options = None,
) -> list[str]:
    """Publish audit files that arrived behind the watermark or were archived by a failed run."""
    return AuditLoad(
        spark,
        inbox,
        archive,
        control,
        target,
        feed=feed,
        format=format,
        options=options,
    ).recover()


def superseded_parts(spark: SparkSession, target: str) -> list[str]:
    """List the superseded directories of a stored or catalog table that can be deleted."""
    return open_table(spark, target, schema="").superseded()


def list_jobs() -> list[Callable[..., Any]]:
    """Return all job functions exposed as subcommands."""
    queries = [
        function
        for module in (price_areas, audit, feeds, changes, triage, models, exports)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
    streams = [
        load_arriving_files,
        audit_lines.upsert_documents,
        audit_lines.pass_new_messages,
        audit_lines.count_daily_activity,
        audit_lines.maintain_price_book,
        audit_lines.match_decisions,
        refresh_price_areas,
        triage_arrivals,
    ]
    return [
        audit_load,
        audit_catalog_load,
        audit_recover,
        superseded_parts,
        *queries,
        *streams,
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job in `list_jobs`."""
    return build_command_parser(
        list_jobs(), "shelfmark", "Spark jobs for retail pricing data."
    )


def build_command_parser(
    jobs: Sequence[Callable[..., Any]], program: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each function in `jobs`, exposing its parameters as options."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        summary = inspect.getdoc(job).replace("`", "")
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=summary.splitlines()[0],
            description=summary,
        )
        command.set_defaults(job=job)
        signature = inspect.signature(job)
        for name, parameter in signature.parameters.items():
            if name != "spark":
                _add_option(command, parameter)
        if signature.return_annotation is DataFrame:
            command.add_argument(
                "--output",
                help="a new folder for the result; without it, the first rows are shown",
            )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=OPTION_TYPES.get(parameter.annotation, str),
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )


def run(
    spark: SparkSession,
    job: Callable[..., Any],
    output: str | None = None,
    **options: Any,
) -> None:
    """Run a job with its parsed options, and write, show or await its result."""
    for name in options.keys() & STREAMED_TABLES:
        options[name] = read_stream(spark, options[name], STREAMED_TABLES[name])
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = spark
    match job(**options):
        case DataFrame() as result if output:
            result.write.parquet(output)
        case DataFrame() as result:
            result.show()
        case StreamingQuery() as query:
            query.awaitTermination()
        case report if report is not None:
            print(json.dumps(report))


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse command-line arguments and run the selected job."""
    arguments = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    run(build_session(f"shelfmark {arguments.job.__name__}"), **vars(arguments))
