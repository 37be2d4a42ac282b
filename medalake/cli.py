"""Run the lake's batch jobs, streaming jobs and reports."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from medalake import catalog
from medalake.config import Connections, load_lake_spec
from medalake.domain import EXPORT_TABLE_NAMES
from medalake.plans import medallion
from medalake.plans.incremental import IncrementalLake
from medalake.plans.quality import get_silver_expectations
from medalake.session import application_session
from medalake.sources.dataset import Dataset
from medalake.sources.lake import BRONZE, GOLD, PREVIEW_ROWS, SILVER, Lake
from medalake.sources.landing import stream_csv
from medalake.sources.tables import DistinctTable
from medalake.streaming.ingest import SummaryRows, stream_rows_to_silver
from medalake.streaming.summary import open_summary

Arguments = argparse.Namespace


def list_jobs(_: Arguments) -> None:
    """List the available queries and consumers with their descriptions."""
    for heading, jobs in ("Queries", catalog.discover_queries()), (
        "Consumers",
        catalog.CONSUMERS,
    ):
        print(f"{heading}:")
        for name in sorted(jobs):
            print(f"  {name:<31} {catalog.get_job_description(jobs[name])}")


def run_query(args: Arguments) -> None:
    """Run a query against a dataset directory."""
    _write_or_show(
        catalog.discover_queries()[args.name](application_session(), args.data), args
    )


def run_batch(args: Arguments) -> None:
    """Build the bronze and silver layers and the gold averages from landed CSV files."""
    lake = Lake(application_session(), args.lake)
    spec = load_lake_spec(args.spec) if args.spec else medallion.ATHLETES_SPEC
    if args.infer_types:
        spec = replace(spec, csv_fields={})
    if args.quarantine:
        spec = replace(spec, quarantine=True)
    if args.check:
        spec = replace(spec, expectations=get_silver_expectations())
    steps = {
        BRONZE: lambda: medallion.build_bronze(args.landing, lake, spec),
        SILVER: lambda: medallion.build_silver(lake, spec),
        GOLD: lambda: medallion.build_gold(lake, spec),
    }
    for layer in [args.only] if args.only else steps:
        steps[layer]()
        if args.preview:
            for table_name in [spec.gold] if layer == GOLD else spec.sources:
                print(lake.path(layer, table_name))
                lake.preview(layer, table_name).show(truncate=False)


def run_daily(args: Arguments) -> None:
    """Incrementally load new daily files into silver and gold, then show gold."""
    lake = IncrementalLake(Lake(application_session(), args.lake))
    lake.refresh(args.landing)
    _write_or_show(lake.averages(), args)


def run_watch(args: Arguments) -> None:
    """Stream CSV files from a landing directory into a deduplicated silver table."""
    spark = application_session()
    fields = medallion.ATHLETES_SPEC.csv_fields[args.table]
    landing_df = stream_csv(spark, args.landing, fields, args.max_files)
    silver_table = DistinctTable(spark, Lake(spark, args.lake).path(SILVER, args.table))
    stream_rows_to_silver(
        landing_df, silver_table, follow=args.follow
    ).awaitTermination()


def run_replay(args: Arguments) -> None:
    """Publish the source database's results to the results topic."""
    Connections.load(application_session(), args.connections).replay_results()


def run_stream(args: Arguments) -> None:
    """Replay the results once, and publish their running averages to a topic and a database."""
    spark = application_session()
    job = Connections.load(spark, args.connections).streaming_job()
    summary = open_summary(spark, args.state)
    job.run(summary, follow=args.follow, replay=args.replay).awaitTermination()


def run_consumer(args: Arguments) -> None:
    """Update a consumer's table with new messages from its topic."""
    spark = application_session()
    sources = (
        Dataset(spark, args.data)
        if args.data
        else Connections.load(spark, args.connections)
    )
    consumer_cls = catalog.CONSUMERS[args.name]
    if args.fields and consumer_cls is not SummaryRows:
        raise ValueError("Only summary-rows takes --fields.")
    kwargs = (
        {"fields": dict.fromkeys(args.fields.split(","), "string")}
        if args.fields
        else {}
    )
    consumer_cls(spark, args.state, **kwargs).consume(
        sources, args.follow
    ).awaitTermination()


def show_consumer(args: Arguments) -> None:
    """Show the current contents of a consumer's table."""
    _write_or_show(
        catalog.CONSUMERS[args.name](application_session(), args.state).read(), args
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


# Options shared by several subcommands, as keyword arguments for argparse's add_argument.
_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of source tables, each as <name>.parquet",
    },
    "--landing": {"required": True, "help": "folder in which the CSV files land"},
    "--lake": {
        "required": True,
        "help": "folder of the bronze, silver and gold layers",
    },
    "--connections": {"required": True, "help": "TOML file of databases and topics"},
    "--state": {
        "required": True,
        "help": "folder in which the job keeps its tables and progress",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running once the backlog is drained",
    },
    "--out": {
        "help": "write all rows to this new Parquet folder instead of printing some"
    },
    "--rows": {"type": int, "default": PREVIEW_ROWS, "help": "how many rows to print"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="medalake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    def add_name_arg(subparser: argparse.ArgumentParser, names: Sequence[str]) -> None:
        subparser.add_argument(
            "name", choices=names, metavar="NAME", help="see the list command"
        )

    add_command("list", list_jobs)
    add_name_arg(
        add_command("query", run_query, "--data", "--out", "--rows"),
        sorted(catalog.discover_queries()),
    )

    batch = add_command("batch", run_batch, "--landing", "--lake")
    batch.add_argument(
        "--only", choices=[BRONZE, SILVER, GOLD], help="build just this layer"
    )
    batch.add_argument(
        "--infer-types", action="store_true", help="ignore declared column types"
    )
    batch.add_argument("--quarantine", action="store_true", help="set bad lines aside")
    batch.add_argument(
        "--preview", action="store_true", help="print some rows of each new table"
    )
    spec_group = batch.add_mutually_exclusive_group()
    spec_group.add_argument(
        "--spec", help="TOML file that names other tables than the athletes'"
    )
    spec_group.add_argument(
        "--check", action="store_true", help="keep gold if silver fails its rules"
    )

    add_command("daily", run_daily, "--landing", "--lake", "--out", "--rows")

    watch = add_command("watch", run_watch, "--landing", "--lake", "--follow")
    watch.add_argument(
        "table", choices=list(EXPORT_TABLE_NAMES.values()), help="what the files hold"
    )
    watch.add_argument("--max-files", type=int, help="cap on the files in a batch")

    add_command("replay", run_replay, "--connections")
    stream = add_command("stream", run_stream, "--connections", "--state", "--follow")
    stream.add_argument(
        "--no-replay",
        dest="replay",
        action="store_false",
        help="the topic has the results already",
    )

    consume = add_command("consume", run_consumer, "--state", "--follow")
    add_name_arg(consume, list(catalog.CONSUMERS))
    consume.add_argument(
        "--fields", help="the payload fields for summary-rows, joined by commas"
    )
    source_group = consume.add_mutually_exclusive_group(required=True)
    for option in ("--connections", "--data"):
        source_group.add_argument(option, help=_OPTIONS[option]["help"])
    add_name_arg(
        add_command("show", show_consumer, "--state", "--out", "--rows"),
        list(catalog.CONSUMERS),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if its configuration or input is invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("medalake").setLevel(logging.INFO)
    try:
        args.run(args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"medalake: {error}", file=sys.stderr)
        return 1
    return 0
