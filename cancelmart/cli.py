"""Build, validate and publish the canceled orders fact table, and run related jobs.

The exit status is 0 on success, 1 if a job fails, 2 if the configuration or input schemas are
invalid, and 3 if a data quality check or a source or report freshness check reports an error.
"""

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from cancelmart.config import Config, ConfigError
from cancelmart.feeds.intake import ingest_feeds
from cancelmart.functions.times import utc_now
from cancelmart.jobs import JOBS, STREAMS
from cancelmart.plans.refresh import STAGES, RefreshPipeline
from cancelmart.plans.restatement import restate_tiers
from cancelmart.quality.verdict import QualityError
from cancelmart.session import build_session
from cancelmart.sources import SchemaError, Sources
from cancelmart.storage import MissingTableError, Warehouse

log = logging.getLogger(__name__)

EXIT_SETUP_ERROR = 2
EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cancelmart").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ConfigError, SchemaError, MissingTableError) as error:
        log.error("%s", error)
        return EXIT_SETUP_ERROR
    except QualityError as error:
        log.error("%s", error)
        return EXIT_CHECKS_FAILED
    return 0


def _refresh(arguments: Namespace) -> None:
    """Build, validate and publish the fact table from the sources, or resume an interrupted run."""
    pipeline = RefreshPipeline(
        build_session(arguments.master),
        Config.load(arguments.config),
        loaded_before=arguments.loaded_before,
        full_refresh=arguments.full_refresh,
    )
    run = (
        pipeline.run_stage(arguments.stage)
        if arguments.stage
        else pipeline.run(arguments.until)
    )
    if failed := [verdict for verdict in pipeline.verdicts(run) if verdict.errors]:
        raise QualityError(*failed)


def _status(arguments: Namespace) -> None:
    """Show the last completed run of each refresh stage."""
    for stage, table in _create_refresh(arguments).tables.items():
        print(f"{stage:<10} {table.name:<24} run {table.last_run() or '-'}")


def _changes(arguments: Namespace) -> None:
    """List the orders that publishing the staged fact table would change."""
    _output_result(_create_refresh(arguments).pending_changes(), arguments)


def _rollback(arguments: Namespace) -> None:
    """Roll back the live fact table to an earlier run."""
    _create_refresh(arguments).roll_back(arguments.run)


def _compact(arguments: Namespace) -> None:
    """Compact the order table's small files into monthly partitions."""
    _create_refresh(arguments).compact()


def _intake(arguments: Namespace) -> None:
    """Check feed freshness by file modification time and load new orders, skipping later stages."""
    spark = build_session(arguments.master)
    ingest_feeds(
        Sources(spark, arguments.sources), Warehouse(spark, arguments.warehouse)
    )


def _restate(arguments: Namespace) -> None:
    """Republish the fact table using a tier list, and list each order's old and new tiers."""
    spark = build_session(arguments.master)
    sources = Sources(spark, arguments.sources)
    warehouse = Warehouse(spark, arguments.warehouse)
    _output_result(restate_tiers(sources, warehouse, arguments.tier_list), arguments)


def _unused(arguments: Namespace) -> None:
    """List the data folders left by old versions and interrupted writes. Nothing is deleted."""
    warehouse = Warehouse(
        build_session(arguments.master), Config.load(arguments.config).warehouse
    )
    for folder in warehouse.unused_folders(arguments.keep_runs):
        print(folder)


def _stream(arguments: Namespace) -> None:
    """Process the feed files that have landed, once or continuously."""
    spark = build_session(arguments.master)
    config = Config.load(arguments.config)
    job = STREAMS[arguments.name](
        Sources(spark, config.sources),
        Warehouse(spark, config.warehouse),
        arguments.max_files,
    )
    if arguments.every:
        job.follow(arguments.every)
    else:
        job.catch_up()


def _run(arguments: Namespace) -> None:
    """Run one job, and show its result or write it to a new folder."""
    job = JOBS[arguments.job]
    options = dict(arguments.set)
    if arguments.warehouse:
        options["warehouse_dir"] = arguments.warehouse
    if unknown := options.keys() - _get_job_options(job):
        raise ConfigError(f"{arguments.job} has no option {', '.join(sorted(unknown))}")
    if "strict" in _get_job_options(job):
        options.setdefault("strict", True)
    if "now" in _get_job_options(job):
        options.setdefault("now", utc_now())
    try:
        result = job(build_session(arguments.master), arguments.sources, **options)
    except QualityError as error:
        _output_result(error.verdicts[0].results, arguments)
        raise
    _output_result(result, arguments)


def _jobs(arguments: Namespace) -> None:
    """List the jobs with their options."""
    for name, job in JOBS.items():
        print(
            f"{name}({', '.join(_get_job_options(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _create_refresh(arguments: Namespace) -> RefreshPipeline:
    return RefreshPipeline(
        build_session(arguments.master), Config.load(arguments.config)
    )


def _get_job_options(job: Callable[..., DataFrame]) -> list[str]:
    """Return a job's parameter names, excluding the Spark session and input location."""
    return list(inspect.signature(job).parameters)[2:]


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, reading the value as a TOML literal and falling back to a string."""
    name, value = text.split("=", maxsplit=1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cancelmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    config_args = ArgumentParser(add_help=False)
    config_args.add_argument(
        "config", help="TOML file with the input and warehouse locations"
    )
    path_args = ArgumentParser(add_help=False)
    path_args.add_argument("sources", help="folder of the input tables")
    path_args.add_argument(
        "warehouse", help="folder of the result tables, under their default names"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", metavar="FOLDER", help="write the result as Parquet"
    )
    output_args.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command("refresh", _refresh, config_args)
    stage_group = refresh.add_mutually_exclusive_group()
    stage_group.add_argument("--stage", choices=STAGES, help="run this stage alone")
    stage_group.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )
    refresh.add_argument(
        "--full-refresh", action="store_true", help="rebuild the order table"
    )
    refresh.add_argument(
        "--loaded-before",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="read the feeds up to this load time (UTC)",
    )

    add_command("status", _status, config_args)
    add_command("changes", _changes, config_args, output_args)
    add_command("rollback", _rollback, config_args).add_argument(
        "run", type=int, help="the run to restore"
    )
    add_command("compact", _compact, config_args)
    add_command("intake", _intake, path_args)
    add_command("restate", _restate, path_args, output_args).add_argument(
        "tier_list", help="a CSV file"
    )

    unused = add_command("unused", _unused, config_args)
    unused.add_argument(
        "--keep-runs", type=int, default=3, metavar="N", help="versions to keep"
    )

    stream = add_command("stream", _stream, config_args)
    stream.add_argument("name", choices=STREAMS, help="the table that the stream keeps")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '10 minutes'"
    )
    stream.add_argument(
        "--max-files", type=int, metavar="N", help="files per feed and batch"
    )

    run = add_command("run", _run, output_args)
    run.add_argument("job", choices=JOBS, metavar="job", help="see the command `jobs`")
    run.add_argument("sources", help="folder of the input tables, or catalog:<schema>")
    run.add_argument(
        "--warehouse", metavar="FOLDER", help="where the job keeps its tables"
    )
    run.add_argument(
        "--set", type=_parse_option, action="append", default=[], metavar="OPTION=VALUE"
    )

    add_command("jobs", _jobs)
    return parser
