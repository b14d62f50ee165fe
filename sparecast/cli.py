"""Forecast spare-parts demand and analyse forecast accuracy."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparecast.jobs.batched_forecast import DEFAULT_BATCHES, forecast_in_batches
from sparecast.jobs.database_forecast import PARTS_PER_BATCH, forecast_between_databases
from sparecast.jobs.forecast import publish_fallback, run_forecast
from sparecast.jobs.ingest import extract_history, ingest_extracts
from sparecast.jobs.part_lookup import look_up_parts, store_history
from sparecast.jobs.scoring import score_extracts, train_model
from sparecast.queries.catalog import QUERIES
from sparecast.queries.defaults import FEATURES_SINCE
from sparecast.schemas import DEMAND_HISTORY, FORECAST, PART_DEMAND
from sparecast.session import build_session, scratch_scope
from sparecast.settings import DEFAULT_SETTINGS, ForecastSettings
from sparecast.sources.database import JdbcTable
from sparecast.sources.datasets import load_by_part, load_table, read_input
from sparecast.sources.part_tables import PartBuckets
from sparecast.sources.tables import ParquetTable, Table, read_parquet_table, store
from sparecast.streaming.alerts import PlanOverrunAlerts
from sparecast.streaming.demand import DailyDemand, MonthlyDemand
from sparecast.streaming.extracts import ExtractLoader
from sparecast.streaming.features import LatestFeatures
from sparecast.streaming.launch import LaunchAccuracy
from sparecast.streaming.next_day import NextDayForecast

# Maps each stream name to its job class and the CLI options for the tables it needs in addition to its feed.
STREAMS = {
    "daily-demand": (DailyDemand, []),
    "monthly-demand": (MonthlyDemand, ["history"]),
    "plan-overruns": (PlanOverrunAlerts, ["history", "standing"]),
    "next-day": (NextDayForecast, ["history", "models"]),
    "launch-accuracy": (LaunchAccuracy, ["forecasts"]),
    "latest-features": (LatestFeatures, []),
    "extracts": (ExtractLoader, []),
}

# Maps CLI options to input table names.
_INPUT_TABLES = {
    "history": "demand_history",
    "standing": "standing_forecasts",
    "forecasts": "launch_forecasts",
}

_PARTS_HELP = "text file with one part number per line"
_DATABASE_HELP = "JSON file with the JDBC `url` and the table's `name`; optionally `properties` and a `staging` table"

# Option definitions for the batch commands; several are shared between commands.
_OPTIONS = {
    "history": {"required": True, "help": "table of order lines, as Parquet or CSV"},
    "data": {"required": True, "help": "folder of input tables, as Parquet or CSV"},
    "table": {
        "required": True,
        "help": "folder of the history that is arranged for lookups",
    },
    "model": {"required": True, "help": "folder of the stored boosted model"},
    "landing": {"required": True, "help": "folder of GB18030 CSV files"},
    "source-database": {"required": True, "type": Path, "help": _DATABASE_HELP},
    "target-database": {
        "required": True,
        "type": Path,
        "help": "as for the source, but with a `staging` table",
    },
    "output": {"required": True, "help": "folder for the result and any reports"},
    "database": {
        "type": Path,
        "help": f"publish there instead of in the output folder; {_DATABASE_HELP}",
    },
    "run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day in the last complete month",
    },
    "parts": {"help": f"{_PARTS_HELP}; all parts by default"},
    "holdout": {"action": "store_true", "help": "forecast from half a year earlier"},
    "append": {
        "action": "store_true",
        "help": "keep the table's rows, as after a run with --holdout or --parts",
    },
    "run-id": {"required": True, "help": "names the run, so that it can be continued"},
}
_SETTING_DEFAULTS = asdict(DEFAULT_SETTINGS)


def _read_table(spark: SparkSession, args: Namespace, option: str) -> DataFrame:
    path = vars(args)[option]
    return (
        read_input(spark, path, _INPUT_TABLES[option])
        if option in _INPUT_TABLES
        else read_parquet_table(spark, path)
    )


def _load_jdbc_table(
    spark: SparkSession, config_path: Path, schema: StructType
) -> JdbcTable:
    return JdbcTable(
        spark, schema=schema, **json.loads(config_path.read_text(encoding="utf-8"))
    )


def _get_parquet_target(spark: SparkSession, args: Namespace) -> ParquetTable:
    return ParquetTable(spark, f"{args.output}/forecast", FORECAST)


def _get_forecast_target(spark: SparkSession, args: Namespace) -> Table:
    return (
        _load_jdbc_table(spark, args.database, FORECAST)
        if args.database
        else _get_parquet_target(spark, args)
    )


def _read_part_list(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.text(path).toDF("part_id") if path else None


def _build_settings(args: Namespace) -> ForecastSettings:
    return ForecastSettings(**{name: vars(args)[name] for name in _SETTING_DEFAULTS})


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast every series and publish the result."""
    report = run_forecast(
        _read_table(spark, args, "history"),
        _get_forecast_target(spark, args),
        args.run_date,
        args.output,
        holdout=args.holdout,
        parts=_read_part_list(spark, args.parts),
        settings=_build_settings(args),
    )
    print(report)


def _batched_forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast in separately committed batches; rerun the command to resume an interrupted run."""
    batches = forecast_in_batches(
        _read_table(spark, args, "history"),
        _get_parquet_target(spark, args),
        args.run_date,
        args.output,
        args.run_id,
        n_batches=args.batches,
        settings=_build_settings(args),
    )
    for progress in batches:
        print(progress)


def _database_forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast from one database table into another, committing batches of parts."""
    forecast_between_databases(
        _load_jdbc_table(spark, args.source_database, DEMAND_HISTORY),
        _load_jdbc_table(spark, args.target_database, FORECAST),
        args.run_date,
        args.output,
        parts_per_batch=args.parts_per_batch,
        settings=_build_settings(args),
        on_commit=print,
    )


def _publish_fallback(spark: SparkSession, args: Namespace) -> None:
    """Publish the fallback forecast saved after a failed write to the target."""
    publish_fallback(
        spark, args.output, _get_forecast_target(spark, args), append=args.append
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract recent order lines from a database into a Parquet table for the cluster."""
    source = _load_jdbc_table(spark, args.source_database, DEMAND_HISTORY)
    target = ParquetTable(spark, f"{args.output}/demand_history", DEMAND_HISTORY)
    print(
        extract_history(
            source, _read_part_list(spark, args.parts), target, args.history_start
        )
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a directory of demand extracts, quarantining malformed lines."""
    ingest_extracts(spark, args.landing, args.output).groupBy("accepted").count().show()


def _arrange_history(spark: SparkSession, args: Namespace) -> None:
    """Write order lines to a table that supports lookups by part without a full scan."""
    store_history(_read_table(spark, args, "history"), args.table, append=args.append)


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch recent order lines for the given parts from a table written by `arrange-history`."""
    store(
        look_up_parts(
            spark, args.table, _read_part_list(spark, args.parts), args.history_start
        ),
        args.output,
    ).show()


def _bucket_demand(spark: SparkSession, args: Namespace) -> None:
    """Write `part_demand` bucketed by part, so features can be built without a shuffle."""
    buckets = PartBuckets(
        spark, f"{args.output}/part_demand", PART_DEMAND, order=["period_start"]
    )
    write = buckets.append if args.append else buckets.replace
    write(load_table(spark, args.data, "part_demand"))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit the boosted model on all of `part_demand` and save it."""
    train_model(load_by_part(spark, args.data, "part_demand"), args.model, args.since)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a directory of demand extracts with a saved model."""
    store(
        score_extracts(spark, args.model, args.landing, args.since), args.output
    ).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables and save the result."""
    query = QUERIES[args.name]
    options = {name: vars(args)[name] for name in query.__kwdefaults__ or {}}
    if "parts" in options:
        options["parts"] = _read_part_list(spark, args.parts)
    store(query(spark, args.data, **options), f"{args.output}/{args.name}").show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates tables from files arriving in a directory."""
    job_class, tables = STREAMS[args.name]
    job = job_class(
        spark, args.output, *(_read_table(spark, args, table) for table in tables)
    )
    if args.every:
        job.start(args.feed, every=args.every).awaitTermination()
    else:
        job.catch_up(args.feed)
    job.result().show()


def _add_options(parser: ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(f"--{name}", **_OPTIONS[name])


def _add_options_with_defaults(
    parser: ArgumentParser, **defaults: date | float
) -> None:
    """Add a date or numeric option for each default, inferring its type from the value."""
    for name, default in defaults.items():
        parse = date.fromisoformat if isinstance(default, date) else type(default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=parse,
            default=default,
            help="default %(default)s",
        )


def _get_help_texts(obj: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(obj)
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _add_query_subcommands(parser: ArgumentParser) -> None:
    """Add a subcommand for each query, with options for its dates, part list and model."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, **_get_help_texts(query))
        _add_options(subparser, "data", "output")
        options = query.__kwdefaults__ or {}
        if "parts" in options:
            subparser.add_argument("--parts", help=_PARTS_HELP)
        if "model" in options:
            subparser.add_argument("--model", help=_OPTIONS["model"]["help"])
        _add_options_with_defaults(
            subparser,
            **{
                option: default
                for option, default in options.items()
                if default is not None
            },
        )


def _add_stream_subcommands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="STREAM")
    for name, (job_class, tables) in STREAMS.items():
        subparser = subparsers.add_parser(name, **_get_help_texts(job_class))
        subparser.add_argument(
            "--feed", required=True, help="folder in which files land"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the tables and the checkpoint"
        )
        subparser.add_argument(
            "--every",
            help="keep running, with a batch at intervals such as '5 minutes'",
        )
        for table in tables:
            subparser.add_argument(
                f"--{table}",
                required=True,
                help=f"path of {_INPUT_TABLES.get(table, table)}",
            )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sparecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, **defaults: date | float
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, **_get_help_texts(handler))
        subparser.set_defaults(run=handler)
        _add_options(subparser, *options)
        _add_options_with_defaults(subparser, **defaults)
        return subparser

    run_options = ("history", "run-date", "output")
    add_command(
        "forecast",
        _forecast,
        *run_options,
        "database",
        "parts",
        "holdout",
        **_SETTING_DEFAULTS,
    )
    add_command(
        "batched-forecast",
        _batched_forecast,
        *run_options,
        "run-id",
        batches=DEFAULT_BATCHES,
        **_SETTING_DEFAULTS,
    )
    db_options = ("source-database", "target-database", "run-date", "output")
    add_command(
        "database-forecast",
        _database_forecast,
        *db_options,
        parts_per_batch=PARTS_PER_BATCH,
        **_SETTING_DEFAULTS,
    )
    add_command("publish-fallback", _publish_fallback, "output", "database", "append")
    add_command(
        "extract",
        _extract,
        "source-database",
        "output",
        "parts",
        history_start=DEFAULT_SETTINGS.history_start,
    )
    add_command("ingest", _ingest, "landing", "output")
    add_command("arrange-history", _arrange_history, "history", "table", "append")
    lookup_parser = add_command(
        "lookup",
        _lookup,
        "table",
        "output",
        history_start=DEFAULT_SETTINGS.history_start,
    )
    lookup_parser.add_argument("--parts", required=True, help=_PARTS_HELP)
    add_command("bucket-demand", _bucket_demand, "data", "output", "append")
    add_command("train", _train, "data", "model", since=FEATURES_SINCE)
    add_command("score", _score, "model", "landing", "output", since=FEATURES_SINCE)
    _add_query_subcommands(add_command("query", _query))
    _add_stream_subcommands(add_command("stream", _stream))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate results."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sparecast").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        args.run(spark, args)
