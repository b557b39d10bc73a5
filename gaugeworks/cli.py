"""The command line that a scheduler calls: `python -m gaugeworks --warehouse ROOT COMMAND ...`.

A command exits with 1 if it refused a date, so that the scheduler can raise an alarm.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from gaugeworks.audits import deliveries, layers, lengths
from gaugeworks.fleet import history, status
from gaugeworks.functions.times import date_range, utc_now
from gaugeworks.models import anomalies, clusters, device_types, durations
from gaugeworks.monitoring import runs, steps
from gaugeworks.operators.frames import get_latest_date
from gaugeworks.operators.quality import Gate
from gaugeworks.plans import bronze, gold, repairs
from gaugeworks.plans.pipeline import LoadReport, Pipeline
from gaugeworks.plans.run_log import RunLog
from gaugeworks.plans.withdrawal import roll_back_date
from gaugeworks.reports import dashboards, estimates
from gaugeworks.schema import READING_KEY
from gaugeworks.session import build_session
from gaugeworks.sources.devices import CsvExports, DatabaseDeviceSource, DeviceSource
from gaugeworks.sources.inventory import DEFAULT_PREFIX
from gaugeworks.sources.jdbc import Database
from gaugeworks.sources.landing import LandingFolder
from gaugeworks.storage.warehouse import BRONZE, Warehouse, bronze_table
from gaugeworks.streaming.catchup import watch_landing
from gaugeworks.timeseries import baselines, faults, grids

REPORTS = {
    "daily-metrics": dashboards.rounded_daily_metrics,
    "event-date-metrics": dashboards.metrics_by_event_date,
    "site-rollup": dashboards.rollup_by_site,
    "rolling-week": dashboards.rolling_week,
    "top-devices": dashboards.top_devices,
    "latest-readings": dashboards.newest_readings,
    "active-devices": estimates.active_devices,
    "chatty-devices": estimates.chatty_devices,
    "value-percentiles": estimates.value_percentiles,
    "rows-per-date": layers.count_by_date,
    "reconciliation": layers.reconcile,
    "conflicts": layers.conflicting_duplicates,
    "stale-gold": layers.stale_daily_metrics,
    "added-columns": bronze.added_columns,
    "overlong-text": lengths.overlong_in_layers,
    "threshold-sweep": deliveries.threshold_sweep,
    "file-quality": deliveries.file_quality,
    "file-sample": deliveries.sample_per_file,
    "lateness": deliveries.lateness,
    "volume-anomalies": deliveries.volume_anomalies,
    "misspelled-metrics": deliveries.misspelled_metrics,
    "fleet-status": status.device_statuses,
    "unknown-senders": status.unknown_senders,
    "wrong-clocks": status.wrong_clocks,
    "payload-health": status.health_from_payloads,
    "device-history": history.attribute_history,
    "export-changes": history.export_changes,
    "outages": faults.outages,
    "silent-sites": faults.silent_sites,
    "stuck-sensors": faults.stuck_runs,
    "outliers": faults.outliers,
    "drift": faults.drift,
    "baselines": baselines.clipped,
    "hourly-values": grids.hourly_values,
    "smoothed-levels": grids.smoothed_levels,
    "device-types": device_types.predict_types,
    "device-clusters": clusters.cluster_devices,
    "anomalies": anomalies.score_device_days,
    "duration-backtest": durations.backtest,
    "latest-attempts": steps.latest_attempts,
    "step-durations": steps.durations,
    "step-failures": steps.failure_ranking,
    "recurring-errors": steps.recurring_errors,
    "recovery-times": steps.recovery_times,
    "run-outcomes": runs.outcomes,
    "rejection-rates": runs.rejection_rates,
    "count-mismatches": runs.count_mismatches,
    "missed-deadlines": runs.missed_deadlines,
    "backfill-plan": runs.ranges_to_backfill,
}

# Reports name their inputs alike, and each gets the tables that its parameters ask for.
REPORT_INPUTS = {
    "raw": Warehouse.raw_readings,
    "exports": Warehouse.raw_exports,
    "master": Warehouse.current_master,
    "readings": lambda warehouse: warehouse.silver.read(),
    "log": lambda warehouse: warehouse.run_log.read(),
    "warehouse": lambda warehouse: warehouse,
}


def _get_run_dates(args: argparse.Namespace) -> list[date]:
    return date_range(args.start, args.end or args.start)


def _create_landing_source(
    pipeline: Pipeline, args: argparse.Namespace
) -> LandingFolder:
    return LandingFolder(
        pipeline.warehouse.spark, args.landing, args.prefix, args.multiline
    )


def _get_export_date(args: argparse.Namespace) -> date:
    return _get_run_dates(args)[-1] if "start" in args else utc_now().date()


def _create_export_source(pipeline: Pipeline, args: argparse.Namespace) -> CsvExports:
    spark = pipeline.warehouse.spark
    if args.devices.endswith(".csv"):
        return CsvExports(spark, {_get_export_date(args): args.devices})
    return CsvExports.in_folder(spark, args.devices)


def _devices(pipeline: Pipeline, args: argparse.Namespace) -> DeviceSource:
    """A database table, or those exports that the master has not moved past."""
    warehouse = pipeline.warehouse
    if args.devices.startswith("jdbc:"):
        database = Database(warehouse.spark, args.devices)
        return DatabaseDeviceSource(
            database,
            args.devices_table,
            _get_export_date(args),
            args.devices_partition_column,
        )
    return _create_export_source(pipeline, args).since(
        get_latest_date(warehouse.current_master())
    )


def init(pipeline: Pipeline, _: argparse.Namespace) -> None:
    """Create the layers and tables that are absent, and show their sizes."""
    pipeline.warehouse.create().row_counts().show(truncate=False)


def load(pipeline: Pipeline, args: argparse.Namespace) -> LoadReport:
    """Take a date, or a range of dates, from files to gold."""
    return pipeline.load(
        _get_run_dates(args),
        _create_landing_source(pipeline, args),
        _devices(pipeline, args),
    )


def land(pipeline: Pipeline, args: argparse.Namespace) -> LoadReport:
    """Take a date, or a range of dates, from files to a raw table and no further."""
    return pipeline.load_bronze(
        _get_run_dates(args),
        _create_landing_source(pipeline, args),
        bronze_table(args.table, args.date_column),
    )


def withdraw(pipeline: Pipeline, args: argparse.Namespace) -> None:
    """Take a date's delivery back out of all layers."""
    adopted = (
        pipeline.warehouse.spark.read.parquet(args.adopted) if args.adopted else None
    )
    roll_back_date(pipeline, args.day, adopted).groupBy("action").count().show()


def resume(pipeline: Pipeline, args: argparse.Namespace) -> LoadReport:
    """Finish the loads that broke off."""
    return pipeline.resume(
        _create_landing_source(pipeline, args), _devices(pipeline, args)
    )


def watch(pipeline: Pipeline, args: argparse.Namespace) -> None:
    """Load the dates that have received new files."""
    watch_landing(
        pipeline,
        _create_landing_source(pipeline, args),
        _devices(pipeline, args),
        args.every,
    ).awaitTermination()


def missing(pipeline: Pipeline, args: argparse.Namespace) -> None:
    """List the dates in a range that have no input."""
    dates = _get_run_dates(args)
    _create_landing_source(pipeline, args).missing_dates(dates[0], dates[-1]).show(
        len(dates)
    )


def land_exports(pipeline: Pipeline, args: argparse.Namespace) -> None:
    """Keep the raw device exports in bronze."""
    bronze.load_device_exports(
        pipeline.warehouse, _create_export_source(pipeline, args), utc_now()
    )


def rebuild(pipeline: Pipeline, _: argparse.Namespace) -> LoadReport:
    """Check, merge and publish all of bronze again."""
    return pipeline.rebuild()


def quarantine(pipeline: Pipeline, args: argparse.Namespace) -> LoadReport:
    """Split the bronze rows of some dates into staging and quarantine tables."""
    return repairs.split_valid_and_quarantine(
        pipeline, pipeline.warehouse.raw_readings(_get_run_dates(args))
    )


def refresh(pipeline: Pipeline, args: argparse.Namespace) -> None:
    """Recompute some dates of gold from silver."""
    pipeline.refresh_gold(_get_run_dates(args))


def publish(pipeline: Pipeline, args: argparse.Namespace) -> None:
    """Copy some dates of gold to a relational database."""
    warehouse = pipeline.warehouse
    gold.publish_to_database(
        warehouse.gold.read(),
        _get_run_dates(args),
        Database(warehouse.spark, args.url),
        args.table,
    )


def report(pipeline: Pipeline, args: argparse.Namespace) -> None:
    """Run a report on the warehouse, and show its first rows or store all of them."""
    build = REPORTS[args.name]
    wanted = inspect.signature(build).parameters
    result = build(
        **{
            name: read(pipeline.warehouse)
            for name, read in REPORT_INPUTS.items()
            if name in wanted
        }
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeworks", description="Load and inspect a telemetry warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI that holds the tables"
    )
    parser.add_argument(
        "--database-prefix",
        default="",
        help="put before the name of each layer's database",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=Gate.threshold,
        help="allowed share of blank keys",
    )
    parser.add_argument(
        "--critical",
        action="append",
        default=[],
        metavar="COLUMN",
        help="must not be blank, besides the key",
    )
    parser.add_argument(
        "--schedule", default=RunLog.schedule, help="name under which steps are logged"
    )
    parser.add_argument(
        "--retries",
        type=int,
        default=RunLog.retries,
        help="further attempts at a step that fails",
    )
    parser.add_argument(
        "--retry-seconds", type=float, default=300, help="wait before a retry"
    )

    dates, landing, devices = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    dates.add_argument(
        "start", type=date.fromisoformat, help="the date, or the first date"
    )
    dates.add_argument(
        "end", type=date.fromisoformat, nargs="?", help="the last date, included"
    )
    landing.add_argument("--landing", required=True, help="root of the landing folder")
    landing.add_argument(
        "--prefix",
        default=DEFAULT_PREFIX,
        help="folder under the root that holds the dates",
    )
    landing.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted fields"
    )
    devices.add_argument(
        "--devices",
        required=True,
        help="a .csv export, a folder of dated ones, or a JDBC URL",
    )
    devices.add_argument(
        "--devices-table",
        default="devices",
        help="the table to read through a JDBC URL",
    )
    devices.add_argument(
        "--devices-partition-column",
        help="a number or date by which to divide that read",
    )

    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    command(init)
    command(load, dates, landing, devices)
    landing_only = command(land, dates, landing)
    landing_only.add_argument("--table", default=BRONZE.name)
    landing_only.add_argument("--date-column", default=BRONZE.partition)
    withdrawing = command(withdraw)
    withdrawing.add_argument("day", type=date.fromisoformat)
    withdrawing.add_argument(
        "--adopted",
        help="Parquet with the clean readings that the warehouse started with",
    )
    command(resume, landing, devices)
    command(watch, landing, devices).add_argument(
        "--every", help='keep running, such as "5 minutes"'
    )
    command(missing, dates, landing)
    command(land_exports, devices)
    command(rebuild)
    command(quarantine, dates)
    command(refresh, dates)
    publishing = command(publish, dates)
    publishing.add_argument("--url", required=True, help="JDBC URL")
    publishing.add_argument("--table", default="daily_device_metrics")
    reporting = command(report)
    reporting.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    reporting.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeworks").setLevel(logging.INFO)
    warehouse = Warehouse(
        spark or build_session(), args.warehouse, args.database_prefix
    )
    delay = timedelta(seconds=args.retry_seconds)
    gate = Gate(args.threshold, (*READING_KEY, *args.critical))
    pipeline = Pipeline(warehouse, gate, args.schedule, args.retries, delay)
    outcome = args.run(pipeline, args)
    if outcome is None:
        return 0
    print(f"{len(outcome.loaded)} date(s) done, {len(outcome.refused)} refused")
    for day, reason in sorted(outcome.refused.items()):
        print(f"{day}: {reason}", file=sys.stderr)
    return 1 if outcome.refused else 0
