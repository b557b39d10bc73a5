"""End-to-end load from source files to gold, for one or more dates.

Each step processes all dates of a load in one set of Spark jobs, so a one-year backfill needs about as
many jobs as a single day. The result is equivalent to loading the dates sequentially in ascending order.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame

from gaugeworks.functions.times import date_range, utc_now
from gaugeworks.operators.frames import get_distinct_dates, filter_by_dates
from gaugeworks.operators.quality import DEFAULT_QUALITY_GATE, Gate
from gaugeworks.plans import bronze, gold, silver
from gaugeworks.plans.run_log import StepResults, RunLog, StepResult
from gaugeworks.schema import (
    EXTRACT,
    LOAD_BRONZE,
    LOAD_MASTER,
    LOAD_SILVER,
    READING_COLUMNS,
    READING_KEY,
    REFRESH_GOLD,
    VALIDATE,
)
from gaugeworks.sources.devices import DeviceSource
from gaugeworks.sources.landing import LandingFolder
from gaugeworks.storage.scratch import materialize, temporary_folder
from gaugeworks.storage.table import TableSpec
from gaugeworks.storage.warehouse import BRONZE, Warehouse


class DateRejectedError(Exception):
    """Raised when a date's input is missing, is malformed or fails the quality gate."""


@dataclass
class LoadReport:
    """A job's requested dates and the reason for each rejected date."""

    dates: list[date]
    refused: dict[date, str] = field(default_factory=dict)

    @property
    def loaded(self) -> list[date]:
        return [day for day in self.dates if day not in self.refused]

    def note(self, results: StepResults) -> list[date]:
        """Record a step's rejections and return the accepted dates."""
        self.refused.update(
            {day: result.refusal for day, result in results.items() if result.refusal}
        )
        return sorted(day for day, result in results.items() if not result.refusal)


class Pipeline:
    """Runs idempotent load jobs against one warehouse.

    A step that raises is retried up to `retries` times before its error fails the job. Invalid input
    only rejects the affected date: the job reports it and continues with the other dates.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        gate: Gate = DEFAULT_QUALITY_GATE,
        schedule: str = RunLog.schedule,
        retries: int = RunLog.retries,
        retry_delay: timedelta = RunLog.retry_delay,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.warehouse = warehouse
        self.gate = gate
        self.log = RunLog(warehouse, schedule, retries, retry_delay, clock)

    def load_date(
        self, day: date, landing: LandingFolder, devices: DeviceSource
    ) -> None:
        """Load one date from source files to gold, or raise `DateRejectedError`.

        If the quality gate fails, bronze and the device master are already written, while the silver
        readings and gold are unchanged.
        """
        report = self.load([day], landing, devices)
        if report.refused:
            raise DateRejectedError(f"{day}: {report.refused[day]}")

    def backfill(
        self, start: date, end: date, landing: LandingFolder, devices: DeviceSource
    ) -> LoadReport:
        """Run the full load for every date from `start` to `end`, inclusive."""
        return self.load(date_range(start, end), landing, devices)

    def load(
        self, dates: Collection[date], landing: LandingFolder, devices: DeviceSource
    ) -> LoadReport:
        """Load the given dates from source files to gold, or reload them after a correction."""
        report = LoadReport(sorted(set(dates)))
        self._from_files(report, report.dates, [], landing, devices)
        return report

    def resume(self, landing: LandingFolder, devices: DeviceSource) -> LoadReport:
        """Resume each interrupted load in the run log from its last completed layer."""
        self.warehouse.recover()
        incomplete = self.log.unfinished()
        report = LoadReport(
            sorted(
                incomplete.before_bronze + incomplete.in_bronze + incomplete.in_silver
            )
        )
        self._refresh_gold(
            incomplete.in_silver, lambda: self._as_merged(incomplete.in_silver)
        )
        self._from_files(
            report, incomplete.before_bronze, incomplete.in_bronze, landing, devices
        )
        return report

    def rebuild(self, raw: DataFrame | None = None) -> LoadReport:
        """Validate, merge and publish every date in `raw`, which defaults to bronze."""
        return self._from_all_raw(raw, publish=True)

    def load_master(self, devices: DeviceSource, dates: Collection[date]) -> None:
        """Upsert the device master once and log the step for each of `dates`."""

        def upsert_master(now: datetime) -> StepResults:
            with temporary_folder(self.warehouse.spark) as temp_dir:
                row_count = silver.upsert_devices(
                    self.warehouse, devices.read(temp_dir), now
                )
            return dict.fromkeys(dates, StepResult(row_count))

        self.log.run(LOAD_MASTER, dates, upsert_master)

    def load_bronze(
        self,
        dates: Collection[date],
        landing: LandingFolder,
        target: TableSpec = BRONZE,
    ) -> LoadReport:
        """Ingest the given dates into bronze or another `bronze_table`, skipping downstream steps."""
        report = LoadReport(sorted(set(dates)))
        self._land(report, report.dates, landing, target)
        return report

    def load_silver(self, raw: DataFrame | None = None) -> LoadReport:
        """Validate and merge every date in `raw`, which defaults to bronze, without refreshing gold."""
        return self._from_all_raw(raw, publish=False)

    def refresh_gold(
        self, dates: Collection[date], readings: DataFrame | None = None
    ) -> None:
        """Recompute gold for the given dates from clean `readings`, which default to the current silver rows."""
        self.warehouse.recover()
        self._refresh_gold(
            dates,
            lambda: (
                self.warehouse.silver.delivered_on(dates)
                if readings is None
                else readings
            ),
        )

    def _from_files(
        self,
        report: LoadReport,
        dates: list[date],
        ingested_dates: list[date],
        landing: LandingFolder,
        devices: DeviceSource,
    ) -> None:
        """Ingest `dates`, then process them through to gold along with `ingested_dates` from an earlier run."""
        self.load_master(devices, dates)
        record_counts = self._land(report, dates, landing)
        # An empty delivery leaves stale rows in bronze. Filter them out so the quality gate rejects the date.
        non_empty_dates = ingested_dates + [
            day for day, count in record_counts.items() if count
        ]
        raw = filter_by_dates(self.warehouse.raw_readings(), non_empty_dates)
        self._from_raw(
            report, raw, sorted([*ingested_dates, *record_counts]), publish=True
        )

    def _land(
        self,
        report: LoadReport,
        dates: list[date],
        landing: LandingFolder,
        target: TableSpec = BRONZE,
    ) -> dict[date, int]:
        """Ingest `dates` into `target` and return the record count for each accepted date."""
        with temporary_folder(self.warehouse.spark) as temp_dir:
            # Defer the read to the first step so that a failure is logged and retried as part of it.
            get_records = cache(lambda: landing.records(dates, temp_dir))
            extracted_dates = report.note(
                self.log.run(
                    EXTRACT,
                    dates,
                    lambda _: bronze.count_files(landing, get_records(), dates),
                )
            )
            results = self.log.run(
                LOAD_BRONZE,
                extracted_dates,
                lambda now: bronze.land_readings(
                    self.warehouse, get_records(), now, target
                ),
            )
        return {day: results[day].rows_processed for day in report.note(results)}

    def _from_all_raw(self, raw: DataFrame | None, publish: bool) -> LoadReport:
        raw = self.warehouse.raw_readings() if raw is None else raw
        report = LoadReport(get_distinct_dates(raw))
        self._from_raw(report, raw, report.dates, publish)
        return report

    def _from_raw(
        self, report: LoadReport, raw: DataFrame, dates: list[date], publish: bool
    ) -> None:
        self.warehouse.recover()
        master = self.warehouse.master.read()
        validation_results = self.log.run(
            VALIDATE, dates, lambda _: silver.check_dates(raw, master, dates, self.gate)
        )
        valid_dates = report.note(validation_results)
        with temporary_folder(self.warehouse.spark) as temp_dir:
            # Defer staging to the first merge so that a failure is logged and retried as part of that step.
            get_staged_df = cache(
                lambda: materialize(
                    silver.deliveries(raw, master, valid_dates, self.gate), temp_dir
                )
            )
            pending_dates = valid_dates
            while pending_dates:
                merged_dates = self._merge_wave(
                    get_staged_df, pending_dates, validation_results, publish
                )
                pending_dates = pending_dates[len(merged_dates) :]

    def _merge_wave(
        self,
        get_staged_df: Callable[[], DataFrame],
        dates: list[date],
        validation_results: StepResults,
        publish: bool,
    ) -> list[date]:
        """Merge, optionally publish, and return the longest prefix of `dates` that can share one merge."""

        def merge_into_silver(now: datetime) -> StepResults:
            merge_dates = silver.get_next_merge_dates(
                self.warehouse, get_staged_df(), dates
            )
            silver.upsert_readings(
                self.warehouse,
                silver.get_latest_rows(get_staged_df(), merge_dates),
                now,
            )
            return {
                day: StepResult(validation_results[day].rows_processed)
                for day in merge_dates
            }

        def get_point_in_time_readings() -> DataFrame:
            superseded_df = silver.get_superseded_rows(
                get_staged_df(), merged_dates
            ).select(*READING_COLUMNS)
            return (
                self.warehouse.silver.delivered_on(merged_dates)
                .select(*READING_COLUMNS)
                .unionByName(superseded_df)
            )

        merged_dates = list(self.log.run(LOAD_SILVER, dates, merge_into_silver))
        if publish:
            self._refresh_gold(merged_dates, get_point_in_time_readings)
        return merged_dates

    def _as_merged(self, dates: Sequence[date]) -> DataFrame:
        """Return the silver rows for previously merged dates, plus their readings superseded by later loads."""
        silver_df = self.warehouse.silver.delivered_on(dates).select(*READING_COLUMNS)
        source_df = silver.deliveries(
            self.warehouse.raw_readings(),
            self.warehouse.master.read(),
            dates,
            self.gate,
        )
        superseded_df = source_df.join(
            silver_df, [*READING_KEY, "logical_date"], "left_anti"
        )
        return silver_df.unionByName(superseded_df.select(*READING_COLUMNS))

    def _refresh_gold(
        self, dates: Collection[date], readings: Callable[[], DataFrame]
    ) -> None:
        def refresh_metrics(now: datetime) -> StepResults:
            return gold.replace_daily_metrics(self.warehouse, readings(), dates, now)

        self.log.run(REFRESH_GOLD, dates, refresh_metrics)
