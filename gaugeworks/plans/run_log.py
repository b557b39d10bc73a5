"""Append-only log of step attempts, used to resume interrupted loads."""

import logging
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by, struct, when

from gaugeworks.functions.times import utc_now
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.schema import (
    EXTRACT,
    FAILED,
    LOAD_BRONZE,
    LOAD_MASTER,
    LOAD_SILVER,
    REFRESH_GOLD,
    SUCCESS,
    VALIDATE,
)
from gaugeworks.storage.warehouse import RUN_LOG, Warehouse

logger = logging.getLogger(__name__)

# Error message prefix for non-retryable failures, where the step completed but rejected the date.
REJECTION_PREFIX = "refused: "


@dataclass(frozen=True)
class StepResult:
    """The outcome of a step for one date. `refusal` holds the rejection reason, if any."""

    rows_processed: int = 0
    rows_rejected: int = 0
    refusal: str | None = None


StepResults = Mapping[date, StepResult]


@dataclass(frozen=True)
class IncompleteDates:
    """Dates whose latest load was interrupted, grouped by the last layer known to be complete."""

    before_bronze: list[date]
    in_bronze: list[date]
    in_silver: list[date]


@dataclass(frozen=True)
class RunLog:
    """Runs the steps of one schedule and logs one row per attempt and date."""

    warehouse: Warehouse
    schedule: str = "device_telemetry_daily"
    retries: int = 2
    retry_delay: timedelta = timedelta(0)
    clock: Callable[[], datetime] = utc_now

    def run(
        self,
        step: str,
        dates: Collection[date],
        step_fn: Callable[[datetime], StepResults],
    ) -> StepResults:
        """Call `step_fn` with the attempt's start time, retrying on error and re-raising once retries run out."""
        if not dates:
            return {}
        retries_left = self.retries
        while True:
            started_at = self.clock()
            try:
                results = step_fn(started_at)
            except Exception as error:
                self._append(
                    step,
                    started_at,
                    dict.fromkeys(dates, StepResult()),
                    f"{type(error).__name__}: {error}",
                )
                if retries_left == 0:
                    raise
                logger.warning(
                    "%s failed, %d retries left: %s", step, retries_left, error
                )
                retries_left -= 1
                time.sleep(self.retry_delay.total_seconds())
            else:
                self._append(step, started_at, results)
                return results

    def _append(
        self,
        step: str,
        started_at: datetime,
        results: StepResults,
        error: str | None = None,
    ) -> None:
        finished_at = self.clock()
        timing = (
            started_at,
            finished_at,
            Decimal((finished_at - started_at) // timedelta(microseconds=1)).scaleb(-6),
        )
        rows = []
        for day, result in results.items():
            message = error or (result.refusal and REJECTION_PREFIX + result.refusal)
            if result.refusal:
                logger.warning("%s refused %s: %s", step, day, result.refusal)
            outcome = (
                result.rows_processed,
                result.rows_rejected,
                FAILED if message else SUCCESS,
                message,
            )
            rows.append(
                (
                    str(uuid.uuid4()),
                    self.schedule,
                    step,
                    day,
                    *timing,
                    *outcome,
                    finished_at,
                )
            )
        self.warehouse.run_log.append(
            create_local_dataframe(
                self.warehouse.spark, rows, RUN_LOG.columns
            ).coalesce(1)
        )

    def unfinished(self) -> IncompleteDates:
        """Determine each date's resume point from its latest attempt. Rejected dates count as finished.

        Gold is evaluated separately because a manual refresh does not complete any upstream step.
        """
        step = col("task_id")
        succeeded = col("status") == SUCCESS
        step_order = array_position(
            lit([LOAD_MASTER, EXTRACT, LOAD_BRONZE, VALIDATE, LOAD_SILVER]), step
        )
        attempt_order = when(step_order > 0, struct("started_at", step_order, "status"))
        published_at = F.max(
            when((step == REFRESH_GOLD) & succeeded, col("started_at"))
        )
        load_status_df = (
            self.warehouse.run_log.read()
            .filter(col("dag_id") == self.schedule)
            .groupBy("logical_date")
            .agg(
                max_by(struct(step, succeeded), attempt_order).alias("latest"),
                max_by(
                    col("error_message").startswith(REJECTION_PREFIX), attempt_order
                ).alias("refused"),
                max_by(
                    "rows_processed", when(step == LOAD_BRONZE, attempt_order)
                ).alias("records"),
                (published_at >= F.max(attempt_order)["started_at"]).alias("published"),
            )
        )
        incomplete = IncompleteDates([], [], [])
        for day, latest, is_rejected, record_count, is_published in sorted(
            load_status_df.collect()
        ):
            if latest is None or is_rejected:
                continue
            if latest == (LOAD_SILVER, True):
                if not is_published:
                    incomplete.in_silver.append(day)
            elif record_count != 0 and (
                latest == (LOAD_BRONZE, True)
                or latest.task_id in (VALIDATE, LOAD_SILVER)
            ):
                incomplete.in_bronze.append(day)
            else:
                # Includes empty deliveries, which leave stale rows in bronze that must not be validated.
                incomplete.before_bronze.append(day)
        return incomplete
