"""Streaming upserts that tolerate out-of-order rows.

These streams are stateless. Each stored row records the logical date and `row_id` of its source row, and only
a newer row replaces it. Stale rows that arrive late and replayed batches are no-ops.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.times import time_literal, utc_now
from gaugeworks.operators.devices import get_latest_states
from gaugeworks.operators.merge import keep_last
from gaugeworks.operators.quality import filter_valid_rows
from gaugeworks.operators.tasks import transform_per_key
from gaugeworks.schema import READING_COLUMNS, READING_KEY
from gaugeworks.storage.scratch import materialize, temporary_folder
from gaugeworks.storage.table import Table
from gaugeworks.storage.warehouse import Warehouse
from gaugeworks.streaming.runner import start


def upsert_if_newer(table: Table, updates: DataFrame) -> None:
    """Upsert one row per key, replacing a stored row only if it is older or was not written by the stream."""
    stored_version, incoming_version = (
        struct(f"{alias}.logical_date", f"{alias}._stream_row_id")
        for alias in ("stored", "change")
    )
    updates = updates.withColumns(
        {"_stream_row_id": col("row_id"), "processed_at": time_literal(utc_now())}
    )
    table.upsert(
        updates,
        only_if=col("stored._stream_row_id").isNull()
        | (incoming_version > stored_version),
    )


def stream_readings_to_silver(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert raw readings into silver, dropping blank and orphan rows. The quality gate does not apply to streams."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = filter_valid_rows(batch_df, warehouse.current_master())
        deduplicated_df = transform_per_key(
            valid_df, READING_KEY, lambda df: keep_last(df, READING_KEY)
        )
        with temporary_folder(warehouse.spark) as temp_dir:
            upsert_if_newer(warehouse.silver, materialize(deduplicated_df, temp_dir))

    return start(
        raw.select(*READING_COLUMNS, "batch_id", "row_id"),
        warehouse,
        "readings",
        upsert_batch,
        every,
    )


def stream_exports_to_master(
    exports: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of device export rows into the device master."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_if_newer(warehouse.master, get_latest_states(batch_df))

    return start(exports, warehouse, "exports", upsert_batch, every)
