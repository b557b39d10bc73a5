"""Shared streaming helpers: a file source, checkpointing in the warehouse, and a `foreachBatch` sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeworks.storage.scratch import temporary_folder
from gaugeworks.storage.warehouse import Warehouse

# State is unbounded without a watermark, so use RocksDB to keep it on executor disks instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`, reading about `batch_bytes` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that the session has not set. A query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and its batch ID to `batch_handler`.

    `every` is the trigger interval, such as "1 minute". If None, the query processes the available data and
    stops. Restarting with the same `name` resumes from its checkpoint in the warehouse and replays any
    interrupted batch, so `batch_handler` must be idempotent.
    """
    spark = warehouse.spark

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch: a merge scans its input several times, but a stateful batch must be computed only once.
        # Reading it back through the warehouse's session also restores adaptive execution, which streaming disables.
        with temporary_folder(spark) as temp_dir:
            batch_df.write.parquet(f"{temp_dir}/batch")
            staged_df = spark.read.schema(batch_df.schema).parquet(f"{temp_dir}/batch")
            if not staged_df.isEmpty():
                batch_handler(staged_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _apply_state_settings(spark):
        return writer.start(checkpointLocation=f"{warehouse.root}/_checkpoints/{name}")
