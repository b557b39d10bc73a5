"""Watch the landing folder and incrementally load new files.

Spark's file source skips names that start with `_` or `.`. Instead, the folder is listed as in a batch load,
new files are appended to a journal in the warehouse, and the stream reads from that journal.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.operators.frames import get_distinct_dates
from gaugeworks.plans.pipeline import Pipeline
from gaugeworks.sources.devices import DeviceSource
from gaugeworks.sources.inventory import is_input_file
from gaugeworks.sources.landing import LISTING_COLUMNS, LandingFolder
from gaugeworks.storage import files
from gaugeworks.streaming.runner import read_parquet_stream, start


def _record_new_files(landing: LandingFolder, journal_path: str) -> None:
    files.make_folder(landing.spark, journal_path)
    known_files = landing.spark.read.schema(LISTING_COLUMNS).parquet(journal_path)
    new_files = (
        landing.listing()
        .filter(is_input_file())
        .join(known_files, known_files.columns, "left_anti")
    )
    if not new_files.isEmpty():
        new_files.hint("rebalance").write.mode("append").parquet(journal_path)


def watch_landing(
    pipeline: Pipeline,
    landing: LandingFolder,
    devices: DeviceSource,
    every: str | None = None,
) -> StreamingQuery:
    """Run the pipeline through to gold for each date with a new or modified file.

    The stream contains file names, not records. The quality gate evaluates a whole date, so one new file
    triggers a reload of all files for that date.
    """
    journal_path = f"{pipeline.warehouse.root}/observability/arrivals"

    def load_batch(new_files: DataFrame, _: int) -> None:
        if dates := get_distinct_dates(new_files.dropna(subset="object_key")):
            pipeline.load(dates, landing, devices)
        if every:
            _record_new_files(landing, journal_path)

    _record_new_files(landing, journal_path)
    # One heartbeat row per trigger keeps the stream polling the folder even when the journal has no new entries.
    heartbeats = landing.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).select("value")
    arrivals = read_parquet_stream(
        landing.spark, journal_path, LISTING_COLUMNS
    ).unionByName(heartbeats, allowMissingColumns=True)
    return start(arrivals, pipeline.warehouse, "arrivals", load_batch, every)
