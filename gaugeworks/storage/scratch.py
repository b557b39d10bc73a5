"""Scratch space that is shared by all executors and survives executor loss.

It is located under `spark.checkpoint.dir`. Each use gets its own randomly named folder, and only
those folders are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.storage import files


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    file_system, temp_folder = files.resolve(
        spark, "file:" + tempfile.mkdtemp(prefix="gaugeworks-")
    )
    file_system.deleteOnExit(temp_folder)
    sc.setCheckpointDir(temp_folder.toString())
    return sc.getCheckpointDir()


def create_session_folder(spark: SparkSession) -> str:
    """Create a folder for lazily read results. It is deleted when the application exits."""
    file_system, folder = files.resolve(
        spark, f"{_scratch_root(spark)}/gaugeworks-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return folder.toString()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder and delete it when the context exits."""
    file_system, folder = files.resolve(spark, create_session_folder(spark))
    try:
        yield folder.toString()
    finally:
        file_system.delete(folder, True)
        file_system.cancelDeleteOnExit(folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to Parquet under `folder` (a new session folder by default) and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, Parquet supports
    column pruning and gives Spark an accurate size for choosing between broadcast and shuffle joins.
    Without materialization, a small aggregate is estimated to be as large as its input and gets a shuffle join.
    """
    spark = df.sparkSession
    path = f"{folder or create_session_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
