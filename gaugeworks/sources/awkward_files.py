"""Stage files whose paths Spark skips or cannot open.

Spark ignores files and folders that start with `_` or `.`, treats some characters as glob wildcards, and fails
on colons. Upstream producers still use such names, so executors copy these files to scratch space under safe names.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.storage import files

_UNSUPPORTED_PATH_PATTERN = re.compile(r"(\A|/)[_.]|[:*?\[\]{}\\]|\._COPYING_/")


def is_unsupported_path(key: str) -> bool:
    return _UNSUPPORTED_PATH_PATTERN.search(key) is not None


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(
        r"\As3[an]:", "s3:", files.resolve(spark, folder)[1].toUri().toASCIIString()
    )


def copy_with_safe_names(
    spark: SparkSession, root: str, keys: Sequence[str], scratch: str
) -> dict[str, str]:
    """Copy the files at `keys` under `root` to `scratch`, and return a mapping of copied path to original key.

    Executors access both folders through PyArrow filesystems, using the credentials in their environment.
    """
    staging_folder = f"{scratch}/{uuid.uuid4().hex}"
    files.make_folder(spark, staging_folder)
    source_uri = _arrow_uri(spark, root)
    target_uri = _arrow_uri(spark, staging_folder)

    # Nested and self-contained so that executors do not need to import this package.
    def copy_files(batches):
        from shutil import copyfileobj
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        (source_fs, source_root), (target_fs, target_root) = map(
            FileSystem.from_uri, (source_uri, target_uri)
        )
        for copy_spec in (row for batch in batches for row in batch.to_pylist()):
            # A task may run more than once, so each attempt writes to a unique temporary path.
            temp_path = f"{target_root}/{uuid4().hex}"
            with (
                source_fs.open_input_stream(
                    f"{source_root}/{copy_spec['key']}", compression=None
                ) as input_stream,
                target_fs.open_output_stream(
                    temp_path, compression=None
                ) as output_stream,
            ):
                copyfileobj(input_stream, output_stream, 1 << 20)
            target_fs.move(temp_path, f"{target_root}/{copy_spec['name']}")
        return iter(())

    copy_specs = [(f"{index}.csv", key) for index, key in enumerate(keys)]
    create_local_dataframe(spark, copy_specs, "name string, key string").mapInArrow(
        copy_files, "done boolean"
    ).collect()
    return {f"{staging_folder}/{name}": key for name, key in copy_specs}
