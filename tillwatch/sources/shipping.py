"""Distributing files, and this package itself, to the executors."""

import io
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillwatch.sources.files import to_absolute_uri, write_new_file
from tillwatch.sources.scratch import get_shared_folder

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def stage_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Stage a file for ``addFile``. It outlives scratch scopes, because executors added later also fetch it."""
    path = f"{get_shared_folder(spark)}/{uuid4().hex}-{name}"
    write_new_file(spark, path, content)
    return to_absolute_uri(spark, path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        if spark.sparkContext not in _contexts_with_package:
            package_dir = Path(__file__).parents[1]
            buffer = io.BytesIO()
            with ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
                for source_path in package_dir.rglob("*.py"):
                    zip_file.write(
                        source_path, source_path.relative_to(package_dir.parent)
                    )
            spark.sparkContext.addPyFile(
                stage_shared_file(spark, f"{package_dir.name}.zip", buffer.getvalue())
            )
            _contexts_with_package.add(spark.sparkContext)
