"""Distribute this library to the Python workers on Spark executors."""

from __future__ import annotations

import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from linklex import files
from linklex.scratch import get_shared_root

_distribution_lock = threading.Lock()


def distribute_library() -> None:
    """Make the library importable on executors, even if it is only a directory on the driver."""
    with _distribution_lock:
        _distribute_once(SparkSession.active().sparkContext.applicationId)


@cache
def _distribute_once(application: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The library was imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for py_file in package_dir.rglob("*.py"):
            archive.writestr(
                py_file.relative_to(package_dir.parent).as_posix(), py_file.read_bytes()
            )
    staging_dir = files.ManagedFolder(
        spark, get_shared_root(spark), f"code-{application}"
    )
    staging_dir.discard_on_exit()
    zip_path = f"{staging_dir.path}/{staging_dir.name}.zip"
    files.create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
