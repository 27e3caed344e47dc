"""Make this package importable in a session's Python workers."""

import io
import threading
import zipfile
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from ridemill.sources.files import absolute_path, write_small_file
from ridemill.sources.scratch import new_scratch_path

PACKAGE = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to executors via the shared directory, once per SparkContext.

    Skipped if the package was imported from an archive, since `--py-files` already distributed it.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(PACKAGE.parent))
        zip_path = absolute_path(spark, f"{new_scratch_path(spark)}.zip")
        write_small_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(quote(zip_path, safe="/:@"))
        _shipped_contexts.add(spark.sparkContext)
