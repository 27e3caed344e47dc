"""Shared scratch storage for checkpoints and intermediate tables."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from ridemill.errors import SettingsError
from ridemill.sources.catalog import Namespace
from ridemill.sources.files import join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for data that must survive executor loss.

    If none is configured, falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise SettingsError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared directory."""
    return join_path(get_shared_folder(spark), f"ridemill-{uuid.uuid4().hex}")


def new_scratch_name() -> str:
    """Generate a unique name for a scratch namespace."""
    return f"scratch_{uuid.uuid4().hex}"


def create_scratch_namespace(spark: SparkSession) -> Namespace:
    """Create an empty namespace in the shared directory.

    The namespace is not cleaned up, because results are read lazily.
    """
    namespace = Namespace(spark, new_scratch_name(), new_scratch_path(spark))
    namespace.create()
    return namespace
