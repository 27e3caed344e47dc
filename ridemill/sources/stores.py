"""Give Python tasks direct access to Spark's input files, for jobs that need raw bytes."""

import re
from dataclasses import dataclass, field
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


@dataclass(frozen=True)
class Stores:
    """A session's storage configuration, serialisable for use in tasks.

    S3 uses the session's endpoint and credentials. HDFS loads the cluster's Hadoop configuration
    automatically, and other file systems use credentials from the executor's environment.
    """

    s3_options: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "Stores":
        """Create an instance from the Hadoop configuration used by the session's readers."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {option: hadoop_conf.get(key) for key, option in S3_OPTIONS.items()}
        return cls({option: value for option, value in options.items() if value})

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
        scheme, authority, uri_path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", path
        ).groups("")
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.s3_options), authority + uri_path
        return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(uri_path)}")
