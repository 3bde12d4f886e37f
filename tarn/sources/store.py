"""Access to a lake in an S3-compatible object store."""

from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """Object store connection settings. Fields left as None use the cluster's configuration.

    Credentials are excluded from `repr` to keep them out of logs.
    """

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool | None = None
    tls: bool | None = None

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both the access key and the secret key, or neither")

    def hadoop_options(self, root: str) -> dict[str, str]:
        """Return per-bucket S3A options for `root`, or an empty dict if it is not an `s3a:` URI."""
        uri = urlsplit(root)
        if uri.scheme != "s3a":
            return {}
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": _format_bool(self.path_style),
            "connection.ssl.enabled": _format_bool(self.tls),
        }
        return {
            f"fs.s3a.bucket.{uri.hostname}.{name}": value
            for name, value in options.items()
            if value is not None
        }

    def attach(self, spark: SparkSession, root: str) -> None:
        """Configure the session to access `root`.

        Uses the Hadoop configuration, which, unlike data source options, is not shown in query plans.
        """
        hadoop_conf = spark._jsc.hadoopConfiguration()
        for name, value in self.hadoop_options(root).items():
            hadoop_conf.set(name, value)


def _format_bool(value: bool | None) -> str | None:
    return None if value is None else str(value).lower()
