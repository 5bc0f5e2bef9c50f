"""Configuration and Spark session setup."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class Settings:
    """Table storage location and object store connection settings."""

    root: str | None = None
    database: str | None = None
    s3_endpoint: str | None = None
    s3_region: str | None = None
    s3_access_key: str | None = field(default=None, repr=False)
    s3_secret_key: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Read each setting from its environment variable, e.g. `root` from RAILTEMPO_ROOT."""
        return cls(
            **{
                name: environment.get(f"RAILTEMPO_{name.upper()}")
                for name in cls.__annotations__
            }
        )

    def object_store_conf(self) -> dict[str, str]:
        """Return the Hadoop configuration for `s3a://` roots. Unset options fall back to the cluster defaults."""
        options = {
            "endpoint": self.s3_endpoint,
            "endpoint.region": self.s3_region,
            "access.key": self.s3_access_key,
            "secret.key": self.s3_secret_key,
        }
        if self.s3_endpoint:
            # Self-hosted object stores use path-style access and may not support TLS.
            options["path.style.access"] = "true"
            options["connection.ssl.enabled"] = str(
                not self.s3_endpoint.startswith("http://")
            ).lower()
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }


def build_session(
    settings: Settings = Settings(), conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. Master and resources come from spark-submit or `conf`."""
    options = {**SPARK_DEFAULTS, **settings.object_store_conf(), **(conf or {})}
    return SparkSession.builder.appName("railtempo").config(map=options).getOrCreate()
