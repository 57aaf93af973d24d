"""SparkSession factory with defaults tuned for these jobs. Any other session works as well."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs reuse more distinct stages than the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Set the master and resources via ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("reelsync")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
