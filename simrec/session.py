"""SparkSession builder with the settings the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs exceed the default codegen cache size and build many expressions, each of which adds
    # DataFrame debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None, *, hive: bool = False
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()
