"""Recommended SparkSession configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share most of their generated code; the default of 100 entries would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training tree models shuffles and broadcasts many small objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def session_builder(app_name: str = "hourcast") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and parallelism are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
