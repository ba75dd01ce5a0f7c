"""SparkSession builder with the recommended settings for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch generates more classes than the default codegen cache holds, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "waybill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings affect performance on skewed data, but not results."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
