"""SparkSession builders tuned for these jobs. Query results do not depend on these settings."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Edges and items are a few bytes each and costly to process, so small files are worth splitting.
    "spark.sql.files.openCostInBytes": "128k",
    # Iterations and micro-batches repeat the same plans. These settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:NewSize=1g -XX:NewRatio=5 -XX:MetaspaceSize=256m -XX:+UseTransparentHugePages"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("trisketch").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_local_session(
    cores: int, memory: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a local session with one shuffle partition per core and GC tuned for throughput."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def get_cli_session(memory: str) -> SparkSession:
    """Return the active session, falling back to a ``spark-submit`` session or a local one using all cores."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    under_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        get_session()
        if under_spark_submit
        else get_local_session(os.cpu_count(), memory)
    )
