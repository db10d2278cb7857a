"""SparkSession factories tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    # Adaptive query execution splits skewed join partitions and oversized output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One build generates more classes than the default codegen cache holds, and most reports reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=256m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master configured by `spark-submit`."""
    return (
        SparkSession.builder.appName("airtally")
        .config(map={**_COMMON_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given number of `cores`."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # The two latest files span only some of an unpartitioned table's splits, so add splits to keep all cores busy.
        "spark.sql.files.minPartitionNum": str(4 * cores),
    }
    return cluster_session(
        {**_LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )
