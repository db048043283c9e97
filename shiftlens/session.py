"""SparkSession builders with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an external session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session whose master and resources come from `spark-submit`."""
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("shiftlens").config(map=conf).getOrCreate()


def build_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with `cores` worker threads."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.autoBroadcastJoinThreshold": "64m",
            # Rosters compress to a few bytes per row, so even a small file is worth splitting.
            "spark.sql.files.openCostInBytes": "128k",
            **(overrides or {}),
        }
    )
