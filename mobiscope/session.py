"""Session settings suited to the jobs.

The jobs only rely on standard Spark behaviour; these settings make a session
created by the command line match what the jobs were tuned for. A session
supplied by a cluster keeps its own settings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join
    # partitions, and turn a shuffle join into a broadcast join only when the
    # measured size of one side is under the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Broadcast a join side only below these sizes: the static threshold uses
    # estimated sizes at planning, the adaptive one the measured size of a
    # finished shuffle stage. Larger sides (a big polygon layer) shuffle.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    # Remove checkpoint files once the DataFrames using them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Results must not depend on the session time zone; pin it anyway so
    # printed instants are stable.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mobiscope", **conf: str) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
