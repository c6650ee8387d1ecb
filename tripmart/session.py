"""Session construction and the shared storage root for written tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookup tables bounded by the calendar span (hourly weather reports: zipcodes x hours) reach ~10 MB per
    # four years; a 64 MB limit keeps them broadcast instead of shuffling every ride to join them.
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tripmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and let spark-submit decide; size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write tables, snapshots and stream checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``, made
    unique per application by Spark), so on a cluster it lies on shared storage
    that survives the loss of an executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running tripmart jobs")
    return path.rstrip("/") + "/tripmart"


def lasting_root(spark: SparkSession) -> str:
    """The shared folder whose tables later applications continue.

    ``spark.tripmart.storage.dir`` names it. Unset, tables live as long as the
    application, in its ``storage_root``.
    """
    return (spark.conf.get("spark.tripmart.storage.dir", None) or storage_root(spark)).rstrip("/")
