"""Session settings and the shared folder that jobs write to.

Jobs that save tables take their output location as an argument. When a
caller gives none, they write below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which outlives
lost executors. Only a local-mode session without that setting gets a private
temporary folder, since there the driver and executors share one machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. They are runtime SQL settings, applied only where the
# deployment (spark-submit, spark-defaults.conf) or the caller has not set them.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def session(app_name: str = "clicktrail", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC as the session zone.

    ``conf`` is applied as given. :data:`SESSION_DEFAULTS` fill in only the
    keys that neither ``conf`` nor the deployment set. A local run (``master``
    starting with ``local``) starts no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.ui.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key, value)
    running = SparkSession.getActiveSession()
    spark = builder.getOrCreate()
    if running is None or running.sparkContext is not spark.sparkContext:
        # A running session keeps what it was started with and what its user has set since.
        deployed = spark.sparkContext.getConf()
        for key, value in SESSION_DEFAULTS.items():
            if key not in conf and not deployed.contains(key):
                spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrail-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``output_path(spark, "marts", "channel")``."""
    return "/".join([shared_dir(spark).rstrip("/"), "clicktrail", *parts])


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder, for plans that read it several times.

    Meant for tables much smaller than the inputs they come from, which are then scanned only once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
