"""SparkSession settings suited to the catalog jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic (overflow raises instead of
# wrapping), UTC timestamps, and adaptive execution for skewed joins.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings.

    ``checkpoint_dir`` is used only when the cluster has not named one in
    ``spark.checkpoint.dir``.
    """
    b = SparkSession.builder.appName("diskledger")
    if master:
        b = b.master(master)
    for k, v in {**JOB_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    elif spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark
