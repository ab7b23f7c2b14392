"""Session construction and the shared folders a job may write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every strata job relies on.  AQE re-plans joins and aggregations
# from runtime sizes, splits skewed join partitions (a single buyer account can
# own a large share of all orders) and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "strata",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the strata defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    This is the folder named by ``spark.checkpoint.dir``, else the checkpoint
    folder set on the Spark context; when a session has neither, Spark's
    warehouse folder is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
