"""Session settings and the shared durable folder.

The settings here are the ones the jobs rely on: adaptive execution (runtime
coalescing of small shuffle partitions and splitting of skewed join partitions),
ANSI semantics so bad casts fail instead of turning into NULL, and a fixed
session time zone (all timestamps are zone-less, but CSV parsing and display
still consult it).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library assumes; callers may add their own.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster leave ``master`` unset so spark-submit decides. Size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of
    shuffled data; adaptive execution coalesces smaller ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def durable_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate or published tables write below it, so a lost
    executor never takes the only copy with it. The folder must be set by
    whoever runs the job (cluster configuration, or the test session).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) has no cluster folder; give it a private one.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(HDFS, object store or a mounted volume) for durable job output")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the durable root for one run of one job."""
    return f"{durable_root(spark)}/{purpose}/{uuid.uuid4().hex}"
