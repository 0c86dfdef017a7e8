"""Session settings and the shared scratch folder.

`build_session` is a convenience for local runs and tests; on a cluster the
session comes from the platform and the jobs only read its settings.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins at
# run time (broadcasting a side only after measuring it below the broadcast
# threshold) and splits skewed shuffle partitions, such as the busiest product.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Parquet codec of stored tables. Row keys are hexadecimal digests, which it halves.
STORED_COMPRESSION = "zstd"


def build_session(master: str = "local[*]", app_name: str = "shoplens",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    When the setting is unset and Spark runs in local mode (tests, a laptop), a
    fresh local folder is created and registered; on a cluster an unset
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        root = root or jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for shoplens jobs")
        root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/shoplens/{purpose}-{uuid.uuid4().hex[:12]}"
