"""Session settings and the shared working folder of stream jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC timestamps (the feed's times are UTC) and
# adaptive execution so shuffle sizes and skewed partitions are re-planned at run
# time from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "atmos", master: str | None = None, **conf) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints and intermediate tables go there, because every executor
    and a restarted driver must reach them; a machine-local folder would not
    survive the loss of that machine.  Where the setting is missing, a folder under the
    warehouse, which is shared as well, takes its place."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
