"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming progress or stage a load write under the folder the
cluster names in ``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
That folder must be on storage every executor can reach; only a single-machine ``local``
session without one falls back to a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: UTC for epoch conversions and calendar days, adaptive
# execution for runtime join selection, partition coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (per film, per day and user, per date and station) can outgrow
    # memory; RocksDB keeps it on local disk with changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "kiln", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings above; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and staged tables.

    Taken from the session.  Only a single-machine ``local`` session without one gets its
    own folder; on a cluster an unset folder is an error, since a machine-local path would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    # The context's own checkpoint folder is new in every session, the configured one lasts.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared checkpoint folder: set spark.checkpoint.dir or call "
                "SparkContext.setCheckpointDir before running jobs that keep progress."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder, for one run's output."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
