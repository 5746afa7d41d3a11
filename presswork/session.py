"""Session helpers: a UTC session with adaptive execution, and the shared scratch folder."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def build_session(master: str | None = None, app_name: str = "presswork", **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoints that nothing refers to any more are deleted.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Dates and months are computed in UTC; the jobs pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session with
    none configured gets a fresh temporary folder of its own; on a cluster a
    machine-local folder would be invisible to the other executors, so the
    setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="presswork-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised into the shared checkpoint folder (lineage cut, survives lost executors)."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"
