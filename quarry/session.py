"""Session construction and the shared work folder.

Saved tables, streaming checkpoints and written reports live under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage on a real cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Format version of everything quarry saves under the work folder; bump it when a saved layout changes.
SAVED_LAYOUT_VERSION = "v3"


def build_session(app_name: str = "quarry", master: str | None = None, **conf: str) -> SparkSession:
    """Session with the settings quarry's jobs are tuned for: UTC time, adaptive execution with skew
    handling, and a disk-backed state store for the stream jobs. The jobs also run on any other
    session; they do not depend on the time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # checkpoint files of finished work are removed by Spark once nothing references them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for saved tables, checkpoints and reports: ``spark.checkpoint.dir`` when the
    session names one, else a checkpoint folder already registered on the context. Only a local-mode
    session with neither gets a fresh temporary folder; on a cluster the setting is required, because
    a machine-local folder would not be seen by the executors."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (it holds saved tables, "
                "streaming checkpoints and report outputs)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir().rstrip("/")


def input_key(*paths: str) -> str:
    """Short stable key for a set of input paths, so saved state of different inputs never mixes."""
    canonical = [p if "://" in p else os.path.abspath(p) for p in paths]
    digest = hashlib.sha1("\n".join(canonical).encode()).hexdigest()
    return digest[:16]


def saved_path(spark: SparkSession, kind: str, name: str, *inputs: str) -> str:
    """Location under the work folder for a saved table, checkpoint or report built from ``inputs``."""
    return f"{work_dir(spark)}/quarry/{SAVED_LAYOUT_VERSION}/{kind}/{name}/{input_key(*inputs)}"
