"""Session defaults and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive timestamps are never shifted, AQE re-plans
# shuffles at runtime and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Pages reach the HTML stage in Arrow batches; 2,000 pages keep a Python
    # worker's batch small even when some pages are large.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "shoptrail", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs below it so that every executor
    can read them back and a lost executor loses nothing.  Where the session
    names none, a local session takes a folder below its SQL warehouse; a cluster
    session has to name one, as executors cannot share a local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/shoptrail-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, as the captured API bodies may; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/shoptrail/{name}-{uuid.uuid4().hex[:12]}"
