"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "hearthmeter",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock and AQE on.

    Timestamps in the tables are naive wall-clock UTC, so the session time zone
    is pinned to UTC; parsing and date functions then never shift them.
    """
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs that persist tables (stores, stream state, quarantines) write below
    it, so every executor sees the same files. It must be set by the cluster
    (or by the caller in tests); a machine-local fallback would break on a
    cluster, so none is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # fresh folder serves, and is remembered for the session.
        root = tempfile.mkdtemp(prefix="hearthmeter-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage by a reliable checkpoint in the shared folder.

    Used at the boundaries of multi-stage jobs (model-ready rows, encoded
    vectors, per-home horizons) so later stages read a stored table instead of
    re-deriving it in every branch of the plan. A lost executor then costs a
    re-read of the checkpoint, not a recomputation of the whole lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
