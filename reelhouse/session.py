"""Session construction and the shared scratch area that jobs write through.

Jobs that must persist intermediate tables (new dimension versions, validated outputs, stream
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder is shared storage, so the written tables survive the loss of any executor.  Only
when the setting is missing (local runs, tests) do we create a local folder and set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Local folders created for applications that run without a shared checkpoint folder.
_LOCAL: dict[str, str] = {}


def build_session(master: str | None = "local[*]", app: str = "reelhouse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings every job here relies on.

    UTC session time keeps instants and zone-free times aligned; adaptive execution coalesces
    small shuffle partitions and splits skewed join partitions at run time.  Pass
    ``master=None`` under spark-submit; leave ``shuffle_partitions`` unset on a cluster so its
    own setting (sized to the data, about one partition per 128 MB shuffled) applies.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job writes: ``spark.checkpoint.dir`` when it is set.

    Otherwise the context's checkpoint folder, and only when neither exists (local runs) a
    new local folder, which is also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or _LOCAL.get(sc.applicationId) \
        or sc.getCheckpointDir()
    if not configured:
        configured = tempfile.mkdtemp(prefix="reelhouse-")
        sc.setCheckpointDir(configured)
        _LOCAL[sc.applicationId] = configured
    return configured.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared folder, for one output of one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
