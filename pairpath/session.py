"""Session helpers: where durable intermediate state lives and how to build a local session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there and multi-stage jobs stage their
    intermediate tables there, so a lost executor never loses state.  Only a
    local-mode session without the setting gets a fresh private folder, which
    is what tests use; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    root = tempfile.mkdtemp(prefix="pairpath-ckpt-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def local_session(cores: int = 4, shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """A local session configured the way the jobs expect (adaptive execution on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Spark's broadcast join threshold in bytes (negative when broadcasting is off)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").lower().strip()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)
