"""Session settings and the shared working folders every job needs.

Jobs never invent machine-local scratch space.  Streaming checkpoints and
lineage cuts live under ``spark.checkpoint.dir`` (the shared folder a cluster
names for this), and stored tables live under the session's warehouse.  Both
are read from the session; a default is only filled in when the setting is
absent, which is what happens in local runs and tests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(
    master: str = "local[*]",
    app_name: str = "meridian",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session zone is UTC because every timestamp in
    the order data is UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: day keys and window bounds are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _strip_scheme(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables belong."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    root = _strip_scheme(root)
    if root.startswith("///"):
        root = root[2:]
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the session names one.  Otherwise a
    folder under the warehouse is named and registered as the checkpoint dir,
    so ``DataFrame.checkpoint()`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return _strip_scheme(root).rstrip("/")


def namespace_for(source_dir: str) -> str:
    """A short stable name for a source folder.

    Jobs over different source folders keep their tables, checkpoints and
    models apart, so a stream restarted from its checkpoint never mixes two
    inputs.
    """
    place = source_dir.rstrip("/") if ":/" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    return f"src_{digest}"
