"""Session settings and the shared folder the warehouse writes to."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the warehouse relies on: adaptive execution re-plans joins from runtime
# sizes, splits skewed join partitions (one settlement account may carry a large share
# of all transactions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    # Batch jobs: no web UI, no console progress bars.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

WAREHOUSE_CONF = "ledgerloom.warehouse.dir"


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 << 20,
                shuffle_expansion: float = 1.0) -> dict[str, str]:
    """Scan and shuffle settings that keep partitions near ``target_partition_bytes``.

    ``input_bytes`` is the size of the raw tables a run reads (the transaction feed
    dominates).  Scans split files at the target size; the shuffle gets enough
    partitions for the largest shuffle (about ``shuffle_expansion`` times the input)
    to stay at the target, and adaptive execution coalesces the small shuffles of the
    lookup tables and KPI aggregates down from there.  Skewed partitions above five
    times the median (at least the target size) are split.
    """
    partitions = max(200, math.ceil(input_bytes * shuffle_expansion / target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  extra: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings, sized for
    ``input_bytes`` of raw input when given."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    sizing = sizing_conf(input_bytes) if input_bytes else {}
    for k, v in {**RECOMMENDED_CONF, **sizing, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It is read from the session.  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is a configuration error, since
    a machine-local folder is not visible to every executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    d = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession, source: str, scope: str) -> str:
    """Where a job writes the warehouse built from ``source``.

    ``ledgerloom.warehouse.dir`` wins when set; otherwise a folder under the shared
    checkpoint folder.  Each source location and job scope gets its own sub-folder,
    so builds from different inputs never mix.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/ledgerloom"
    src = os.path.abspath(source) if "://" not in source and not source.startswith("jdbc:") else source
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    name = os.path.basename(src.rstrip("/")) or "source"
    return f"{base.rstrip('/')}/{name}-{tag}/{scope}"
