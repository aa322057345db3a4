"""Session helpers: a configured local session and the shared work folder.

Jobs that must persist intermediate tables (checkpoints, stream progress,
written report outputs) keep them under ``spark.checkpoint.dir``, which on a
cluster names a folder every executor can reach. Only a local session without
that setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "pricepanel") -> SparkSession:
    """A local session tuned for small test data: few shuffle partitions, AQE, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder for persisted intermediates, taken from ``spark.checkpoint.dir``.

    When the setting is absent on a local master, a new private folder is made
    and registered; on a cluster the setting is required, because a machine
    local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pricepanel-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder under the shared folder that each run of a job over ``tables_dir`` writes to, replacing the last output."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}-of-{source}"


MIB = 1 << 20
# Above this many reducers the map-output bookkeeping outweighs smaller tasks.
MAX_SHUFFLE_PARTITIONS = 100_000


def scale_settings(shuffle_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Session settings for a run that shuffles about ``shuffle_bytes`` over ``total_cores``.

    The initial shuffle partition count is sized so each partition holds about
    ``target_partition_bytes`` (never fewer than two waves of tasks), and
    adaptive execution coalesces small partitions, splits skewed ones in joins
    and rebalances, and turns a join into a broadcast only when the side's
    measured size is under the threshold. Scan splits match the target size so
    a task's input fits comfortably in executor memory.
    """
    if shuffle_bytes < 0 or total_cores < 1:
        raise ValueError("shuffle_bytes must be non-negative and total_cores positive")
    partitions = -(-shuffle_bytes // target_partition_bytes)
    partitions = min(max(partitions, 2 * total_cores), MAX_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Apply runtime SQL settings (for example :func:`scale_settings`) to a running session."""
    for key, val in settings.items():
        spark.conf.set(key, val)
    return spark
