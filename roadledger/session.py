"""Where jobs put intermediate tables: the cluster's shared checkpoint folder.

Iterative jobs cut their lineage and streaming jobs keep their progress under
the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. A job only sets its own folder when the session has none, which
happens in a local session (tests, a laptop); on a cluster it refuses to fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/roadledger/{purpose}/{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of raw data.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each so a
    task's share fits executor memory; adaptive execution then merges small
    shuffle partitions, broadcasts sides it measured small and splits skewed
    ones. Apply them when building the session; the jobs do not depend on them
    for their results.
    """
    # Shuffled data is a projection of the input and combined on the map side,
    # so one partition per input split leaves adaptive execution room to merge.
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
