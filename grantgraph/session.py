"""Session helpers: the shared work folder used for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be shared storage on a cluster.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. Only a local session without either gets a fresh private folder, so that
    single-machine runs and tests work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running "
                "iterative or multi-stage jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="grantgraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return it with a short lineage.

    Reliable checkpoints survive the loss of executors, unlike local checkpoints, so a
    lost executor costs an iterative job (a traversal) only the work since its last step.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the work folder and return that table.

    For the state of long loops: a checkpoint keeps the size that was estimated for its plan, and
    estimates multiply with every join of every round, while a written table has its real size.
    """
    path = new_work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def loop_state(df: DataFrame, turn: int) -> DataFrame:
    """Keep the state of a loop's round ``turn``: a checkpoint, and every fifth time a written table."""
    return stored(df) if turn % 5 == 4 else cut_lineage(df)


# Settings for large runs: adaptive execution re-plans joins from runtime sizes, splits
# skewed join partitions (a hub owner or hub vertex), and merges small shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply ``SCALE_SETTINGS`` to a session (runtime SQL settings only)."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
