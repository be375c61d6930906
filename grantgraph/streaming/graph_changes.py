"""Streaming upsert of a vertex change log into a stored graph.

Changes may arrive late (after changes with a later ``changed_at``), so a batch cannot
simply be applied on top of the current table. Each batch instead

1. appends its changes to a change history (``log/batch_id=<n>``) and the keys it deletes to
   ``deleted/batch_id=<n>``, and
2. recomputes, for the keys the batch touches only, the final state from the stored
   base graph and that key's whole history in event-time order, writing it as
   ``delta/batch_id=<n>``.

The current vertex table is the base table with every touched key replaced by its latest
delta (merge on read); edges of base vertices that any delete removed are dropped. A
replayed batch overwrites its own folders, so restarts neither skip nor repeat changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.operators.graph.changes import final_vertex_states
from grantgraph.operators.graph.model import VERTEX_KEY


def merge_vertex_changes(
    spark: SparkSession,
    base_vertices: str,
    changes_source: str,
    changes_schema,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout: float | None = None,
    buckets: int = 16,
):
    """Run the upsert stream over change files arriving in ``changes_source``.

    The change history is stored by batch and by a hash bucket of the vertex key, so a
    batch reads back only the history of the buckets it touches.
    """
    state = state_dir.rstrip("/")
    reader = spark.readStream.schema(changes_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(changes_source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("label", "id"), F.lit(buckets)).cast("int")
        batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{state}/log/batch_id={batch_id}"
        )
        session = batch.sparkSession
        mine = session.read.parquet(f"{state}/log/batch_id={batch_id}")
        deleted = mine.where("action = 'delete' AND label IS NOT NULL AND id IS NOT NULL")
        deleted.select(*VERTEX_KEY).distinct().write.mode("overwrite").parquet(f"{state}/deleted/batch_id={batch_id}")
        touched = (
            mine.where(F.col("label").isNotNull() & F.col("id").isNotNull())
            .select(*VERTEX_KEY, "bucket")
            .distinct()
        )
        # at most `buckets` small numbers: they prune the history to the touched buckets
        hit = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        log = session.read.option("basePath", f"{state}/log").parquet(f"{state}/log")
        log = log.where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(hit))
        log = log.drop("batch_id", "bucket")
        touched = touched.drop("bucket")
        base = session.read.parquet(base_vertices)
        log = log.join(touched, list(VERTEX_KEY), "left_semi")
        resolved = final_vertex_states(base, log)
        resolved.write.mode("overwrite").parquet(f"{state}/delta/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination(timeout)
    return q


def _read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """What all batches wrote to ``folder``, or None before the first one has."""
    try:
        return spark.read.option("basePath", folder).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_vertices(spark: SparkSession, base_vertices: str, state_dir: str) -> DataFrame:
    """Base vertices merged with the latest recomputed state of every touched key."""
    base = spark.read.parquet(base_vertices)
    props = [c for c in base.columns if c not in VERTEX_KEY]
    deltas = _read_batches(spark, f"{state_dir.rstrip('/')}/delta")
    if deltas is None:
        return base
    latest = deltas.groupBy(*VERTEX_KEY).agg(
        F.max_by(F.struct("present", *props), F.col("batch_id")).alias("_d")
    )
    kept = base.join(latest.select(*VERTEX_KEY), list(VERTEX_KEY), "left_anti")
    changed = latest.where(F.col("_d.present")).select(*VERTEX_KEY, *[F.col("_d")[p].alias(p) for p in props])
    return kept.unionByName(changed)


def current_edges(spark: SparkSession, base_edges: str, state_dir: str) -> DataFrame:
    """Base edges without those of stored vertices removed by any delete so far."""
    edges = spark.read.parquet(base_edges)
    deleted = _read_batches(spark, f"{state_dir.rstrip('/')}/deleted")
    if deleted is None:
        return edges
    deleted = deleted.select(*VERTEX_KEY).distinct()
    e = edges.join(deleted, (edges["src_label"] == deleted["label"]) & (edges["src_id"] == deleted["id"]), "left_anti")
    return e.join(deleted, (e["dst_label"] == deleted["label"]) & (e["dst_id"] == deleted["id"]), "left_anti")
