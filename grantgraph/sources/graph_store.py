"""Durable graph storage and JSON export.

A stored graph is a folder with ``vertices/`` and ``edges/`` (Parquet, with a folder for each
label so that label filters prune whole folders) and ``_schema/`` (one JSON line holding
both table schemas). Reading applies the stored schema, so empty graphs and labels that
look like numbers come back with their declared types and column order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantgraph.operators.graph.model import Graph, label_filter


FOLDER = "label_folder"  # its values start with "=", as an empty folder value would be read as NULL


def save_graph(graph: Graph, path: str, mode: str = "errorifexists") -> None:
    """Write a graph. The default mode refuses to replace an existing graph; never save
    over a path that the graph being written is read from."""
    spark = graph.vertices.sparkSession
    base = path.rstrip("/")
    doc = json.dumps(
        {"vertices": graph.vertices.schema.jsonValue(), "edges": graph.edges.schema.jsonValue()}
    )
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode(mode).text(
        f"{base}/_schema"
    )
    for name, table in (("vertices", graph.vertices), ("edges", graph.edges)):
        placed = table.withColumn(FOLDER, F.concat(F.lit("="), "label"))
        placed.write.mode(mode).partitionBy(FOLDER).parquet(f"{base}/{name}")


def load_graph(
    spark: SparkSession, path: str, vertex_labels=None, edge_labels=None
) -> Graph:
    """Read a stored graph back with its stored schema and column order.

    ``vertex_labels`` and ``edge_labels`` restrict the read to some labels; the filter is
    on the partition column, so folders of other labels are never listed or scanned.
    """
    base = path.rstrip("/")
    doc = json.loads(spark.read.text(f"{base}/_schema").first()["value"])
    tables = []
    for name, labels in (("vertices", vertex_labels), ("edges", edge_labels)):
        schema = StructType.fromJson(doc[name])
        stored = StructType(schema.fields).add(FOLDER, "string")
        df = spark.read.schema(stored).option("basePath", f"{base}/{name}").parquet(f"{base}/{name}")
        labels = [labels] if isinstance(labels, str) else labels
        wanted = label_filter(FOLDER, [f"={x}" for x in labels or []])
        # the label is taken from the folder, so that later filters on it prune folders too
        label = F.expr(f"substring({FOLDER}, 2)").alias("label")
        tables.append(df.where(wanted).select(*[label if c == "label" else c for c in schema.fieldNames()]))
    return Graph(*tables)


def graph_json_lines(graph: Graph) -> DataFrame:
    """``kind, json``: one JSON object per vertex and edge, NULL columns omitted."""
    v = graph.vertices.select(F.lit("vertex").alias("kind"), F.to_json(F.struct("*")).alias("json"))
    e = graph.edges.select(F.lit("edge").alias("kind"), F.to_json(F.struct("*")).alias("json"))
    return v.unionByName(e)


def export_graph_json(graph: Graph, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines files split by kind (``kind=vertex/``, ``kind=edge/``)."""
    graph_json_lines(graph).write.mode(mode).partitionBy("kind").text(path)


def read_graph_json(spark: SparkSession, path: str) -> DataFrame:
    """Exported JSON Lines read back as ``kind, json``; an empty graph gives no rows."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)  # without folders there is no column for them
    kind = F.regexp_extract("_metadata.file_path", "/kind=([a-z]+)/[^/]*$", 1)
    return lines.select(kind.alias("kind"), F.col("value").alias("json"))
