"""How many vertices each vertex reaches within a few hops, by distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.graph.model import EDGE_DST, EDGE_SRC, VERTEX_KEY
from grantgraph.session import cut_lineage, stored

SKETCH_BITS = 12  # 4,096 registers of one byte: an error of 1.6% on average


def neighborhood_sizes(vertices: DataFrame, edges: DataFrame, hops: int = 3, bits: int = SKETCH_BITS) -> DataFrame:
    """``label, id, hops, vertices``: distinct vertices at most 1, 2, ... ``hops`` hops away, itself included.

    Direction, edge labels and repeats don't matter; edges with an end that is no vertex are left
    out. Every vertex has a sketch of the vertices that it has reached. Each hop merges the sketches
    of its neighbours into it, so a vertex sends a few kilobytes along each link instead of
    all that it reaches. Sketches for a hub are merged before the shuffle.
    """
    keys = vertices.select(F.struct(*VERTEX_KEY).alias("v")).distinct()
    ends = edges.select(F.struct(*[F.col(c).alias(k) for c, k in zip(EDGE_SRC, VERTEX_KEY)]).alias("v"),
                        F.struct(*[F.col(c).alias(k) for c, k in zip(EDGE_DST, VERTEX_KEY)]).alias("u"))
    links = ends.where("v <> u").unionByName(ends.select(F.col("u").alias("v"), F.col("v").alias("u")).where("v <> u")).distinct()
    links = links.join(keys, "v", "left_semi").join(keys.withColumnRenamed("v", "u"), "u", "left_semi")
    links = cut_lineage(links)
    near = links.unionByName(keys.select("v", F.col("v").alias("u")))
    reached = near.groupBy("v").agg(F.hll_sketch_agg(F.xxhash64("u"), bits).alias("seen"), F.count(F.lit(1)).alias("n"))
    reached = stored(reached)
    sizes = reached.select("v", F.lit(1).alias("hops"), F.col("n").alias("vertices"))
    for hop in range(2, hops + 1):
        passed = links.join(reached.select(F.col("v").alias("u"), "seen"), "u").select("v", "seen", F.lit(0).cast("long").alias("n"))
        merged = passed.unionByName(reached).groupBy("v").agg(F.hll_union_agg("seen").alias("seen"), F.max("n").alias("n"))
        # An estimate may fall by rounding where nothing new was reached.
        merged = merged.select("v", "seen", F.greatest("n", F.hll_sketch_estimate("seen")).alias("n"))
        reached = stored(merged if hop < hops else merged.drop("seen"))  # nobody needs the last sketches
        sizes = sizes.unionByName(reached.select("v", F.lit(hop).alias("hops"), F.col("n").alias("vertices")))
    return sizes.select("v.*", "hops", "vertices")
