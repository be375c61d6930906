"""Property graph as a pair of DataFrames.

``vertices``: ``label, id`` then property columns; ``(label, id)`` is the key.
``edges``: ``src_label, src_id, dst_label, dst_id, label, edge_id`` then property columns;
``edge_id`` is a 1-based ordinal among the edges of one ``(src, dst, label)``.

Properties are ordinary typed columns and NULL means "absent". Every operator takes a
table of keys, pairs or changes and answers for all of them in one job, so there is no
per-vertex call and nothing is collected to the driver.
"""

from grantgraph.operators.graph.model import (
    EDGE_KEY,
    EDGE_SRC,
    EDGE_DST,
    VERTEX_KEY,
    Graph,
)

__all__ = ["EDGE_DST", "EDGE_KEY", "EDGE_SRC", "VERTEX_KEY", "Graph"]
