"""Applying change logs in event-time order.

Changes apply one at a time in order of ``changed_at``, then ``change_id``:

- add inserts an absent key with the row's values (an add of a present key is ignored);
- update overwrites properties with its non-NULL values on a present key;
- delete removes the key (and, for vertices, its edges);
- drop sets the properties named in ``props`` to NULL on a present key.

Whether a vertex exists after an event is told by its last add or delete up to then, and each
property has the value that was set last. So the states of all vertices at all times come from
window functions, and the final tables and the history are both read off them.

Edges are folded per vertex pair, because an added edge's id depends on deletes before
it. Only pairs that have changes are folded: their stored edges and changes are hashed
by pair, sorted, and walked pair by pair inside ``mapInArrow`` (one Python call per
Arrow batch, not per pair), which keeps whole numbers and times exact; all other
edges pass through an anti-join untouched.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from grantgraph.operators.graph.edits import delete_vertices
from grantgraph.operators.graph.load import drop_dangling
from grantgraph.operators.graph.model import EDGE_KEY, EDGE_PAIR, VERTEX_KEY, check_new_columns
from grantgraph.session import cut_lineage

ACTIONS = ("add", "update", "delete", "drop")
BEFORE_LOG = -(2**40)  # the "hour" of stored vertices, before that of any change


def _hours(changed_at: F.Column, kind) -> F.Column:
    """Whole hours up to a time, which rise with it in every time zone."""
    if isinstance(kind, TimestampType):
        return F.floor(F.unix_seconds(changed_at) / 3600)
    return F.datediff(changed_at, F.lit("1970-01-01")).cast("long") * 24 + F.hour(changed_at)


def _micros(changed_at: F.Column, kind) -> F.Column:
    """Microseconds up to a time, as it is stored: without a zone, the session's zone doesn't matter."""
    if isinstance(kind, TimestampType):
        return F.unix_micros(changed_at)
    minutes = _hours(changed_at, kind) * 60 + F.minute(changed_at)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), changed_at) * 1_000_000).cast("long")


def _with_nearest(events: DataFrame, columns: list[str], prefix: str, later: bool = False) -> DataFrame:
    """Add, for each column, its last non-NULL value in an earlier event of the same vertex
    (``later``: its first one in a later event).

    Each hour of a vertex is searched on its own. What it passes on to other hours is one row,
    so a vertex with very many changes is spread over as many tasks as it has busy hours.
    """
    pick, direction = (F.min_by, F.desc) if later else (F.max_by, F.asc)
    one_hour = [*VERTEX_KEY, "hour"]
    hours = events.groupBy(*one_hour).agg(*[pick(c, F.when(F.col(c).isNotNull(), F.col("ord"))).alias(c) for c in columns])
    other_hours = Window.partitionBy(*VERTEX_KEY).orderBy(direction("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*one_hour, *[F.last(c, ignorenulls=True).over(other_hours).alias("_" + c) for c in columns])
    same_hour = Window.partitionBy(*one_hour).orderBy(direction("ord")).rowsBetween(Window.unboundedPreceding, -1)
    nearest = [
        F.coalesce(F.last(c, ignorenulls=True).over(same_hour), F.col("_" + c)).alias(prefix + c) for c in columns
    ]
    return events.join(hours, one_hour).select(*events.columns, *nearest)


def _before_log(changes: DataFrame) -> F.Column:
    """The ``ord`` of stored rows: a struct of NULLs, which comes before all others."""
    return F.struct(*[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in ("changed_at", "change_id")]).alias("ord")


def vertex_states(vertices: DataFrame, changes: DataFrame) -> DataFrame:
    """The state of each changed vertex after each of its events.

    Returns ``label, id, hour, ord, state``: ``ord`` is (changed_at, change_id), and ``state`` holds
    ``present`` and the properties, which are NULL while the vertex is absent. The first event
    of a stored vertex is its stored row, with an ``ord`` of NULLs.
    """
    props = [c for c in vertices.columns if c not in VERTEX_KEY]
    log = changes.where(F.col("label").isNotNull() & F.col("id").isNotNull() & F.col("action").isin(*ACTIONS))
    given = [
        (F.col(p) if p in log.columns else F.lit(None)).cast(vertices.schema[p].dataType).alias(p) for p in props
    ]
    named = F.col("props") if "props" in log.columns else F.lit(None).cast("array<string>")
    hour = F.coalesce(_hours(F.col("changed_at"), log.schema["changed_at"].dataType), F.lit(BEFORE_LOG))
    log = log.select(
        *VERTEX_KEY, "action", hour.alias("hour"), F.struct("changed_at", "change_id").alias("ord"),
        named.alias("props"), *given,
    )
    stored = vertices.join(log.select(*VERTEX_KEY).distinct(), list(VERTEX_KEY), "left_semi").select(
        *VERTEX_KEY, F.lit("add").alias("action"), F.lit(BEFORE_LOG).alias("hour"),
        _before_log(changes),
        F.lit(None).cast("array<string>").alias("props"), *props,
    )
    events = stored.unionByName(log)

    exists = F.when(F.col("action") == "add", True).when(F.col("action") == "delete", False)
    events = _with_nearest(events.withColumn("exists", exists), ["exists"], "was_")
    existed = F.coalesce("was_exists", F.lit(False))
    begins = (F.col("action") == "add") & ~existed
    setters = {
        # a struct tells "set to NULL" from "not set"
        "set_" + p: F.when(begins | ((F.col("action") == "update") & F.col(p).isNotNull()), F.struct(F.col(p).alias("v")))
        .when((F.col("action") == "drop") & F.array_contains("props", p), F.struct(F.lit(None).cast(vertices.schema[p].dataType).alias("v")))
        for p in props
    }
    present = F.coalesce("exists", existed)
    events = events.select(*VERTEX_KEY, "hour", "ord", present.alias("present"), *[c.alias(n) for n, c in setters.items()])
    if props:
        events = _with_nearest(events, list(setters), "old_")
    values = [F.when(F.col("present"), F.coalesce("set_" + p, "old_set_" + p)["v"]).alias(p) for p in props]
    return events.select(*VERTEX_KEY, "hour", "ord", F.struct("present", *values).alias("state"))


def final_vertex_states(vertices: DataFrame, changes: DataFrame) -> DataFrame:
    """``label, id, present`` and the properties of each changed vertex after the whole log."""
    last = vertex_states(vertices, changes).groupBy(*VERTEX_KEY).agg(F.max_by("state", "ord").alias("state"))
    return last.select(*VERTEX_KEY, "state.*")


def apply_vertex_changes(
    vertices: DataFrame, edges: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The final vertex and edge tables after a vertex change log.

    Edges of a stored vertex that some delete removed are gone for good, even if the
    vertex is added again later: edges only ever reference stored vertices here.
    """
    final = cut_lineage(final_vertex_states(vertices, changes))  # read twice
    untouched = vertices.join(final, list(VERTEX_KEY), "left_anti")
    deletes = changes.where(F.col("action") == "delete")
    return untouched.unionByName(final.where("present").drop("present")), delete_vertices(vertices, edges, deletes)[1]


def vertex_history(vertices: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every vertex: the vertex columns, ``valid_from`` and ``valid_to``.

    A version is a longest span of time in which the vertex exists with the same properties.
    ``valid_from`` is NULL if the span began before the log, ``valid_to`` (exclusive) if it
    still lasts. Of several changes at one time only their joint result counts.
    """
    check_new_columns(vertices, ["valid_from", "valid_to"])
    props = [c for c in vertices.columns if c not in VERTEX_KEY]
    states = vertex_states(vertices, changes).withColumn("at", F.col("ord.changed_at"))
    # "ord" now only needs the time, as each time keeps one state
    states = states.groupBy(*VERTEX_KEY, "hour", "at").agg(F.max_by("state", "ord").alias("state"))
    states = _with_nearest(states.withColumn("ord", F.struct("at")), ["state"], "old_")
    starts = cut_lineage(states.where(~F.col("state").eqNullSafe(F.col("old_state"))).drop("old_state"))
    versions = _with_nearest(starts, ["at"], "next_", later=True).where("state.present").select(
        *VERTEX_KEY, F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to"),
        *[F.col("state")[p].alias(p) for p in props],
    )
    never = F.lit(None).cast(changes.schema["changed_at"].dataType)
    unchanged = vertices.join(starts.select(*VERTEX_KEY), list(VERTEX_KEY), "left_anti")
    unchanged = unchanged.withColumns({"valid_from": never, "valid_to": never})
    return unchanged.select(*versions.columns).unionByName(versions)


def states_as_of(vertices: DataFrame, changes: DataFrame, moments: DataFrame) -> DataFrame:
    """The state of vertices at given moments: ``moments`` (``label, id, at`` and other columns) with ``state``.

    ``state`` holds ``present`` and the properties after all vertex changes up to and including ``at``;
    it is NULL for a vertex that never existed till then. The moments of a vertex are placed among
    its changes and take the last state before them, searched hour by hour, so neither
    a busy vertex nor one that is asked for very often ends up in one task.
    """
    check_new_columns(moments, ["state", "hour", "ord", "rest"])
    rest = [c for c in moments.columns if c not in VERTEX_KEY]
    kind = changes.schema["changed_at"].dataType
    asked = moments.select(
        *VERTEX_KEY, _hours(F.col("at"), moments.schema["at"].dataType).alias("hour"),
        F.struct(F.col("at").cast(kind).alias("changed_at"), F.lit(2**63 - 1).alias("change_id")).alias("ord"), F.struct(*rest).alias("rest"),
    )
    known = vertex_states(vertices, changes)
    props = [F.col(c) for c in vertices.columns if c not in VERTEX_KEY]
    unchanged = vertices.join(changes.select(*VERTEX_KEY).distinct(), list(VERTEX_KEY), "left_anti").select(
        *VERTEX_KEY, F.lit(BEFORE_LOG).alias("hour"), _before_log(changes),
        F.struct(F.lit(True).alias("present"), *props).alias("state"),
    )
    events = known.unionByName(unchanged).join(asked.select(*VERTEX_KEY).distinct(), list(VERTEX_KEY), "left_semi")
    events = events.unionByName(asked, allowMissingColumns=True)
    found = _with_nearest(events, ["state"], "old_").where("rest is not null")
    nameless = moments.where("label is null or id is null").select(*moments.columns, F.lit(None).cast(known.schema["state"].dataType).alias("state"))
    return found.select(*VERTEX_KEY, "rest.*", F.col("old_state").alias("state")).select(*nameless.columns).unionByName(nameless)


def _fold_pair(props: list[str]):
    """The per-pair fold: stored edges of one vertex pair, then its changes in order."""

    def fold(records: list[dict]) -> list[dict]:
        live = [
            {"label": r["label"], "edge_id": r["edge_id"], **{p: r[p] for p in props}}
            for r in records if r["_kind"] == "edge"
        ]
        changes = sorted((r for r in records if r["_kind"] == "change"), key=lambda r: (r["_at"], r["_cid"]))
        for c in changes:
            label, eid, action = c["label"], c["edge_id"], c["action"]
            if action == "add":
                if label is None or not c["_ends_ok"]:
                    continue
                top = max((e["edge_id"] for e in live if e["label"] == label), default=0)
                live.append({"label": label, "edge_id": top + 1, **{p: c[p] for p in props}})
                continue
            picked = [
                e for e in live
                if (label is None or e["label"] == label) and (eid is None or e["edge_id"] == eid)
            ]
            if action == "delete":
                gone = {id(e) for e in picked}
                live = [e for e in live if id(e) not in gone]
            elif action == "update":
                for e in picked:
                    for p in props:
                        if c[p] is not None:
                            e[p] = c[p]
            elif action == "drop":
                named = set(c["props"]) if c["props"] is not None else set()
                for e in picked:
                    for p in props:
                        if p in named:
                            e[p] = None
        first = records[0]
        pair = {c: first[c] for c in EDGE_PAIR}
        return [{**pair, **e} for e in live]

    return fold


def _fold_sorted_partitions(fold, schema: pa.Schema):
    """Run ``fold`` over each vertex pair of partitions sorted by pair; a pair may span
    Arrow batches, so the last, possibly incomplete pair of a batch waits for the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[dict] = []

        def emit(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in batches:
            records = pending + batch.to_pylist()
            pending = []
            if not records:
                continue
            last = tuple(records[-1][c] for c in EDGE_PAIR)
            done: list[dict] = []
            group: list[dict] = []
            current = None
            for r in records:
                key = tuple(r[c] for c in EDGE_PAIR)
                if key == last:
                    pending.append(r)
                    continue
                if key != current and group:
                    done.extend(fold(group))
                    group = []
                current = key
                group.append(r)
            if group:
                done.extend(fold(group))
            if done:
                yield emit(done)
        if pending:
            yield emit(fold(pending))

    return run


def apply_edge_changes(vertices: DataFrame, edges: DataFrame, changes: DataFrame) -> DataFrame:
    """The final edge table after an edge change log (see the module notes)."""
    props = [c for c in edges.columns if c not in EDGE_KEY]
    ch = changes.where(
        F.col("src_label").isNotNull() & F.col("src_id").isNotNull()
        & F.col("dst_label").isNotNull() & F.col("dst_id").isNotNull()
        & F.col("action").isin(*ACTIONS)
    )
    ends_ok = drop_dangling(ch.select("change_id", *EDGE_PAIR), vertices, "drop").select(
        "change_id", F.lit(True).alias("_ends_ok")
    )
    ch = ch.join(ends_ok, ["change_id"], "left")

    def typed(p: str):
        return edges.schema[p].dataType

    change_rows = ch.select(
        F.lit("change").alias("_kind"), *EDGE_PAIR, "label",
        F.col("edge_id").cast("bigint").alias("edge_id"),
        *[(F.col(p) if p in ch.columns else F.lit(None)).cast(typed(p)).alias(p) for p in props],
        "action", _micros(F.col("changed_at"), changes.schema["changed_at"].dataType).alias("_at"), F.col("change_id").alias("_cid"),
        F.col("props").alias("props"),
        F.coalesce(F.col("_ends_ok"), F.lit(False)).alias("_ends_ok"),
    )
    pairs = change_rows.select(*EDGE_PAIR).distinct()
    touched = edges.join(pairs, list(EDGE_PAIR), "left_semi")
    untouched = edges.join(pairs, list(EDGE_PAIR), "left_anti")
    edge_rows = touched.select(
        F.lit("edge").alias("_kind"), *EDGE_PAIR, "label", "edge_id", *props,
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("bigint").alias("_at"),
        F.lit(None).cast("bigint").alias("_cid"), F.lit(None).cast("array<string>").alias("props"),
        F.lit(None).cast("boolean").alias("_ends_ok"),
    )
    both = edge_rows.unionByName(change_rows.select(*edge_rows.columns))
    out_schema = StructType(
        [StructField(c, StringType()) for c in ("src_label", "src_id", "dst_label", "dst_id", "label")]
        + [StructField("edge_id", LongType())]
        + [StructField(p, edges.schema[p].dataType) for p in props]
    )
    ordered = both.repartition(*EDGE_PAIR).sortWithinPartitions(*EDGE_PAIR)
    folded = ordered.mapInArrow(_fold_sorted_partitions(_fold_pair(props), to_arrow_schema(out_schema)), out_schema)
    return untouched.unionByName(folded)
