"""Router snapshots: the last known state of each router's neighbours and interfaces, period by period.

The state of an entity (a neighbour, or one counter of an interface) is its last update by
``(ts_ns, seq, position)``. A delete removes the entities whose last update stands at or under
its path. A period shows the state at its end, carried forward from earlier ones.

Updates are first reduced to one change per entity and period. Periods are then put together in
spans of event time: each span of each router gets the state it starts with, so a busy router is
worked on in as many tasks as it has spans, never in one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions import paths as P
from fleetlens.functions import time as T
from fleetlens.operators.updates import ORDER, computed_once, deleted_path, session_state
from fleetlens.session import materialize

ENTITY = ["target", "kind", "key", "field"]
NEIGHBOR, COUNTER, DELETE, OTHER = "neighbor", "counter", "delete", "other"
VALUES = ["alive", "state", "count"]
CHANGE_COLUMNS = [*ENTITY, "period", *VALUES, "path", *ORDER]
_SNAPSHOTS = pa.schema([
    ("router", pa.string()), ("period", pa.int64()),
    ("interfaces", pa.list_(pa.struct([("name", pa.string()), ("in_packets", pa.int64()), ("out_packets", pa.int64())]))),
    ("bgp_neighbors", pa.list_(pa.struct([("neighbor_ip", pa.string()), ("state", pa.string())])))])
SNAPSHOT_SCHEMA = ("router string, period bigint, interfaces array<struct<name:string,in_packets:bigint,out_packets:bigint>>, "
                   "bgp_neighbors array<struct<neighbor_ip:string,state:string>>")


def entity_events(log: DataFrame, every_ns: int) -> DataFrame:
    """The update log as entity updates and deletes; of all other updates one per router and period is kept.

    ``log`` has the parsed ``elem``. Works on a stream too.
    """
    read = log.select("*", computed_once(
        P.last_key(F.col("elem"), "neighbor", "neighbor-address").alias("_neighbor"), P.last_key(F.col("elem"), "interface", "name").alias("_interface"),
        F.try_element_at(F.col("elem"), F.lit(-1))["name"].alias("_leaf"), session_state().alias("_state")))
    neighbor, interface, leaf, state = (F.col(c) for c in ("_neighbor", "_interface", "_leaf", "_state"))
    is_update = F.col("op") == "update"
    is_state = is_update & (neighbor != "unknown") & state.isNotNull()
    is_counter = is_update & leaf.isin("in-octets", "out-octets") & (interface != "unknown")
    kind = F.when(~is_update, DELETE).when(is_state, NEIGHBOR).when(is_counter, COUNTER).otherwise(OTHER)
    return read.select(
        "target", kind.alias("kind"), F.when(is_state, neighbor).when(is_counter, interface).alias("key"),
        F.when(is_state, "state").when(is_counter, leaf).alias("field"),
        T.floor_div(F.col("ts_ns"), every_ns).alias("period"), F.lit(True).alias("alive"),
        F.when(is_state, state).alias("state"), F.when(is_counter, J.truncated_long(F.col("value"))).alias("count"),
        deleted_path().alias("path"), *ORDER)


def entity_changes(events: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """The last state of each entity in every period in which it changed; ``alive`` is false where a delete removed it.

    ``start`` holds changes from before ``events`` on which they build.
    """
    updates = events.where(F.col("kind").isin(NEIGHBOR, COUNTER)).select(*CHANGE_COLUMNS)
    if start is not None:
        updates = updates.unionByName(start.select(*CHANGE_COLUMNS))
    covering = updates.select(*ENTITY, "path").distinct() \
        .select(*ENTITY, "path", F.explode(P.ancestor_paths(P.parse_path(F.col("path")))).alias("_deleted"))
    deletes = events.where(F.col("kind") == DELETE).select("target", F.col("path").alias("_deleted"), "period", *ORDER)
    removed = covering.join(deletes, ["target", "_deleted"]).select(
        *ENTITY, "period", F.lit(False).alias("alive"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("bigint").alias("count"), "path", *ORDER)
    so_far = Window.partitionBy(*ENTITY).orderBy(*ORDER)
    last_path = F.last(F.when(F.col("alive"), F.col("path")), ignorenulls=True).over(so_far)
    effective = updates.unionByName(removed).withColumn("_last", last_path).where(F.col("alive") | (F.col("path") == F.col("_last")))
    rest = [*VALUES, "path", *ORDER]
    return effective.groupBy(*ENTITY, "period").agg(F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("_s")) \
        .select(*ENTITY, "period", *[F.col(f"_s.{c}").alias(c) for c in rest])


def _last_per_span(changes: DataFrame, span: Column) -> DataFrame:
    return changes.groupBy(*ENTITY, span.alias("span")).agg(F.max_by(F.struct(*VALUES), F.col("period")).alias("_s")) \
        .select(*ENTITY, "span", "_s.*")


def _carried(changes: DataFrame, marks: DataFrame, periods: int) -> DataFrame:
    """What each entity brings into the spans after the one in which it changed, up to its next change."""
    span = T.floor_div(F.col("period"), periods)
    last = marks.groupBy("target").agg(F.max(span).alias("_last"))
    following = F.lead("span").over(Window.partitionBy(*ENTITY).orderBy("span"))
    ends = _last_per_span(changes, span).withColumn("_next", following).join(last, "target") \
        .withColumn("_until", F.coalesce("_next", "_last")).where(F.col("alive") & (F.col("_until") > F.col("span")))
    return ends.withColumn("span", F.explode(F.sequence(F.col("span") + 1, F.col("_until")))) \
        .select(*ENTITY, (F.col("span") * periods - 1).alias("period"), *VALUES, "span")


def _held(periods: np.ndarray, keys: np.ndarray, rows: np.ndarray, key: np.ndarray, period: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each period and entity the row that holds its state at the end of the period, and whether there is one.

    ``rows`` are the entities' rows by period, so that a change replaces what was carried into the first period.
    """
    rows = rows[period[rows] <= periods[-1]]
    row = np.full((len(periods), len(keys)), -1)
    row[np.searchsorted(periods, period[rows]), np.searchsorted(keys, key[rows])] = rows
    since = np.maximum.accumulate(np.where(row >= 0, np.arange(len(periods))[:, None], 0), axis=0)
    row = np.take_along_axis(row, since, axis=0)
    return row, (row >= 0) & alive[row]


def _lists(present: np.ndarray, columns: dict[str, pa.Array]) -> pa.ListArray:
    """One list of structs per row of ``present``, whose true cells are the items."""
    offsets = np.concatenate([[0], np.cumsum(present.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _span_snapshots(group: tuple, rows: pa.Table) -> pa.Table:
    """All snapshots of one router in one span."""
    rows = rows.sort_by("period").combine_chunks()
    kind, field, key = (rows[c].to_numpy(zero_copy_only=False) for c in ("kind", "field", "key"))
    period, alive = rows["period"].to_numpy(), rows["alive"].to_numpy(zero_copy_only=False).astype(bool)
    count, state = rows["count"].fill_null(0).to_numpy(), rows["state"].combine_chunks()
    periods = np.unique(period[kind == OTHER])
    if not len(periods):
        return _SNAPSHOTS.empty_table()
    neighbors, interfaces = (np.unique(key[kind == k].astype(object)) for k in (NEIGHBOR, COUNTER))
    row, up = _held(periods, neighbors, np.flatnonzero(kind == NEIGHBOR), key, period, alive)
    bgp_neighbors = _lists(up, {"neighbor_ip": pa.array(neighbors, pa.string()).take(pa.array(np.nonzero(up)[1])), "state": state.take(pa.array(row[up], pa.int64()))})
    sides = [_held(periods, interfaces, np.flatnonzero(field == leaf), key, period, alive) for leaf in ("in-octets", "out-octets")]
    present = sides[0][1] | sides[1][1]
    packets = [pa.array(np.where(known, count[row], 0)[present], pa.int64()) for row, known in sides]
    names = pa.array(interfaces, pa.string()).take(pa.array(np.nonzero(present)[1]))
    return pa.table([pa.array([group[0].as_py()] * len(periods), pa.string()), pa.array(periods),
                     _lists(present, {"name": names, "in_packets": packets[0], "out_packets": packets[1]}), bgp_neighbors], schema=_SNAPSHOTS)


def fold_snapshots(changes: DataFrame, marks: DataFrame, periods: int = 2880) -> DataFrame:
    """One snapshot for each ``(target, period)`` in ``marks``, from ``entity_changes``.

    ``periods`` is the length of a span. A task holds one router's entities over one span.
    """
    span = T.floor_div(F.col("period"), periods)
    marked = marks.select("target", F.lit(OTHER).alias("kind"), F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("field"),
                          "period", F.lit(True).alias("alive"), F.lit(None).cast("string").alias("state"), F.lit(None).cast("bigint").alias("count")).distinct()
    rows = changes.select(*marked.columns).unionByName(marked).withColumn("span", span).unionByName(_carried(changes, marks, periods))
    return rows.groupBy("target", "span").applyInArrow(_span_snapshots, SNAPSHOT_SCHEMA)


def with_time(snapshots: DataFrame, every_ns: int) -> DataFrame:
    ts = F.timestamp_micros(F.col("period") * F.lit(every_ns // 1000))
    return snapshots.select("router", ts.alias("ts"), "interfaces", "bgp_neighbors", *[c for c in snapshots.columns if c == "closed"])


def assemble_snapshots(log: DataFrame, every_ns: int = 5_000_000_000) -> DataFrame:
    """Router snapshots per epoch-aligned period in which the router sent something."""
    events = materialize(entity_events(log, every_ns))
    return with_time(fold_snapshots(materialize(entity_changes(events)), events.select("target", "period")), every_ns)
