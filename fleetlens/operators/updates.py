"""The update log: one row per path/value change, and the views built on it.

Notifications are flattened with higher-order functions (no Python per row). Views
that need per-leaf order partition by ``(target, path)``, a fine-grained key, so a
router that sends a large share of the updates is still spread over many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions import paths as P
from fleetlens.functions import time as T
from fleetlens.functions import typed_values as V
from fleetlens.functions.ordering import keyed_position
from fleetlens.operators.slices import running_sums

LOG_COLUMNS = ["msg_id", "position", "target", "seq", "ts_ns", "ts", "op", "origin", "path",
               "value_type", "value"]
VIEW_COLUMNS = ["msg_id", "position", "target", "ts_ns", "op", "path", "value"]
ORDER = ["ts_ns", "seq", "position"]


def _entries() -> Column:
    updates = F.coalesce(F.col("update"), F.array().cast("array<struct<path:string,val:string>>"))
    deletes = F.coalesce(F.col("delete"), F.array().cast("array<string>"))
    n_up = F.size(updates)
    ups = F.transform(updates, lambda u, i: F.struct(
        i.alias("position"), F.lit("update").alias("op"), u["path"].alias("path"), u["val"].alias("val")))
    dels = F.transform(deletes, lambda d, i: F.struct(
        (i + n_up).alias("position"), F.lit("delete").alias("op"), d.alias("path"),
        F.lit(None).cast("string").alias("val")))
    none = F.array().cast("array<struct<position:int,op:string,path:string,val:string>>")
    return F.when(F.coalesce(F.col("sync_response"), F.lit(False)), none).otherwise(F.concat(ups, dels))


def computed_once(*columns: Column) -> Column:
    """The columns as a generated row, which is computed once, however often later columns use them."""
    return F.inline(F.array(F.struct(*columns)))


def _delivered_once(notifications: DataFrame) -> DataFrame:
    """One copy of each message. Copies are brought together first, so that no task sorts a whole file split to find them."""
    return notifications.repartition("msg_id").dropDuplicates(["msg_id"])


def flatten_notifications(notifications: DataFrame, dedupe: bool = True,
                          keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Notifications to (update log with parsed ``elem``, bad values).

    Redelivered copies (same ``msg_id``) count once (``dedupe``; a stream de-duplicates
    within its watermark beforehand). Values are decoded from the one-member typed JSON
    (``{"uintVal": 12}``); members keep their sent order, leaf-lists become JSON arrays and decimals exact text. ``keep`` names extra columns
    carried through to the log (a stream's event-time column, for instance).
    """
    msgs = _delivered_once(notifications) if dedupe else notifications
    e = msgs.select("msg_id", "target", "seq", F.col("timestamp").alias("ts_ns"), "prefix", *keep,
                    F.explode(_entries()).alias("_e"))
    full = P.join_path(F.col("prefix"), F.col("_e.path"))
    # Read as a list's only item, since JSON functions ignore what follows a complete value.
    items = F.from_json(F.concat(F.lit("["), F.col("_e.val"), F.lit("]")), "array<map<string,string>>")
    typed = F.when((F.size(items) == 1) & F.regexp_like(F.col("_e.val"), F.lit(r"\}\s*\z")), items[0])
    flat = e.select(
        "msg_id", F.col("_e.position").cast("int").alias("position"), "target", "seq", "ts_ns",
        T.ns_to_ts(F.col("ts_ns")).alias("ts"), F.col("_e.op").alias("op"),
        F.col("_e.val").alias("raw_val"), *keep,
        computed_once(full.alias("path_text"), typed.alias("_m")))
    is_update = F.col("op") == "update"
    good_val = F.coalesce(F.size("_m") == 1, F.lit(False))
    bad = flat.where(is_update & ~good_val).select("msg_id", "position", F.col("raw_val").alias("val"))
    vtype = F.try_element_at(F.map_keys("_m"), F.lit(1))
    sent = F.try_element_at(F.map_values("_m"), F.lit(1))
    raw = F.when(vtype == "leaflistVal", V.leaf_list(sent)).when(vtype == "decimalVal", V.decimal_value(sent)).otherwise(sent)
    parsed = flat.where(~is_update | good_val).select("*", computed_once(
        P.parse_path(F.col("path_text")).alias("elem"), F.when(is_update, vtype).alias("value_type"), F.when(is_update, raw).alias("_raw")))
    log = parsed.select(
        "msg_id", "position", "target", "seq", "ts_ns", "ts", "op",
        P.origin(F.col("path_text")).alias("origin"),
        P.render_path(F.col("elem")).alias("path"),
        "value_type", F.when(F.col("_raw") != "", F.col("_raw")).alias("value"),
        "elem", *keep)
    return log, bad


def log_rows(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS)


def path_elements(notifications: DataFrame) -> DataFrame:
    """Every distinct full path text with its origin and keyed elements."""
    msgs = notifications.select("prefix", F.explode(_entries()).alias("_e"))
    texts = msgs.select(P.join_path(F.col("prefix"), F.col("_e.path")).alias("path_text")).distinct()
    return texts.select("path_text", P.origin(F.col("path_text")).alias("origin"),
                        P.parse_path(F.col("path_text")).alias("elem"))


def canonical_paths(elements: DataFrame) -> DataFrame:
    return elements.select("path_text", P.render_path(F.col("elem")).alias("path"),
                           P.render_names(F.col("elem")).alias("path_nokeys"))


def path_keys(log: DataFrame) -> DataFrame:
    """Neighbour address, interface name and leaf name of each update-log row."""
    return log.select("msg_id", "position", "target",
                      P.last_key(F.col("elem"), "neighbor", "neighbor-address").alias("neighbor"),
                      P.last_key(F.col("elem"), "interface", "name").alias("interface"),
                      F.try_element_at(F.col("elem"), F.lit(-1))["name"].alias("leaf"))


def _object_members(value: Column) -> Column:
    """A JSON object value as an ordered ``map<string,string>``; null for anything else."""
    return F.when(J.is_object_text(value) & J.parse_strict(value).isNotNull(),
                  F.from_json(value, "map<string,string>"))


def session_state() -> Column:
    """The upper-cased value of a ``session-state`` leaf, or of that member of a JSON object value; else null."""
    leaf = F.try_element_at(F.col("elem"), F.lit(-1))["name"]
    members = F.map_filter(_object_members(F.col("value")),
                           lambda k, v: F.regexp_like(k, F.lit(r"^([^:]+:)?session-state\z")))
    return F.upper(F.when(leaf == "session-state", F.col("value")).otherwise(F.try_element_at(F.map_values(members), F.lit(1))))


def session_state_updates(log: DataFrame) -> DataFrame:
    """Session states from ``session-state`` leaves or from a member of a JSON object value."""
    neighbor = P.last_key(F.col("elem"), "neighbor", "neighbor-address")
    state = session_state()
    rows = log.where((F.col("op") == "update") & (neighbor != "unknown")).select(
        "msg_id", "position", "target", "seq", "ts_ns", "ts", neighbor.alias("neighbor"), state.alias("state"),
        "path", "elem")
    return rows.where(F.col("state").isNotNull())


def neighbor_fields(log: DataFrame) -> DataFrame:
    """Every neighbour leaf as ``(neighbor, field, value)``; JSON objects give one row per member."""
    def is_nb(e):
        return (e["name"] == "neighbor") & F.map_contains_key(e["key"], F.lit("neighbor-address"))

    idx = F.array_position(F.transform(F.col("elem"), lambda e: is_nb(e)), True)
    last_idx = (F.size(F.col("elem")) - F.array_position(F.reverse(F.transform(F.col("elem"), is_nb)), True)
                + 1).cast("int")
    base = log.where((F.col("op") == "update") & (idx > 0)).select(
        "msg_id", "position", "target", "ts", "value",
        F.try_element_at(F.try_element_at(F.col("elem"), last_idx)["key"], F.lit("neighbor-address")).alias("neighbor"),
        F.array_join(F.transform(F.slice(F.col("elem"), last_idx + 1, F.size("elem")), lambda e: e["name"]), "/")
        .alias("_field"))
    members = _object_members(F.col("value"))
    exploded = base.where(members.isNull() | (F.size(members) > 0)).select("*", F.explode_outer(members).alias("_k", "_v"))
    member = F.regexp_replace(F.col("_k"), r"^[^:]*:", "")
    field = F.when(F.col("_k").isNull(), F.col("_field")).when(F.col("_field") == "", member) \
        .otherwise(F.concat(F.col("_field"), F.lit("/"), member))
    value = F.when(F.col("_k").isNull(), F.col("value")).otherwise(F.col("_v"))
    out = exploded.select("msg_id", "position", "target", "ts", "neighbor", field.alias("field"),
                          value.alias("value"))
    return out.where(F.col("value").isNotNull() & (F.col("value") != "") & (F.col("field") != ""))


def history_range(log: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= ts_ns < end``; bounds are epoch ns or ISO text, both required."""
    if start is None or end is None:
        raise ValueError("history_range needs both a start and an end")
    lo, hi = T.epoch_ns_literal(start), T.epoch_ns_literal(end)
    return log.where((F.col("ts_ns") >= lo) & (F.col("ts_ns") < hi)).select(*VIEW_COLUMNS)


def _request_match(elem: Column, spark_elems: list) -> Column:
    cond = F.size(elem) >= len(spark_elems)
    for i, (name, keys) in enumerate(spark_elems):
        e = F.try_element_at(elem, F.lit(i + 1))
        cond = cond & (e["name"] == name)
        for k, v in keys.items():
            cond = cond & (F.try_element_at(e["key"], F.lit(k)) == v)
    return cond


def _split_request(path: str) -> list:
    out = []
    text = path.lstrip("/")
    for el in re.findall(r"[^/\[\]]+(?:\[[^\]]*\])*", text):
        name = re.match(r"^[^\[]*", el).group(0)
        keys = {}
        for sel in re.findall(r"\[([^\]]*)\]", el):
            k, _, v = sel.partition("=")
            keys[k] = v
        out.append((name, keys))
    if out and ":" in out[0][0]:
        out[0] = (out[0][0].split(":", 1)[1], out[0][1])
    return out


def matched_requests(elem: Column, requests: dict[str, list]) -> Column:
    """The names of the requests under which a path falls; each request is its elements ``(name, keys)``.

    The requests form a tree, so what several of them share is tested once per path. A name or key
    value ``*`` fits any, as does an element without keys.
    """
    none = F.array().cast("array<string>")

    def below(left: list[tuple[str, list]], depth: int) -> Column:
        found = F.array(*[F.lit(name) for name, elements in left if len(elements) == depth]).cast("array<string>")
        steps: dict[str, list] = {}
        for name, elements in left:
            if len(elements) > depth:
                steps.setdefault(repr((elements[depth][0], sorted(elements[depth][1].items()))), []).append((name, elements))
        here = F.try_element_at(elem, F.lit(depth + 1))
        for group in steps.values():
            step, keys = group[0][1][depth]
            fits = here.isNotNull() if step == "*" else here["name"] == step
            for key, value in keys.items():
                own = F.try_element_at(here["key"], F.lit(key))
                fits = fits & (own.isNotNull() if value == "*" else own == value)
            found = F.concat(found, F.when(fits, below(group, depth + 1)).otherwise(none))
        return found

    return below(list(requests.items()), 0)


def answer_get(state: DataFrame, prefix: str | None, paths: list[str], datatype: str = "all", targets: list[str] | None = None) -> DataFrame:
    """Answer a get request from leaf values as ``state_as_of`` gives them: one row per requested path and leaf under it.

    Paths are taken below ``prefix``; order of keys, a leading '/' and an origin do not matter.
    ``log_path`` is the leaf's path in the collector's style.
    """
    start = _split_request(prefix or "")
    found = state.where(F.col("target").isin(*targets)) if targets else state
    found = found.withColumn("elem", P.parse_path(F.col("path")))
    if datatype in ("state", "config"):
        found = found.where(F.exists("elem", lambda e: e["name"] == datatype))
    matched = matched_requests(F.col("elem"), {path: start + _split_request(path) for path in paths})
    return found.select(F.explode(matched).alias("request"), "target", "path", P.render_log_path(F.col("elem")).alias("log_path"), "value")


def select_paths(log: DataFrame, paths: list[str], datatype: str = "all",
                 targets: list[str] | None = None) -> DataFrame:
    """Rows under any requested subtree; a requested element without keys matches every item.

    ``datatype`` 'state' or 'config' keeps rows with an element of that name.
    """
    elem = F.col("elem")
    cond = F.lit(False)
    for p in paths:
        cond = cond | _request_match(elem, _split_request(p))
    if datatype in ("state", "config"):
        cond = cond & F.exists(elem, lambda e: e["name"] == datatype)
    if targets:
        cond = cond & F.col("target").isin(*targets)
    return log.where(cond).select(*VIEW_COLUMNS)


def deleted_path() -> Column:
    """The path that a delete names, as ``ancestor_paths`` writes it: the root is an empty text."""
    return F.coalesce("path", F.lit(""))


def _ordinal() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def state_as_of(log: DataFrame, at=None) -> DataFrame:
    """Leaf values at one instant (inclusive): the last update of each leaf, unless a later
    delete names the leaf or one of its ancestors by whole elements.

    Deletes are matched by an equi-join on each leaf's exploded ancestor paths, never by
    prefix comparison of every pair.
    """
    if at is None:
        limit = log.select(F.max("ts_ns")).scalar()
    else:
        limit = F.lit(T.epoch_ns_literal(at))
    upto = log.where(F.col("ts_ns") <= limit).withColumn("_ord", _ordinal())
    latest = upto.where(F.col("op") == "update").groupBy("target", "path").agg(
        F.max_by(F.struct("value_type", "value", "ts_ns", "elem", "_ord"), F.col("_ord")).alias("_l"))
    latest = latest.select("target", "path", "_l.*")
    deletes = upto.where(F.col("op") == "delete").groupBy("target", deleted_path().alias("_dpath")) \
        .agg(F.max("_ord").alias("_dord"))
    anc = latest.select("target", "path", "_ord", F.explode(P.ancestor_paths(F.col("elem"))).alias("_dpath"))
    killed = anc.join(deletes, ["target", "_dpath"]).where(F.col("_dord") > F.col("_ord")) \
        .select("target", "path").distinct()
    return latest.join(killed, ["target", "path"], "left_anti") \
        .select("target", "path", "value_type", "value", "ts_ns")


def changes_only(log: DataFrame, heartbeat_ns: int | None = None, updates_only: bool = False) -> DataFrame:
    """On-change view: updates that change a leaf's value, plus deletes and heartbeats."""
    w = Window.partitionBy("target", "path").orderBy(*ORDER)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_up = F.col("op") == "update"
    prev_up = F.last(F.when(is_up, F.struct(F.col("value").alias("v"), F.col("ts_ns").alias("t"))),
                     ignorenulls=True).over(before)
    df = log.withColumn("_prev_op", F.lag("op").over(w)).withColumn("_prev", prev_up)
    first = F.col("_prev").isNull()
    changed = ~F.col("value").eqNullSafe(F.col("_prev.v"))
    keep = ~is_up | first | (F.col("_prev_op") == "delete") | changed
    if heartbeat_ns:
        keep = keep | (T.floor_div(F.col("ts_ns"), heartbeat_ns) != T.floor_div(F.col("_prev.t"), heartbeat_ns))
    if updates_only:
        keep = keep & ~(is_up & first)
    return df.where(keep).select(*VIEW_COLUMNS)


def sample_updates(log: DataFrame, interval_ns: int, start, end, suppress_redundant: bool = False) -> DataFrame:
    """Sampled view: each leaf's latest value at every tick in ``[start, end]`` (epoch-aligned).

    Entries are first reduced to one state per leaf and tick; the state then carries
    forward to the ticks before the leaf's next change. Deletes of the leaf or an
    ancestor become tombstones through an equi-join on exploded ancestor paths.
    """
    k_lo = -(-T.epoch_ns_literal(start) // interval_ns)
    k_hi = T.epoch_ns_literal(end) // interval_ns
    ups = log.where(F.col("op") == "update").select("target", "path", *ORDER, "value", F.lit(True).alias("_alive"))
    leaves = ups.select("target", "path").distinct()
    dels = log.where(F.col("op") == "delete").select("target", deleted_path().alias("_dpath"), *ORDER)
    anc = leaves.select("target", "path", F.explode(P.leading_paths(F.col("path"))).alias("_dpath"))
    tombs = anc.join(dels, ["target", "_dpath"]).select(
        "target", "path", *ORDER, F.lit(None).cast("string").alias("value"), F.lit(False).alias("_alive"))
    events = ups.unionByName(tombs)
    tick = T.ceil_div(F.col("ts_ns"), interval_ns)
    per_tick = events.groupBy("target", "path", tick.alias("_k")).agg(
        F.max_by(F.struct("_alive", "value"), F.struct(*[F.col(c) for c in ORDER])).alias("_s"),
        F.max(F.col("_alive").cast("int")).alias("_any_up"))
    w = Window.partitionBy("target", "path").orderBy("_k")
    first_up = F.min(F.when(F.col("_any_up") == 1, F.col("_k"))).over(Window.partitionBy("target", "path"))
    spans = per_tick.withColumn("_next", F.lead("_k").over(w)).withColumn("_first", first_up) \
        .where(F.col("_s._alive") & (F.col("_k") >= F.col("_first")))
    lo = F.greatest(F.col("_k"), F.lit(k_lo))
    hi = F.least(F.coalesce(F.col("_next") - 1, F.lit(k_hi)), F.lit(k_hi))
    spans = spans.where(lo <= hi).select("target", "path", F.col("_s.value").alias("value"),
                                         lo.alias("_lo"), hi.alias("_hi"), "_k")
    if suppress_redundant:
        w2 = Window.partitionBy("target", "path").orderBy("_k")
        spans = spans.withColumn("_pv", F.lag(F.struct("value")).over(w2)) \
            .where(F.col("_pv").isNull() | ~F.col("value").eqNullSafe(F.col("_pv.value"))) \
            .withColumn("_hi", F.col("_lo"))
    ticks = spans.select("target", "path", "value", F.explode(F.sequence("_lo", "_hi")).alias("_t"))
    return ticks.select(F.timestamp_seconds(F.col("_t") * F.lit(interval_ns // 1_000_000_000)).alias("tick"),
                        "target", "path", "value")


def coalesce_until_sync(notifications: DataFrame, mode: str = "stream") -> DataFrame:
    """Merge messages up to a sync marker into one batch.

    ``stream``: messages before a target's first marker form batch 0 (last timestamp,
    concatenated lists in ``seq`` order); each later message is its own batch.
    ``poll``: batching restarts at every marker. ``once``: every message is a batch.
    The first marker of each target comes from an aggregate, and later messages are
    numbered with a range-partitioned position, so a busy target is never sorted in a
    single task; only batch 0 (the initial dump) is gathered into one row.
    """
    is_marker = F.coalesce(F.col("sync_response"), F.lit(False))
    msgs = _delivered_once(notifications).select(
        "target", "seq", "timestamp", is_marker.alias("_marker"),
        F.coalesce("update", F.array().cast("array<struct<path:string,val:string>>")).alias("update"),
        F.coalesce("delete", F.array().cast("array<string>")).alias("delete"))
    plain = msgs.where(~F.col("_marker"))
    if mode == "once":
        return keyed_position(plain, ["target"], [F.col("seq")], "batch") \
            .select("target", (F.col("batch") - 1).cast("bigint").alias("batch"), "timestamp", "update", "delete")
    if mode == "poll":
        numbered = running_sums(msgs.withColumn("_m", F.col("_marker").cast("int")), ["target"], ["seq", "_marker"], T.floor_div(F.col("seq"), 10_000), ["_m"])
        groups = numbered.where(~F.col("_marker")).groupBy("target", "_m")
        first = None
    else:
        marks = msgs.where(F.col("_marker")).groupBy("target").agg(F.min("seq").alias("_first"))
        tagged = plain.join(marks, "target", "left")
        before = F.col("_first").isNull() | (F.col("seq") < F.col("_first"))
        first = tagged.where(before)
        groups = first.withColumn("_m", F.lit(0)).groupBy("target", "_m")
        later = tagged.where(~before).drop("_first")
    merged = groups.agg(F.sort_array(F.collect_list(F.struct("seq", "timestamp", "update", "delete"))).alias("_l"))
    merged = merged.select(
        "target", F.col("_m").cast("bigint").alias("batch"),
        F.try_element_at(F.col("_l"), F.lit(-1))["timestamp"].alias("timestamp"),
        F.flatten(F.transform("_l", lambda x: x["update"])).alias("update"),
        F.flatten(F.transform("_l", lambda x: x["delete"])).alias("delete"))
    if mode == "poll":
        return merged
    numbered = keyed_position(later, ["target"], [F.col("seq")], "batch")
    return merged.unionByName(numbered.select("target", F.col("batch").cast("bigint"), "timestamp", "update",
                                              "delete"))
