"""Router snapshots: lenient decoding, item series and the per-snapshot measures.

A snapshot record is a JSON object ``{router, timestamp, interfaces, bgp_neighbors}``
sent by collectors. Producers disagree on member names and types, so every field is
read through an alias chain over the VARIANT form of the record. All work here is
row-local: no shuffle, and the same functions run on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions import time as T

#: Alias chains, in the order the producers' readers try them.
ROUTER_ALIASES = ["router", "router_name"]
NEIGHBOR_ADDRESS_ALIASES = ["neighbor_ip", "neighbor-address", "ip", "neighbor", "neighbor_addr"]
NEIGHBOR_STATE_ALIASES = ["state", "session-state"]
INTERFACE_NAME_ALIASES = ["name", "interface", "interface_name", "ifname"]
IN_COUNTER_ALIASES = ["in_packets", "in-octets", "inOctets", "in"]
OUT_COUNTER_ALIASES = ["out_packets", "out-octets", "outOctets", "out"]

#: Chart codes of the three session states the dashboards plot.
STATE_CODES = {"IDLE": 0, "ACTIVE": 1, "ESTABLISHED": 2}

#: Alert reasons; the first outranks the second.
REASONS = ["neighbor_down", "zero_in_packets"]

RECORD_KEY = ["topic", "partition", "offset"]


def _struct_of(names: list[str], kind: str = "string") -> str:
    return "struct<" + ",".join(f"`{n}`:{kind}" for n in names) + ">"


#: One cast per record or item pulls every alias at once (case-sensitive names).
RECORD_FIELDS = ("struct<`router`:string,`router_name`:string,`ts`:variant,`timestamp`:variant,"
                 "`interfaces`:variant,`bgp_neighbors`:variant>")
NEIGHBOR_FIELDS = _struct_of(NEIGHBOR_ADDRESS_ALIASES + NEIGHBOR_STATE_ALIASES)
INTERFACE_FIELDS = _struct_of(INTERFACE_NAME_ALIASES + IN_COUNTER_ALIASES + OUT_COUNTER_ALIASES)


def _first_truthy(s: Column, names: list[str]) -> Column:
    return F.coalesce(*[F.when(~s[n].isin(*J.FALSY_TEXTS), s[n]) for n in names])


def _first_nonempty(s: Column, names: list[str]) -> Column:
    return F.coalesce(*[F.when(s[n] != F.lit(""), s[n]) for n in names])


def _object_items(items: Column, fields: str) -> Column:
    """Items paired with their alias fields; items that are not JSON objects are dropped."""
    pairs = F.transform(items, lambda x: F.struct(x.alias("v"), F.try_variant_get(x, "$", fields).alias("s")))
    return F.filter(pairs, lambda p: p["s"].isNotNull())


def with_item_fields(df: DataFrame) -> DataFrame:
    """Add ``interfaces_s`` / ``bgp_neighbors_s``: the alias fields of each object item."""
    return df.withColumn("interfaces_s", F.transform("interfaces_v", lambda x: F.try_variant_get(
        x, "$", INTERFACE_FIELDS))).withColumn("bgp_neighbors_s", F.transform("bgp_neighbors_v", lambda x: F.try_variant_get(
            x, "$", NEIGHBOR_FIELDS)))


def decode_snapshots(records: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Split topic records into decoded snapshots and a bad-record output.

    Good rows keep the record identity and add ``router``, ``raw_ts`` (time text),
    ``parsed_ts`` (null when missing or unparseable), ``ts`` (``now`` in its place), the
    object item lists ``interfaces_v`` / ``bgp_neighbors_v`` as ``array<variant>`` and
    their alias fields ``interfaces_s`` / ``bgp_neighbors_s``. Each record and each item
    is parsed once and cast once to a struct of all its aliases.
    """
    is_good = F.coalesce(J.parse_strict(F.col("value")).isNotNull() & J.is_object_text(F.col("value")),
                         F.lit(False))
    bad = records.where(~is_good).select(*RECORD_KEY, F.col("value").alias("raw_value"))
    parsed = records.where(is_good) \
        .withColumn("_r", F.try_variant_get(J.parse_strict(F.col("value")), "$", RECORD_FIELDS))
    r = F.col("_r")
    ts_v = F.when(r["ts"].isNotNull() & ~F.is_variant_null(r["ts"]), r["ts"]).otherwise(r["timestamp"])
    step = parsed.select(
        *RECORD_KEY,
        F.coalesce(_first_nonempty(r, ROUTER_ALIASES), F.lit("unknown")).alias("router"),
        F.try_variant_get(ts_v, "$", "string").alias("raw_ts"),
        T.event_time(ts_v).alias("parsed_ts"),
        _object_items(J.item_list_any(r["interfaces"]), INTERFACE_FIELDS).alias("_ifs"),
        _object_items(J.item_list_any(r["bgp_neighbors"]), NEIGHBOR_FIELDS).alias("_nbs"),
    )
    good = step.select(
        *RECORD_KEY, "router", "raw_ts", "parsed_ts",
        F.coalesce(F.col("parsed_ts"), T.ts_literal(now)).alias("ts"),
        F.transform("_ifs", lambda p: p["v"]).alias("interfaces_v"),
        F.transform("_nbs", lambda p: p["v"]).alias("bgp_neighbors_v"),
        F.transform("_ifs", lambda p: p["s"]).alias("interfaces_s"),
        F.transform("_nbs", lambda p: p["s"]).alias("bgp_neighbors_s"),
    )
    return good, bad


def snapshot_rows(decoded: DataFrame) -> DataFrame:
    """Decoded snapshots with the item lists as compact JSON texts."""
    return decoded.select(
        *RECORD_KEY, "router", "ts",
        F.size("interfaces_v").alias("n_interfaces"),
        F.size("bgp_neighbors_v").alias("n_neighbors"),
        J.json_texts(F.col("interfaces_v")).alias("interfaces"),
        J.json_texts(F.col("bgp_neighbors_v")).alias("bgp_neighbors"),
    )


def event_times(records: DataFrame, now) -> DataFrame:
    """Raw time text of each snapshot record and its instant, null or ``now`` on failure."""
    good, _ = decode_snapshots(records, now)
    return good.select(*RECORD_KEY, F.col("raw_ts").alias("raw"), F.col("parsed_ts").alias("ts_or_null"),
                       F.col("ts").alias("ts_or_now"))


def neighbor_address(s: Column) -> Column:
    return _first_truthy(s, NEIGHBOR_ADDRESS_ALIASES)


def neighbor_state(s: Column) -> Column:
    """Session state of a neighbour item, stripped and upper-cased."""
    return F.upper(J.strip_ws(_first_truthy(s, NEIGHBOR_STATE_ALIASES)))


def interface_name(s: Column) -> Column:
    return _first_nonempty(s, INTERFACE_NAME_ALIASES)


def counter(s: Column, aliases: list[str]) -> Column:
    """A counter through its alias chain, truncated to an integer; 0 when bad or absent."""
    return F.coalesce(J.truncated_long(_first_truthy(s, aliases)), F.lit(0).cast("bigint"))


def neighbor_series(decoded: DataFrame) -> DataFrame:
    """One row per neighbour item with its address and normalised state."""
    exploded = decoded.select(*RECORD_KEY, "router", "ts",
                              F.posexplode("bgp_neighbors_s").alias("item", "_n"))
    return exploded.select(
        *RECORD_KEY, F.col("item").cast("int").alias("item"), "router", "ts",
        neighbor_address(F.col("_n")).alias("neighbor"),
        neighbor_state(F.col("_n")).alias("state"),
    ).where((F.col("neighbor") != "") & (F.col("state") != ""))


def interface_series(decoded: DataFrame) -> DataFrame:
    """One row per named interface item with its in and out counters."""
    exploded = decoded.select(*RECORD_KEY, "router", "ts",
                              F.posexplode("interfaces_s").alias("item", "_i"))
    return exploded.select(
        *RECORD_KEY, F.col("item").cast("int").alias("item"), "router", "ts",
        interface_name(F.col("_i")).alias("interface"),
        counter(F.col("_i"), IN_COUNTER_ALIASES).alias("in_packets"),
        counter(F.col("_i"), OUT_COUNTER_ALIASES).alias("out_packets"),
    ).where(F.col("interface").isNotNull())


def code_states(series: DataFrame) -> DataFrame:
    """Keep IDLE, ACTIVE and ESTABLISHED samples and add their chart code."""
    code = F.when(F.col("state") == "IDLE", 0).when(F.col("state") == "ACTIVE", 1) \
        .when(F.col("state") == "ESTABLISHED", 2)
    return series.where(F.col("state").isin(*STATE_CODES)).withColumn("state_code", code.cast("int"))


def exact_sum(counters: Column) -> Column:
    """The sum of 64-bit integers; one that does not fit in 64 bits is given as the nearest that does."""
    total = F.aggregate(counters, F.lit(0).cast("decimal(38,0)"), lambda acc, x: (acc + F.coalesce(x, F.lit(0))).cast("decimal(38,0)"))
    return F.least(F.greatest(total, F.lit(-2**63)), F.lit(2**63 - 1)).cast("bigint")


def total_in_packets(items: Column) -> Column:
    """Exact sum of the input counters of an interface list (``interfaces_s``); 0 for an empty list."""
    return exact_sum(F.transform(items, lambda x: counter(x, IN_COUNTER_ALIASES)))


def neighbor_down(items: Column) -> Column:
    """True when some neighbour (``bgp_neighbors_s``) is not ESTABLISHED; a missing state
    counts as down."""
    def down(x):
        state = F.upper(J.strip_ws(_first_nonempty(x, NEIGHBOR_STATE_ALIASES)))
        return F.coalesce(state != F.lit("ESTABLISHED"), F.lit(True))
    return F.coalesce(F.exists(items, down), F.lit(False))


def alert_detail(raw_ts: Column, router: Column, interfaces: Column, neighbors: Column) -> Column:
    """JSON of a snapshot's time text, router and both lists; null scalars kept as null."""
    return F.to_json(F.struct(raw_ts.alias("ts"), router.alias("router"),
                              interfaces.alias("interfaces"), neighbors.alias("bgp_neighbors")),
                     {"ignoreNullFields": "false"})


def alert_reason() -> Column:
    """Why a decoded snapshot raises an alert: a neighbour down before no input traffic; null if it raises none."""
    return F.when(neighbor_down(F.col("bgp_neighbors_s")), REASONS[0]).when(total_in_packets(F.col("interfaces_s")) == 0, REASONS[1])


def with_measures(decoded: DataFrame) -> DataFrame:
    """Add ``total_in``, ``neighbor_down`` and ``detail`` to decoded snapshots."""
    return decoded.select(
        "*",
        total_in_packets(F.col("interfaces_s")).alias("total_in"),
        neighbor_down(F.col("bgp_neighbors_s")).alias("neighbor_down"),
        alert_detail(F.col("raw_ts"), F.col("router"), F.col("interfaces_v"),
                     F.col("bgp_neighbors_v")).alias("detail"),
    )


def bgp_alerts(decoded: DataFrame, now_text: str, keep_parsed_ts: bool = False) -> DataFrame:
    """Snapshots with a neighbour down or no input traffic; neighbour down outranks traffic."""
    m = with_measures(decoded)
    extra = ["parsed_ts"] if keep_parsed_ts else []
    return m.where(F.col("neighbor_down") | (F.col("total_in") == 0)).select(
        *RECORD_KEY,
        F.coalesce(F.col("raw_ts"), F.lit(now_text)).alias("alert_ts"),
        "router",
        F.when(F.col("neighbor_down"), "neighbor_down").otherwise("zero_in_packets").alias("reason"),
        "detail", *extra,
    )


def attention_report(alerts: DataFrame) -> DataFrame:
    """Alert counts per router and reason with the span of parsed snapshot times.

    Takes ``bgp_alerts(..., keep_parsed_ts=True)``. A hash aggregate with a map-side
    partial phase, so a router sending a large share of records does not skew it.
    """
    return alerts.groupBy("router", "reason").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("parsed_ts").alias("first_ts"),
        F.max("parsed_ts").alias("last_ts"))


def typed_snapshot_alerts(snapshots: DataFrame) -> DataFrame:
    """Alerts on typed snapshots (``router, ts, interfaces, bgp_neighbors``), such as those
    folded from device updates: the same rules as ``bgp_alerts``, with the time rendered
    as RFC 3339 text in the detail."""
    total = F.coalesce(exact_sum(F.transform("interfaces", lambda x: x["in_packets"])), F.lit(0).cast("bigint"))
    down = F.coalesce(F.exists("bgp_neighbors", lambda n: F.coalesce(
        F.upper(J.strip_ws(n["state"])) != "ESTABLISHED", F.lit(True))), F.lit(False))
    ts_text = T.utc_text(F.col("ts"))
    return snapshots.where(down | (total == 0)).select(
        "router", "ts",
        F.when(down, "neighbor_down").otherwise("zero_in_packets").alias("reason"),
        alert_detail(ts_text, F.col("router"), F.coalesce("interfaces", F.array()),
                     F.coalesce("bgp_neighbors", F.array())).alias("detail"))


def _reading(item: Column, fields: Column, aliases: list[str]) -> Column:
    """The counter of an interface item as ``counter`` reads it, but null where it was not reported.

    A zero counts as reported only where some alias holds the number 0.
    """
    taken = _first_truthy(fields, aliases)
    zero = F.lit(False)
    for name in aliases:
        value = J.member(item, name)
        zero = zero | F.coalesce((fields[name] == "0") & (F.schema_of_variant(value) != "STRING"), F.lit(False))
    return F.when(taken.isNotNull(), J.truncated_long(taken)).when(zero, F.lit(0).cast("bigint"))


def interface_rates(decoded: DataFrame) -> DataFrame:
    """Change and rate of each interface counter between consecutive snapshots.

    Snapshots of router 'unknown' or without a usable time are left out, and so are counters
    that a snapshot does not report. Of readings at one instant the last by partition, offset and item
    counts, so retried copies change nothing. A counter below the one before it was reset and
    gives neither delta nor rate.
    """
    usable = decoded.where((F.col("router") != "unknown") & F.col("parsed_ts").isNotNull())
    items = usable.select(*RECORD_KEY, "router", F.col("parsed_ts").alias("ts"), F.posexplode(F.arrays_zip(
        F.col("interfaces_v").alias("v"), F.col("interfaces_s").alias("s"))).alias("item", "_i"))
    sides = F.array(*[F.struct(F.lit(name).alias("direction"), _reading(F.col("_i.v"), F.col("_i.s"), aliases).alias("counter"))
                      for name, aliases in (("in", IN_COUNTER_ALIASES), ("out", OUT_COUNTER_ALIASES))])
    readings = items.select("partition", "offset", "item", "router", "ts", interface_name(F.col("_i.s")).alias("interface"), F.explode(sides).alias("_r")) \
        .where(F.col("interface").isNotNull() & F.col("_r.counter").isNotNull())
    series = ["router", "interface", "direction"]
    latest = readings.groupBy("router", "interface", F.col("_r.direction").alias("direction"), "ts") \
        .agg(F.max_by("_r.counter", F.struct("partition", "offset", "item")).alias("counter"))
    before = F.lag(F.struct("ts", "counter")).over(Window.partitionBy(*series).orderBy("ts"))
    pairs = latest.withColumn("_b", before).where(F.col("_b").isNotNull()).withColumn("previous", F.col("_b.counter")) \
        .withColumn("seconds", (F.unix_micros("ts") - F.unix_micros("_b.ts")) / 1e6).withColumn("reset", F.col("counter") < F.col("previous"))
    delta = F.when(~F.col("reset"), F.try_subtract("counter", "previous"))
    return pairs.select(*series, "ts", "counter", "previous", "seconds", delta.alias("delta"), (delta / F.col("seconds")).alias("rate"), "reset")
