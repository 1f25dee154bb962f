"""BGP session analytics: per-poll counts, state bands and durations, latest states.

Per-neighbour windows partition by ``(router, neighbor)``, so one shuffle spreads the
work over all neighbours; nothing orders the whole table in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions import time as T
from fleetlens.functions.ordering import global_position

#: Capitalised states that get their own column in per-poll counts.
POLL_STATES = ["Established", "Active", "Connect", "Idle", "Opensent", "Openconfirm"]
#: Lower-case states tracked over the most recent polls.
TRACKED_STATES = ["established", "active", "connect", "init", "idle", "openconfirm", "opensent"]

SAMPLE_ORDER = ["ts", "partition", "offset", "item"]


def capitalize(text: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def parse_polls(polls: DataFrame) -> DataFrame:
    """Poll rows with a zoned ISO time; adds ``ts`` and drops rows whose time does not parse."""
    return polls.withColumn("ts", T.iso_zoned_to_ts(F.col("timestamp"))).where(F.col("ts").isNotNull())


def poll_state_counts(polls: DataFrame) -> DataFrame:
    """Neighbours per capitalised state for every router and poll instant; gaps are 0."""
    p = parse_polls(polls).withColumn("_s", capitalize(J.strip_ws(F.col("session_state")))) \
        .where(F.col("_s").isNotNull() & (F.col("_s") != ""))
    aggs = [F.count_if(F.col("_s") == s).alias(s.lower()) for s in POLL_STATES]
    aggs.append(F.count_if(~F.col("_s").isin(*POLL_STATES)).alias("other"))
    return p.groupBy("router", "ts").agg(*aggs)


def state_count_rows(polls: DataFrame) -> DataFrame:
    """Long form: one row per router, poll and capitalised state with its count."""
    p = parse_polls(polls).withColumn("state", capitalize(J.strip_ws(F.col("session_state")))) \
        .where(F.col("state").isNotNull() & (F.col("state") != ""))
    return p.groupBy("router", "ts", "state").agg(F.count(F.lit(1)).alias("n"))


def recent_state_counts(polls: DataFrame, last: int = 100) -> DataFrame:
    """Tracked-state counts over each router's latest polls, numbered up to step 0."""
    low = F.lower(J.strip_ws(F.col("session_state")))
    per_poll = parse_polls(polls).groupBy("router", "ts").agg(
        *[F.count_if(low == s).alias(s) for s in TRACKED_STATES])
    ranked = per_poll.withColumn("_r", F.row_number().over(
        Window.partitionBy("router").orderBy(F.col("ts").desc()))).where(F.col("_r") <= last)
    stepped = ranked.withColumn("step", (F.lit(1) - F.col("_r")).cast("int"))
    long = stepped.unpivot(["router", "step"], TRACKED_STATES, "state", "n")
    return long.select("router", "step", "state", F.col("n").cast("bigint").alias("n"))


def state_bands(coded: DataFrame) -> DataFrame:
    """Runs of equal state per neighbour; a band ends where the next starts, the last 1 s after it."""
    key = ["router", "neighbor"]
    w = Window.partitionBy(*key).orderBy(*SAMPLE_ORDER)
    marked = coded.select(*key, *SAMPLE_ORDER, "state") \
        .withColumn("_prev", F.lag("state").over(w)) \
        .withColumn("_last", F.max("ts").over(Window.partitionBy(*key)))
    starts = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("state")))
    w2 = Window.partitionBy(*key).orderBy(*SAMPLE_ORDER)
    end = F.coalesce(F.lead("ts").over(w2), F.col("_last") + F.expr("INTERVAL 1 SECOND"))
    return starts.select(*key, "state", F.col("ts").alias("start"), end.alias("end"))


def state_durations(bands: DataFrame) -> DataFrame:
    """Band count, seconds and share of each state per neighbour."""
    secs = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1_000_000.0)
    per_state = bands.groupBy("router", "neighbor", "state").agg(
        F.count(F.lit(1)).alias("bands"), F.sum(secs).alias("seconds"))
    total = F.sum("seconds").over(Window.partitionBy("router", "neighbor"))
    return per_state.withColumn("share", F.col("seconds") / total)


def latest_neighbor_states(series: DataFrame) -> DataFrame:
    """The newest sample of each neighbour, whatever its state."""
    order = F.struct(*[F.col(c) for c in SAMPLE_ORDER])
    latest = series.groupBy("router", "neighbor").agg(F.max_by(F.struct("state", "ts"), order).alias("_l"))
    return latest.select("router", "neighbor", "_l.state", "_l.ts")


def last_n_per_key(series: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` samples of each neighbour (a per-key top-k, pre-limited per task)."""
    w = Window.partitionBy("router", "neighbor").orderBy(*[F.col(c).desc() for c in SAMPLE_ORDER])
    return series.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("router", "neighbor", F.col("rank").cast("int"), "ts", "state")


def counter_series(interfaces: DataFrame, router: str, interface: str | None = None) -> DataFrame:
    """Raw counters of one router (or one interface of it) in time order, numbered from 1."""
    rows = interfaces.where(F.col("router") == router)
    if interface is not None:
        rows = rows.where(F.col("interface") == interface)
    numbered = global_position(rows, [F.col(c) for c in SAMPLE_ORDER], "seq")
    return numbered.select("seq", "ts", "router", "interface", "in_packets", "out_packets")


def traffic_matrix(interfaces: DataFrame) -> DataFrame:
    """Mean input counter per interface and router, every combination present, gaps 0.

    Meant for a bounded input (the last few messages): the combinations are built by
    exploding the distinct routers and interfaces of that input, not by a join.
    """
    means = interfaces.groupBy("interface", "router").agg(F.avg("in_packets").alias("mean_in"))
    grid = interfaces.agg(F.collect_set("interface").alias("_i"), F.collect_set("router").alias("_r")) \
        .select(F.explode("_i").alias("interface"), "_r") \
        .select("interface", F.explode("_r").alias("router"))
    return grid.join(means, ["interface", "router"], "left") \
        .select("interface", "router", F.coalesce("mean_in", F.lit(0.0)).alias("mean_in"))


def entity_catalog(decoded: DataFrame, neighbors: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Distinct routers, and the neighbours and interfaces seen for each, sorted."""
    routers = decoded.select("router", F.lit("router").alias("kind"), F.col("router").alias("name"))
    nbs = neighbors.select("router", F.lit("neighbor").alias("kind"), F.col("neighbor").alias("name"))
    ifs = interfaces.select("router", F.lit("interface").alias("kind"), F.col("interface").alias("name"))
    return routers.unionByName(nbs).unionByName(ifs).distinct().orderBy("router", "kind", "name")


def session_history(polls: DataFrame) -> DataFrame:
    """Typed neighbour state rows from poller history; rows with a bad time are dropped."""
    state = F.upper(F.regexp_replace(F.col("session_state"), r"\s+", ""))
    return parse_polls(polls).select(
        "router", "source", "ts", J.strip_ws(F.col("neighbor_address")).alias("neighbor"),
        F.when(state != "", state).alias("state"))


def write_state_csv(history: DataFrame, path: str) -> None:
    """Write ``timestamp, neighbor-address, session-state`` under a header, replacing the folder."""
    history.select(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
                   F.col("neighbor").alias("neighbor-address"), F.col("state").alias("session-state")) \
        .write.mode("overwrite").option("header", True).csv(path)


def read_state_csv(spark, path: str) -> DataFrame:
    """Read a state CSV folder back with a declared schema."""
    df = spark.read.option("header", True).schema(
        "timestamp string, `neighbor-address` string, `session-state` string").csv(path)
    return df.select(T.iso_to_ts(F.col("timestamp")).alias("ts"), F.col("neighbor-address").alias("neighbor"),
                     F.col("session-state").alias("state"))


_LOG_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_state_log(lines: DataFrame) -> DataFrame:
    """Bar-delimited ``time | neighbour | state`` lines to rows; other lines are dropped."""
    parts = F.split(F.col("line"), r"\|")
    first, second, third = (J.strip_ws(F.try_element_at(parts, F.lit(i + 1))) for i in range(3))
    out = lines.where(F.size(parts) == 3).select(
        "file", "line_no",
        F.when(F.regexp_like(first, F.lit(_LOG_TIME)), T.iso_to_ts(first)).alias("ts"),
        second.alias("neighbor"), F.upper(third).alias("state"))
    return out.where(F.col("ts").isNotNull() & (F.col("neighbor") != "") & (F.col("state") != ""))


def merge_histories(histories: dict[str, DataFrame]) -> DataFrame:
    """One session history from tables of ``neighbor, ts, state``, each under the name of its source.

    Sessions are known by neighbour address alone. Equal rows count once and list the sources
    that report them; sources that disagree at one instant give a row per state.
    """
    rows = None
    for source, history in histories.items():
        part = history.select(J.strip_ws(F.col("neighbor")).alias("neighbor"), "ts", F.upper(J.strip_ws(F.col("state"))).alias("state"), F.lit(source).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.where((F.col("neighbor") != "") & (F.col("state") != "") & F.col("ts").isNotNull()) \
        .groupBy("neighbor", "ts", "state").agg(F.array_sort(F.collect_set("source")).alias("sources"))


def flap_report(history: DataFrame) -> DataFrame:
    """How often each neighbour of a merged history left and regained ESTABLISHED, and whether it is up now.

    UNKNOWN says nothing and is left out. At an instant with several states a neighbour is up only if all are ESTABLISHED.
    """
    instants = history.where(F.col("state") != "UNKNOWN").groupBy("neighbor", "ts").agg(F.bool_and(F.col("state") == "ESTABLISHED").alias("up"))
    before = F.lag("up").over(Window.partitionBy("neighbor").orderBy("ts"))
    steps = instants.withColumn("_drop", F.coalesce(before & ~F.col("up"), F.lit(False))).withColumn("_rise", F.coalesce(~before & F.col("up"), F.lit(False)))
    return steps.groupBy("neighbor").agg(
        F.count(F.lit(1)).alias("instants"), F.count_if("_drop").alias("drops"), F.count_if("_rise").alias("recoveries"),
        F.max(F.when(F.col("_drop"), F.col("ts"))).alias("last_drop"), F.max_by("up", "ts").alias("up"))
