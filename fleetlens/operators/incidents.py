"""Trouble over time: incidents of routers, outages of the fleet, silence, and what preceded an incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions import paths as P
from fleetlens.functions import time as T
from fleetlens.operators import snapshots as S
from fleetlens.operators.slices import equal_runs, running_sums, widest_gaps

HOUR_NS = 3600 * 1_000_000_000


def _hour(ts: str) -> Column:
    return T.floor_div(F.unix_seconds(ts), 3600)


def alert_incidents(decoded: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots of a router that raise the same alert.

    ``decoded`` are decoded snapshots; those without a usable time are left out. An incident
    ends with the router's next snapshot that raises no alert or another one; without such a
    snapshot ``end_ts`` is null and the incident still open. Retried copies count in ``snapshots``.
    """
    reasons = decoded.where(F.col("parsed_ts").isNotNull()).select("router", F.col("parsed_ts").alias("ts"), "partition", "offset", S.alert_reason().alias("reason"))
    runs = equal_runs(reasons, ["router"], ["ts", "partition", "offset"], "reason", _hour("ts"))
    return runs.where(F.col("reason").isNotNull()).select(
        "first.partition", "first.offset", "router", "reason", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("last_ts"),
        F.col("next.ts").alias("end_ts"), F.col("events").alias("snapshots"))


def outage_timeline(incidents: DataFrame) -> DataFrame:
    """How many routers are in trouble for each reason, one row per instant at which a number changes.

    Router 'unknown' is left out, as it may stand for many. An incident counts from its start up
    to, but not at, its end.
    """
    known = incidents.where((F.col("router") != "unknown") & ~F.col("start_ts").eqNullSafe(F.col("end_ts")))
    changes = known.select("reason", F.explode(F.array(F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")),
                                                       F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change")))).alias("c")).select("reason", "c.*")
    sums = [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("change"))), F.lit(0)).alias(r) for r in S.REASONS]
    per_instant = changes.where(F.col("ts").isNotNull()).groupBy("ts").agg(*sums).where(" or ".join(f"{r} != 0" for r in S.REASONS))
    return running_sums(per_instant.withColumn("fleet", F.lit(0)), ["fleet"], ["ts"], _hour("ts"), S.REASONS).select("ts", *S.REASONS)


def telemetry_coverage(notifications: DataFrame, responses: DataFrame) -> DataFrame:
    """Per router known from either table: its messages, first and last contact, longest silence and silence until now.

    Now is the newest message of all routers. Copies that share a ``msg_id`` count once.
    """
    messages = notifications.groupBy("msg_id").agg(F.first(F.struct("target", "timestamp")).alias("m")).select("m.*")
    seen = widest_gaps(messages, ["target"], "timestamp", T.floor_div(F.col("timestamp"), HOUR_NS))
    now = notifications.select(F.max("timestamp")).scalar()
    known = responses.select("target").union(notifications.select("target")).distinct()
    return known.join(seen, "target", "left").select(
        "target", F.coalesce("events", F.lit(0)).cast("bigint").alias("messages"), T.ns_to_ts(F.col("first")).alias("first_ts"), T.ns_to_ts(F.col("last")).alias("last_ts"),
        (F.col("gap") / 1e9).alias("longest_gap"), ((now - F.col("last")) / 1e9).alias("silent"))


def contacts(notifications: DataFrame, silence_ns: int) -> DataFrame:
    """First and last message time of each router per slice of time as long as the silence to look for.

    No such silence fits between two messages of one slice, so these two times are all that
    ``silences`` needs. Copies and the order of arrival make no difference.
    """
    return notifications.groupBy("target", T.floor_div(F.col("timestamp"), silence_ns).alias("slice")) \
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def silences(contacts: DataFrame, silence_ns: int) -> DataFrame:
    """When each router fell silent for longer than ``silence_ns``, and when it came back.

    ``back_ts`` is null for a router that is silent still. Now is the newest message of all routers.
    """
    back = F.lead("first").over(Window.partitionBy("target").orderBy("slice"))
    now = contacts.select(F.max("last")).scalar()
    return contacts.select("target", "last", back.alias("back")).where(F.coalesce("back", now) - F.col("last") > silence_ns) \
        .select("target", T.ns_to_ts(F.col("last")).alias("silent_from"), T.ns_to_ts(F.col("back")).alias("back_ts"))


def incident_evidence(incidents: DataFrame, metrics: DataFrame, log: DataFrame, minutes: int = 10) -> DataFrame:
    """What a router's metrics and interfaces showed from ``minutes`` before each of its incidents up to its start.

    Evidence and incidents meet by router and time slices as long as the window, of which a
    window touches two, so no incident is compared with all of a router's history.
    """
    def slice_of(ts: Column) -> Column:
        return T.floor_div(F.unix_micros(ts), minutes * 60_000_000)

    no_metric = [F.lit(None).cast(kind).alias(name) for name, kind in (("cpu_usage", "int"), ("latency_ms", "double"), ("packet_loss", "int"))]
    measured = metrics.select(F.col("device_id").alias("router"), F.col("timestamp").alias("at"), "cpu_usage",
                              F.when(~F.isnan("latency_ms"), F.col("latency_ms")).alias("latency_ms"), "packet_loss", F.lit(None).cast("string").alias("interface"))
    interface = P.last_key(F.col("elem"), "interface", "name")
    is_down = (F.col("op") == "update") & (F.try_element_at("elem", F.lit(-1))["name"] == "oper-status") & (F.upper(J.strip_ws(F.col("value"))) == "DOWN")
    down = log.where(is_down & (interface != "unknown")).select(F.col("target").alias("router"), F.col("ts").alias("at"), *no_metric, interface.alias("interface"))
    evidence = measured.unionByName(down).withColumn("_slice", slice_of(F.col("at")))
    since = F.col("start_ts") - F.make_dt_interval(mins=F.lit(minutes))
    windows = incidents.select("partition", "offset", "router", "start_ts", since.alias("_since")) \
        .withColumn("_slice", F.explode(F.sequence(slice_of(F.col("_since")), slice_of(F.col("start_ts")))))
    found = windows.join(evidence, ["router", "_slice"]).where(F.col("at").between(F.col("_since"), F.col("start_ts"))) \
        .groupBy("partition", "offset").agg(F.max("cpu_usage").alias("max_cpu"), F.max("latency_ms").alias("max_latency"), F.max("packet_loss").alias("max_loss"),
                                            F.count_distinct("interface").alias("links_down"))
    return incidents.select("partition", "offset", "router", "reason", "start_ts").join(found, ["partition", "offset"], "left") \
        .select("partition", "offset", "router", "reason", "start_ts", "max_cpu", "max_latency", "max_loss", F.coalesce("links_down", F.lit(0)).cast("bigint").alias("links_down"))
