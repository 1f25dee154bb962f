"""Neighbour triage: why is a BGP session not established?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_probes(probes: DataFrame) -> DataFrame:
    """Per target and address: the latest dns, ping and interface results (ties: highest id)."""
    order = F.struct("probed_at", "probe_id")
    last = probes.groupBy("target", "address", "kind").agg(
        F.max_by(F.struct("resolves", "rtt_ms", "admin_status"), order).alias("_p"))
    return last.groupBy("target", "address").agg(
        F.max(F.when(F.col("kind") == "dns", F.struct(F.col("_p.resolves").alias("v"))))["v"].alias("resolves"),
        F.max(F.when(F.col("kind") == "ping", F.struct(F.col("_p.rtt_ms").alias("v"))))["v"].alias("rtt_ms"),
        F.max(F.when(F.col("kind") == "interface", F.struct(F.col("_p.admin_status").alias("v"))))["v"]
        .alias("admin_status"))


def triage_neighbors(status: DataFrame, probes: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Sessions in ``states`` (default: all but ESTABLISHED) with their latest probe results."""
    if states is None:
        picked = status.where(F.col("state") != "ESTABLISHED")
    else:
        picked = status.where(F.col("state").isin(*states))
    probes = latest_probes(probes).withColumnRenamed("address", "neighbor")
    return picked.join(probes, ["target", "neighbor"], "left").select(
        "target", "neighbor", "state", "resolves", "rtt_ms",
        F.coalesce(F.col("admin_status"), F.lit("UNKNOWN")).alias("admin_status"))
