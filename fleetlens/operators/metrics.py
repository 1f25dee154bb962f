"""Device-metric analytics: extent, hot devices, latency quantiles and outliers.

Quantiles are exact by default. Spark's ``percentile`` keeps one counter per distinct
value in its partial buffers, so a device that sends a large share of the rows costs
memory in its number of distinct latencies, not in its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions import time as T

METRIC_COLUMNS = ["timestamp", "device_id", "interface", "cpu_usage", "mem_usage", "packet_loss",
                  "latency_ms", "bgp_state"]


def valid_latency():
    return F.col("latency_ms").isNotNull() & ~F.isnan(F.col("latency_ms"))


def table_extent(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Time span of the non-null times and the count of all rows."""
    return df.agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"), F.count(F.lit(1)).alias("rows"))


def hot_devices(metrics: DataFrame, threshold: int = 90, limit: int = 20) -> DataFrame:
    """Hot-sample count per device, top ``limit``; devices with none stay in the ranking."""
    counts = metrics.groupBy("device_id").agg(
        F.count_if(F.col("cpu_usage") >= threshold).alias("hot_samples"))
    return counts.orderBy(F.col("hot_samples").desc(), F.col("device_id").asc()).limit(limit)


def latency_percentiles(metrics: DataFrame, q: float = 0.95, exact: bool = True,
                        accuracy: int = 10000) -> DataFrame:
    """The ``q`` latency quantile per device; NaN and null excluded.

    ``exact`` gives the interpolated (continuous) quantile. Otherwise a Greenwald-Khanna
    sketch returns an observed value within ``1/accuracy`` of the rank.
    """
    lat = F.when(valid_latency(), F.col("latency_ms"))
    if exact:
        agg = F.percentile(lat, F.lit(q))
        return metrics.groupBy("device_id").agg(agg.alias("p95_lat"))
    return metrics.where(valid_latency()).groupBy("device_id").agg(
        F.percentile_approx("latency_ms", F.lit(q), F.lit(accuracy)).alias("p95_lat"))


def latency_outliers(metrics: DataFrame, q: float = 0.95, limit: int = 200) -> DataFrame:
    """Samples above their device's quantile, the largest excess first.

    An equi-join of the samples to the per-device quantile table; AQE chooses a
    broadcast when that table is small and splits a skewed device otherwise.
    """
    p95 = latency_percentiles(metrics, q).where(F.col("p95_lat").isNotNull())
    cand = metrics.where(valid_latency()).select("timestamp", "device_id", "interface", "latency_ms") \
        .join(p95, "device_id").where(F.col("latency_ms") > F.col("p95_lat"))
    excess = F.col("latency_ms") - F.col("p95_lat")
    return cand.orderBy(excess.desc(), F.col("timestamp").desc_nulls_last(), F.col("device_id").asc(),
                        F.col("interface").asc()) \
        .limit(limit).select("timestamp", "device_id", "interface", "latency_ms", "p95_lat")


def hot_samples_between(metrics: DataFrame, start, end, threshold: int = 90, limit: int = 200) -> DataFrame:
    """Hot samples in an inclusive time range, newest first."""
    cand = metrics.where(F.col("timestamp").between(T.ts_literal(start), T.ts_literal(end))
                         & (F.col("cpu_usage") >= threshold))
    return cand.orderBy(F.col("timestamp").desc(), "device_id", "interface").limit(limit) \
        .select(*METRIC_COLUMNS)


def top_cpu_samples(metrics: DataFrame, threshold: int = 95, limit: int = 200) -> DataFrame:
    """Samples at or above the threshold, hottest first."""
    return metrics.where(F.col("cpu_usage") >= threshold) \
        .orderBy(F.col("cpu_usage").desc(), F.col("timestamp").desc_nulls_last(), "device_id", "interface") \
        .limit(limit).select("timestamp", "device_id", "interface", "cpu_usage")


def replay_at(metrics: DataFrame, now) -> DataFrame:
    """The table plus a copy shifted so that its latest time equals ``now``.

    The shift is a scalar subquery, evaluated once and folded into the projection.
    """
    latest = metrics.select(F.max(F.unix_micros("timestamp"))).scalar()
    shift = F.lit(int(T.utc_instant(now).timestamp() * 1_000_000)) - latest
    shifted = metrics.withColumn("timestamp", F.timestamp_micros(F.unix_micros("timestamp") + shift))
    return metrics.select(*METRIC_COLUMNS).unionByName(shifted.select(*METRIC_COLUMNS))


def hotspot_overview(metrics: DataFrame, q: float = 0.95, threshold: int = 90) -> DataFrame:
    """Fleet health per device: samples, hot samples, quantile, outliers, peak CPU, down samples.

    The rows are first reduced to a histogram per (device, latency) with the other
    measures summed in, so the per-device steps work on distinct latencies only.
    """
    lat_key = F.when(valid_latency(), F.col("latency_ms"))
    hist = metrics.groupBy("device_id", lat_key.alias("lat")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cpu_usage") >= threshold).alias("hot"),
        F.max("cpu_usage").alias("max_cpu"),
        F.count_if(F.lower(J.strip_ws(F.col("bgp_state"))) == "down").alias("down"),
    )
    w = Window.partitionBy("device_id")
    with_q = hist.withColumn("p95_lat", F.percentile(F.col("lat"), F.lit(q), F.col("n")).over(w))
    return with_q.groupBy("device_id").agg(
        F.sum("n").alias("samples"), F.sum("hot").alias("hot_samples"), F.first("p95_lat").alias("p95_lat"),
        F.coalesce(F.sum(F.when(F.col("lat") > F.col("p95_lat"), F.col("n"))), F.lit(0)).alias("outliers"),
        F.max("max_cpu").alias("max_cpu"), F.sum("down").alias("down_samples"),
    )


def write_sorted_table(df: DataFrame, path: str, order_by: list[str], mode: str = "append",
                       partitions: int | None = None) -> None:
    """Create the table if absent and add rows clustered by ``order_by``.

    Rows are range-partitioned on the sort key, so each file covers a narrow key range
    (good min/max skipping), and sorted within each file.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by) \
        .write.mode(mode).parquet(path)
