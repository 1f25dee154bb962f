"""Jobs over the ``device_metrics`` table, with DuckDB SQL that states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import metrics as M
from fleetlens.session import run_dir
from fleetlens.sources.tables import read_table

REPORT_NOW = "2026-03-09T00:00:00Z"


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_metrics")


def metrics_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.table_extent(_metrics(spark, data_dir))


def hot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hot_devices(_metrics(spark, data_dir), 90, 20)


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latency_percentiles(_metrics(spark, data_dir), 0.95)


def latency_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latency_percentiles(_metrics(spark, data_dir), 0.95, exact=False)


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latency_outliers(_metrics(spark, data_dir), 0.95, 200)


def hot_samples_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hot_samples_between(_metrics(spark, data_dir), "2026-03-02T00:00:00Z", "2026-03-02T04:00:00Z",
                                 90, 200)


def top_cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_cpu_samples(_metrics(spark, data_dir), 95, 200)


def metrics_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.replay_at(_metrics(spark, data_dir), REPORT_NOW)


def device_hotspot_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hotspot_overview(_metrics(spark, data_dir))


def metrics_sorted_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the metrics to a table clustered by device and time and report its extent."""
    path = table or f"{run_dir(spark, 'metrics-table')}/device_metrics"
    M.write_sorted_table(_metrics(spark, data_dir), path, ["device_id", "timestamp"])
    return M.table_extent(spark.read.parquet(path))


# DuckDB statements of the same results, over the tables registered as views.
METRICS_EXTENT_SQL = """
SELECT min("timestamp") AS min_ts, max("timestamp") AS max_ts, count(*) AS rows FROM device_metrics
"""

HOT_DEVICES_SQL = """
SELECT device_id, count(*) FILTER (WHERE cpu_usage >= 90) AS hot_samples
FROM device_metrics GROUP BY device_id ORDER BY hot_samples DESC, device_id LIMIT 20
"""

LATENCY_P95_SQL = """
SELECT device_id, quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95_lat
FROM device_metrics GROUP BY device_id
"""

LATENCY_OUTLIERS_SQL = """
WITH p AS (
  SELECT device_id, quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95_lat
  FROM device_metrics GROUP BY device_id)
SELECT m."timestamp", m.device_id, m.interface, m.latency_ms, p.p95_lat
FROM device_metrics m JOIN p USING (device_id)
WHERE NOT isnan(m.latency_ms) AND m.latency_ms > p.p95_lat
ORDER BY m.latency_ms - p.p95_lat DESC, m."timestamp" DESC NULLS LAST, m.device_id, m.interface
LIMIT 200
"""

HOT_SAMPLES_WINDOW_SQL = """
SELECT * FROM device_metrics
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 04:00:00+00'
  AND cpu_usage >= 90
ORDER BY "timestamp" DESC, device_id, interface LIMIT 200
"""

TOP_CPU_SAMPLES_SQL = """
SELECT "timestamp", device_id, interface, cpu_usage FROM device_metrics WHERE cpu_usage >= 95
ORDER BY cpu_usage DESC, "timestamp" DESC NULLS LAST, device_id, interface LIMIT 200
"""

METRICS_REPLAY_SQL = """
SELECT * FROM device_metrics
UNION ALL
SELECT "timestamp" + (TIMESTAMPTZ '2026-03-09 00:00:00+00' - (SELECT max("timestamp") FROM device_metrics)),
       device_id, interface, cpu_usage, mem_usage, packet_loss, latency_ms, bgp_state
FROM device_metrics
"""

DEVICE_HOTSPOT_OVERVIEW_SQL = """
WITH p AS (
  SELECT device_id, quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95_lat
  FROM device_metrics GROUP BY device_id)
SELECT m.device_id, count(*) AS samples, count(*) FILTER (WHERE cpu_usage >= 90) AS hot_samples,
       any_value(p.p95_lat) AS p95_lat,
       count(*) FILTER (WHERE NOT isnan(latency_ms) AND latency_ms > p.p95_lat) AS outliers,
       max(cpu_usage) AS max_cpu,
       count(*) FILTER (WHERE lower(regexp_replace(bgp_state, '^\\s+|\\s+$', '', 'g')) = 'down') AS down_samples
FROM device_metrics m JOIN p USING (device_id) GROUP BY m.device_id
"""
