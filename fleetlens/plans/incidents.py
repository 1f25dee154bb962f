"""Jobs about trouble over time: incidents, fleet outages, silent routers, and evidence before an incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import incidents as I
from fleetlens.plans.snapshots import decoded_snapshots
from fleetlens.plans.updates import full_log, notifications
from fleetlens.session import materialize
from fleetlens.sources.tables import read_table


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.alert_incidents(decoded_snapshots(spark, data_dir))


def fleet_outage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.outage_timeline(alert_incidents(spark, data_dir))


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.telemetry_coverage(notifications(spark, data_dir), read_table(spark, data_dir, "device_responses"))


def incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.incident_evidence(materialize(alert_incidents(spark, data_dir)), read_table(spark, data_dir, "device_metrics"), full_log(spark, data_dir))


# DuckDB statement of the coverage report, over the tables registered as views.
TELEMETRY_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT msg_id, target, "timestamp" AS t FROM gnmi_notifications),
g AS (SELECT target, t, t - lag(t) OVER (PARTITION BY target ORDER BY t) AS gap FROM m),
s AS (SELECT target, count(*) AS n, min(t) AS a, max(t) AS b, max(gap) AS gap FROM g GROUP BY target),
known AS (SELECT target FROM gnmi_notifications UNION SELECT target FROM device_responses)
SELECT target, coalesce(n, 0) AS messages, make_timestamp(a // 1000) AS first_ts, make_timestamp(b // 1000) AS last_ts,
       gap / 1e9 AS longest_gap, ((SELECT max(t) FROM m) - b) / 1e9 AS silent
FROM known LEFT JOIN s USING (target)
"""
