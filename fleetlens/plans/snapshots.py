"""Jobs over the snapshot topic: decoding, series, alerts and the attention report.

Each job takes ``(spark, data_dir)``, reads the ``topic_records`` table of that folder
and returns a DataFrame. ``now`` replaces missing or unparseable snapshot times so
results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import snapshots as S
from fleetlens.session import run_dir, write_output
from fleetlens.sources import topics
from fleetlens.sources.tables import read_table, table_path

TELEMETRY_TOPIC = "bgp-telemetry"
#: The fixed "now" of reproducible reports.
REPORT_NOW = "2026-03-09T00:00:00Z"


def telemetry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.read_topic(spark, table_path(data_dir, "topic_records"), TELEMETRY_TOPIC)


def decoded_snapshots(spark: SparkSession, data_dir: str, now: str = REPORT_NOW) -> DataFrame:
    good, _ = S.decode_snapshots(telemetry_records(spark, data_dir), now)
    return good


def snapshot_decode(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All decoded snapshots; records that are not JSON objects go to the output ``bad_records``."""
    good, bad = S.decode_snapshots(telemetry_records(spark, data_dir), REPORT_NOW)
    write_output(bad, "bad_records", target)
    return S.snapshot_rows(good)


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.event_times(telemetry_records(spark, data_dir), REPORT_NOW)


def neighbor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.neighbor_series(decoded_snapshots(spark, data_dir))


def interface_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.interface_series(decoded_snapshots(spark, data_dir))


def interface_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.interface_rates(decoded_snapshots(spark, data_dir))


def coded_neighbor_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.code_states(S.neighbor_series(decoded_snapshots(spark, data_dir)))


def total_in_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_snapshots(spark, data_dir)
    return d.select(*S.RECORD_KEY, S.total_in_packets(F.col("interfaces_s")).alias("total_in"))


def neighbor_down_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_snapshots(spark, data_dir)
    return d.select(*S.RECORD_KEY, S.neighbor_down(F.col("bgp_neighbors_s")).alias("neighbor_down"))


def alert_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_snapshots(spark, data_dir)
    return d.select(*S.RECORD_KEY, S.alert_detail(F.col("raw_ts"), F.col("router"), F.col("interfaces_v"),
                                                  F.col("bgp_neighbors_v")).alias("detail"))


def bgp_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bgp_alerts(decoded_snapshots(spark, data_dir), REPORT_NOW)


def fleet_attention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = S.bgp_alerts(decoded_snapshots(spark, data_dir), REPORT_NOW, keep_parsed_ts=True)
    return S.attention_report(alerts)


def topic_read(spark: SparkSession, data_dir: str, topic: str = TELEMETRY_TOPIC,
               partitions=None) -> DataFrame:
    return topics.read_topic(spark, table_path(data_dir, "topic_records"), topic, partitions)


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health of every topic that feeds the other jobs."""
    from fleetlens.operators.events import topic_health
    return topic_health(read_table(spark, data_dir, "topic_records", spread_small=True))


def tail_messages(spark: SparkSession, data_dir: str, topic: str = TELEMETRY_TOPIC,
                  n: int = 2000) -> DataFrame:
    return topics.tail_messages(topic_read(spark, data_dir, topic), n)


def stored_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.operators import stored as St
    return St.stored_events(telemetry_records(spark, data_dir))


def stored_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.operators import stored as St
    return St.stored_event_lists(stored_event_rows(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    from fleetlens.operators import stored as St
    return St.latest_events(stored_event_rows(spark, data_dir), n)


def topic_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the BGP alerts as JSON messages keyed by router and read the topic back."""
    path = target or f"{run_dir(spark, 'alerts-topic')}/topic"
    alerts = bgp_alerts(spark, data_dir)
    messages = topics.to_messages(alerts, "router", ["alert_ts", "router", "reason", "detail"], ["partition", "offset"])
    topics.write_topic(messages, path, "alerts", 3)
    return topics.read_topic(spark, path, "alerts").orderBy("partition", "offset").select("key", "value")


# DuckDB statements of the same results, over the tables registered as views.
TOPIC_READ_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_records WHERE topic = 'bgp-telemetry'
"""

TAIL_MESSAGES_SQL = """
SELECT * FROM (
  SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_records
  WHERE topic = 'bgp-telemetry'
  ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 2000)
ORDER BY "timestamp", "partition", "offset"
"""

EVENT_TIME_PARSE_SQL = r"""
WITH r AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_type(value, '$.ts') IS NOT NULL AND json_type(value, '$.ts') <> 'NULL' THEN '$.ts'
              ELSE '$.timestamp' END AS p, value
  FROM topic_records
  WHERE topic = 'bgp-telemetry' AND json_valid(value) AND json_type(value) = 'OBJECT'),
v AS (
  SELECT topic, "partition", "offset", json_type(value, p) AS kind, json_extract_string(value, p) AS raw FROM r),
t AS (
  SELECT topic, "partition", "offset", raw,
         CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CASE WHEN TRY_CAST(raw AS DECIMAL(38, 9)) > 1000000000000
                        THEN make_timestamp(CASE WHEN kind = 'DOUBLE'
                                                 THEN floor(TRY_CAST(raw AS DECIMAL(38, 9)) / 1000)::BIGINT
                                                 ELSE (TRY_CAST(raw AS HUGEINT) // 1000)::BIGINT END)
                        WHEN abs(TRY_CAST(raw AS DECIMAL(38, 9))) <= 253402300799
                        THEN make_timestamp(floor(TRY_CAST(raw AS DECIMAL(38, 9)) * 1000000)::BIGINT) END
              WHEN kind = 'VARCHAR' AND regexp_full_match(raw, '[0-9]+')
              THEN CASE WHEN TRY_CAST(raw AS DECIMAL(38, 0)) <= 253402300799
                        THEN make_timestamp(TRY_CAST(raw AS BIGINT) * 1000000) END
              WHEN kind = 'VARCHAR'
              THEN TRY_CAST(TRY_CAST(trim(raw) AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts_or_null
  FROM v)
SELECT topic, "partition", "offset", raw, ts_or_null,
       COALESCE(ts_or_null, TIMESTAMP '2026-03-09 00:00:00') AS ts_or_now
FROM t
"""
