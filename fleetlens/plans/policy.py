"""Intent-based policy jobs: compliance, ACL derivation, summaries and triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import policy as Pol
from fleetlens.operators import triage as Tr
from fleetlens.plans.config import neighbor_status
from fleetlens.session import path_exists, run_dir
from fleetlens.sources.tables import read_table


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pol.check_intents(read_table(spark, data_dir, "flows"), read_table(spark, data_dir, "intents"))


def intent_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir).select("flow_id", "intent_id", "src", "dst", "policy", "violation")


def acl_rule_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pol.derive_acl_rules(_checked(spark, data_dir), read_table(spark, data_dir, "acl_rules"))


def flow_policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pol.intent_summary(_checked(spark, data_dir), read_table(spark, data_dir, "intents"))


def intent_self_healing(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the violation list, derive new deny rules, append them to the applied-rules table.

    A rerun into the same ``target`` counts the rules it finds there as applied.
    """
    base = target or run_dir(spark, "self-healing")
    checked = _checked(spark, data_dir)
    checked.where("violation").select("flow_id", "intent_id", "src", "dst", "policy", "violation") \
        .write.mode("overwrite").parquet(f"{base}/violations")
    applied = read_table(spark, data_dir, "acl_rules").select("rule")
    if path_exists(spark, f"{base}/applied_rules"):
        applied = applied.union(spark.read.parquet(f"{base}/applied_rules").select("rule"))
    rules = Pol.derive_acl_rules(spark.read.parquet(f"{base}/violations").join(
        read_table(spark, data_dir, "intents").select("intent_id", "src_cidr", "dst_host"), "intent_id"), applied)
    rules.write.mode("overwrite").parquet(f"{base}/new_rules")
    new_rules = spark.read.parquet(f"{base}/new_rules")
    new_rules.select("rule", F.lit("pending").alias("device"), F.current_timestamp().alias("applied_at")) \
        .write.mode("append").parquet(f"{base}/applied_rules")
    return new_rules


def acl_enforcement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pol.leaking_rules(read_table(spark, data_dir, "acl_rules"), read_table(spark, data_dir, "flows"))


def top_talkers_hourly(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return Pol.top_talkers(read_table(spark, data_dir, "flows"), n)


def neighbor_triage(spark: SparkSession, data_dir: str, states: list[str] | None = None) -> DataFrame:
    return Tr.triage_neighbors(neighbor_status(spark, data_dir), read_table(spark, data_dir, "probe_results"),
                               states)


def neighbor_triage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbor_triage(spark, data_dir)


# DuckDB statements of the same results, over the tables registered as views.
_CHECKED_CTE = r"""
WITH f AS (
  SELECT flow_id, src, dst, bytes, packets, trim(src) AS s FROM flows),
j AS (
  SELECT f.*, i.intent_id, i.policy, i.src_cidr, i.dst_host
  FROM f LEFT JOIN intents i ON f.dst = i.dst_host),
n AS (
  SELECT j.*,
    CASE WHEN regexp_full_match(s, '(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}')
         THEN split_part(s, '.', 1)::BIGINT * 16777216 + split_part(s, '.', 2)::BIGINT * 65536
              + split_part(s, '.', 3)::BIGINT * 256 + split_part(s, '.', 4)::BIGINT END AS ip,
    split_part(src_cidr, '.', 1)::BIGINT * 16777216 + split_part(src_cidr, '.', 2)::BIGINT * 65536
      + split_part(src_cidr, '.', 3)::BIGINT * 256 + split_part(split_part(src_cidr, '/', 1), '.', 4)::BIGINT AS net,
    CAST(pow(2, 32 - COALESCE(TRY_CAST(NULLIF(split_part(src_cidr, '/', 2), '') AS INTEGER), 32)) AS BIGINT) AS block
  FROM j),
checked AS (
  SELECT flow_id, intent_id, src, dst, policy, src_cidr, dst_host, bytes, packets,
         COALESCE(intent_id IS NOT NULL AND ip IS NOT NULL AND ip // block = net // block, false) AS violation
  FROM n)
"""

INTENT_COMPLIANCE_SQL = _CHECKED_CTE + """
SELECT flow_id, intent_id, src, dst, policy, violation FROM checked
"""

FLOW_POLICY_SUMMARY_SQL = _CHECKED_CTE + """
SELECT i.intent_id, i.policy,
       count(c.flow_id) AS checked,
       count(c.flow_id) FILTER (WHERE c.violation) AS violations,
       count(DISTINCT trim(c.src)) FILTER (WHERE c.violation) AS sources,
       COALESCE(sum(c.bytes) FILTER (WHERE c.violation), 0)::BIGINT AS bytes,
       COALESCE(sum(c.packets) FILTER (WHERE c.violation), 0)::BIGINT AS packets
FROM intents i LEFT JOIN checked c ON c.intent_id = i.intent_id
GROUP BY i.intent_id, i.policy
"""

ACL_RULE_DERIVATION_SQL = _CHECKED_CTE + """
SELECT 'deny ip ' || src_cidr || ' host ' || dst_host AS rule, list_sort(list(DISTINCT policy)) AS policies
FROM checked
WHERE violation AND ('deny ip ' || src_cidr || ' host ' || dst_host) NOT IN (SELECT rule FROM acl_rules)
GROUP BY 1
"""
