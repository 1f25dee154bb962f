"""Traffic intents: flow compliance, derived ACL rules and per-intent summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The deny rule derived for a violated intent.
DENY_RULE = "deny ip %s host %s"


def ipv4_to_long(text: Column) -> Column:
    """Dotted-quad IPv4 text to a number; null for anything else (IPv6, junk, null)."""
    ok = F.regexp_like(text, F.lit(r"^(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
                                   r"(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}\z"))
    parts = F.split(text, r"\.")
    num = F.lit(0).cast("bigint")
    for i in range(4):
        num = num * 256 + F.try_element_at(parts, F.lit(i + 1)).cast("bigint")
    return F.when(F.coalesce(ok, F.lit(False)), num)


def in_cidr(addr: Column, cidr: Column) -> Column:
    """True when the IPv4 address lies in the CIDR block (a /0 holds every address)."""
    net = ipv4_to_long(F.substring_index(cidr, "/", 1))
    bits = F.when(F.instr(cidr, "/") > 0, F.substring_index(cidr, "/", -1).try_cast("int")).otherwise(F.lit(32))
    block = F.pow(F.lit(2), F.lit(32) - bits).cast("bigint")
    same = (addr - F.pmod(addr, block)) == (net - F.pmod(net, block))
    return F.coalesce(F.when(bits.between(0, 32), same), F.lit(False))


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def check_intents(flows: DataFrame, intents: DataFrame) -> DataFrame:
    """Every flow against the intents for its destination; unmatched flows get one row."""
    src = F.trim(F.col("src"))
    joined = flows.join(bounded_broadcast(intents), flows["dst"] == intents["dst_host"], "left")
    violation = F.coalesce(F.col("intent_id").isNotNull() & in_cidr(ipv4_to_long(src), F.col("src_cidr")),
                           F.lit(False))
    return joined.select("flow_id", "intent_id", "src", "dst", "policy", violation.alias("violation"),
                         "src_cidr", "dst_host", "bytes", "packets")


def derive_acl_rules(checked: DataFrame, applied: DataFrame) -> DataFrame:
    """One deny rule per violated intent, skipping rules already applied (exact text)."""
    rules = checked.where("violation").select(
        F.format_string(DENY_RULE, F.col("src_cidr"), F.col("dst_host")).alias("rule"), "policy")
    new = rules.join(applied.select("rule").distinct(), "rule", "left_anti")
    return new.groupBy("rule").agg(F.array_sort(F.collect_set("policy")).alias("policies"))


def intent_summary(checked: DataFrame, intents: DataFrame) -> DataFrame:
    """Per intent: flows checked, violations, distinct sources, and the violators' bytes and packets."""
    v = F.col("violation")
    per = checked.where(F.col("intent_id").isNotNull()).groupBy("intent_id").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(v).alias("violations"),
        F.count_distinct(F.when(v, F.trim(F.col("src")))).alias("sources"),
        F.sum(F.when(v, F.col("bytes"))).alias("bytes"), F.sum(F.when(v, F.col("packets"))).alias("packets"))
    out = intents.select("intent_id", "policy").join(per, "intent_id", "left")
    return out.select("intent_id", "policy",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["checked", "violations", "sources", "bytes", "packets"]])


_DENY = r"(?i)^\s*deny\s+ip\s+([0-9.]+/[0-9]{1,2})\s+host\s+([0-9.]+)\s*\z"


def leaking_rules(rules: DataFrame, flows: DataFrame) -> DataFrame:
    """Per applied deny rule the traffic still seen on its device afterwards that it should have blocked.

    A rule reads ``deny ip <CIDR> host <address>``, whatever its case and spacing; other rules give no rows.
    """
    cidr, host = F.regexp_extract("rule", _DENY, 1), F.regexp_extract("rule", _DENY, 2)
    bits = F.substring_index(cidr, "/", -1).try_cast("int")
    deny = rules.select("rule_id", "device", "rule", "applied_at", cidr.alias("_cidr"), host.alias("_host")) \
        .where(ipv4_to_long(F.substring_index(cidr, "/", 1)).isNotNull() & (bits <= 32) & ipv4_to_long(host).isNotNull())
    source = F.trim("src")
    hits = flows.join(bounded_broadcast(deny.drop("rule")), (F.col("exporter") == F.col("device")) & (F.col("dst") == F.col("_host"))) \
        .where((F.col("observed_at") > F.col("applied_at")) & in_cidr(ipv4_to_long(source), F.col("_cidr"))) \
        .groupBy("rule_id").agg(F.count(F.lit(1)).alias("leaked_flows"), F.sum("bytes").alias("leaked_bytes"),
                                F.count_distinct(source).alias("sources"), F.max("observed_at").alias("last_leak"))
    return deny.join(hits, "rule_id", "left").select(
        "rule_id", "device", "rule", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("leaked_flows", "leaked_bytes", "sources")], "last_leak")


def top_talkers(flows: DataFrame, n: int = 10) -> DataFrame:
    """Per exporter and hour the ``n`` sources that sent the most bytes, with their share of all bytes.

    Sources are compared without case and padding; flows without one count only in the total.
    """
    source = F.lower(F.regexp_replace("src", r"^\s+|\s+$", ""))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("observed_at") / 3600) * 3600)
    sums = flows.groupBy("exporter", hour.alias("hour"), F.when(source != "", source).alias("src")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("flows"))
    totals = sums.groupBy("exporter", "hour").agg(F.sum("bytes").alias("_all"))
    best = Window.partitionBy("exporter", "hour").orderBy(F.desc("bytes"), "src")
    ranked = sums.where(F.col("src").isNotNull()).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    share = F.when(F.col("_all") != 0, F.col("bytes") / F.col("_all"))
    return ranked.join(totals, ["exporter", "hour"]).select("exporter", "hour", "rank", "src", "bytes", "flows", share.alias("share"))
