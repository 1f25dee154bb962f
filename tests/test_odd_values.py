"""One record with an extreme value must not stop a job: the other records still arrive. All records are made up."""

import json

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions import time as T
from fleetlens.operators import  policy
from fleetlens.sources.switch_inventory import vlan_ok

NOW = "2026-03-09T00:00:00Z"
GOOD = {"router": "good", "timestamp": 1772500000, "interfaces": [{"name": "e", "in": 0}], "bgp_neighbors": []}


def _records(spark, topic, values):
    rows = [(topic, 0, i, "k", v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string") \
        .select("topic", "partition", "offset", F.timestamp_seconds(F.lit(0)).alias("timestamp"), "key", "value")


SNAPSHOTS = [
    GOOD | {"timestamp": 10**25}, GOOD | {"timestamp": -10**25}, GOOD | {"timestamp": "9" * 40}, GOOD | {"timestamp": "+12026-01-01T00:00:00Z"},
    GOOD | {"interfaces": [{"name": "e", "in": 2**63 - 1}] * 3}, GOOD | {"interfaces": [{"name": "e", "in": "1e300"}]},
    '{"router": "first", "router": "good", "timestamp": 1772500000}', GOOD]


def test_a_final_line_end_is_not_part_of_a_number_or_address(spark):
    df = spark.createDataFrame([("10", "10.0.0.1"), ("10\n", "10.0.0.1\n")], "n string, a string")
    assert [r[0] for r in df.select(vlan_ok(F.col("n"))).collect()] == [True, False]
    assert [r[0] is None for r in df.select(policy.ipv4_to_long(F.col("a"))).collect()] == [False, True]


def test_large_fractions_keep_every_digit_before_the_point(spark):
    df = spark.createDataFrame([("9007199254740993.5",), ("-9007199254740993.9",), ("1.5e3",), ("7.",)], "t string")
    assert [r[0] for r in df.select(J.truncated_long(F.col("t"))).collect()] == [9007199254740993, -9007199254740993, 1500, 7]


def test_alert_times_are_utc_in_any_session(spark):
    df = spark.createDataFrame([(0,), (1772500000,), (1762063200 + 1800,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in df.select(T.utc_text(F.col("ts"))).collect()] == ["1970-01-01T00:00:00Z", "2026-03-03T01:06:40Z", "2025-11-02T06:30:00Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
