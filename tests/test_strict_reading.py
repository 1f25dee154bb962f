"""Values at the edge of a rule: just above a limit, just below a whole number, a trailing line end, a missing version."""

from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.plans import sessions


def test_numbers_are_truncated_not_rounded(spark):
    texts = ["99.99999999999", "-99.99999999999", "9223372036854775807", "12", "1e3", "NaN", "5d", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(J.truncated_long(F.col("t"))).collect()]
    assert got == [99, -99, 9223372036854775807, 12, 1000, None, None, None, None]


def test_a_quiet_router_keeps_its_history_on_the_dashboard(spark, small_dir):
    routers = sessions.neighbor_dashboard(spark, small_dir, newest=5000).count()
    assert routers and sessions.neighbor_dashboard(spark, small_dir, newest=20).count() > 0


def test_the_dashboard_counts_the_bands_of_a_long_history(spark, tmp_path):
    state = F.when(F.col("id") % 2 == 0, "IDLE").otherwise("ESTABLISHED")
    value = F.to_json(F.struct(
        F.lit(sessions.HUB_ROUTER).alias("router"), F.date_format(F.timestamp_seconds(F.col("id") + 1_772_000_000), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        F.array(F.struct(F.lit("10.0.0.1").alias("neighbor_ip"), state.alias("state"))).alias("bgp_neighbors")))
    spark.range(5200).select(F.lit("bgp-telemetry").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                             F.timestamp_seconds("id").alias("timestamp"), F.lit("k").alias("key"), value.alias("value")) \
        .write.parquet(str(tmp_path / "topic_records.parquet"))
    assert [r.bands for r in sessions.neighbor_dashboard(spark, str(tmp_path)).collect()] == [5200]
    assert [r.bands for r in sessions.neighbor_dashboard(spark, str(tmp_path), newest=100).collect()] == [100]
