"""Sinks that fail halfway and are tried again hold each row once. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from fleetlens.plans import snapshots
from fleetlens.sources import topics

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_topic_batches_replace_and_never_reuse_offsets(spark, tmp_path):
    target = str(tmp_path / "topic")
    rows = spark.range(0, 40, 1, 4).select((F.col("id") % 3).alias("k"), F.col("id").alias("n")).repartition(5)
    messages = topics.to_messages(rows, "k", ["n"], ["n"])
    for batch_id in (0, 1, 1, 0):
        topics.write_topic(messages, target, "t", 2, batch_id=batch_id)
    got = topics.read_topic(spark, target, "t").orderBy("partition", "offset").collect()
    assert len(got) == 80
    assert len({(r["partition"], r["offset"]) for r in got}) == 80
    for key in "012":
        numbers = [json.loads(r["value"])["n"] for r in got if r["key"] == key]
        assert numbers == 2 * sorted(set(numbers))


def test_published_alerts_keep_their_order(spark, small_dir):
    sent = snapshots.bgp_alerts(spark, small_dir).orderBy("partition", "offset").collect()
    got = snapshots.topic_publish(spark, small_dir).collect()
    for router in {r["router"] for r in sent}:
        assert [json.loads(m["value"])["detail"] for m in got if m["key"] == router] \
            == [r["detail"] for r in sent if r["router"] == router]
