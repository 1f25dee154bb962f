"""Streams equal batch results, also across a restart from the checkpoint."""

import os

import pandas as pd
import pytest
from fleetlens.sources import topics

NOW = "2026-03-09T00:00:00Z"


@pytest.fixture(scope="module")
def halves(small_dir):
    recs = pd.read_parquet(f"{small_dir}/topic_records.parquet")
    recs = recs.sort_values(["timestamp", "partition", "offset"])
    mid = len(recs) // 2
    return recs.iloc[:mid], recs.iloc[mid:]


def _stage(folder, part, name):
    os.makedirs(folder, exist_ok=True)
    part.to_parquet(os.path.join(folder, name), index=False)


def _run_twice(spark, tmp_path, halves, topic, start):
    src = str(tmp_path / "src")
    _stage(src, halves[0], "a.parquet")
    def stream():
        return topics.read_topic(spark, src, topic, stream=True)

    start(stream())
    _stage(src, halves[1], "b.parquet")
    start(stream())
    return topics.read_topic(spark, src, topic)


def test_latest_sees_only_new_records(spark, tmp_path, halves):
    src = str(tmp_path / "src")
    _stage(src, halves[0], "a.parquet")
    assert topics.read_topic(spark, src, "bgp-telemetry", starting="latest").count() == 0
    stream = topics.read_topic(spark, src, "bgp-telemetry", stream=True, starting="latest")
    q = stream.writeStream.format("memory").queryName("latest_check") \
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("latest_check").count() == 0
    second = halves[1].copy()
    second["offset"] = second["offset"] + 10**6
    _stage(src, second, "b.parquet")
    q = stream.writeStream.format("memory").queryName("latest_check2") \
        .option("checkpointLocation", str(tmp_path / "ck2")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("latest_check2").count() == int((second.topic == "bgp-telemetry").sum())


def _notes(rows):
    """Made-up notifications: (msg_id, target, seconds, path -> value, deleted paths)."""
    return [(m, t, m, s * 10**9, None, list(ups.items()), dels, False, False) for m, t, s, ups, dels in rows]


def test_a_busy_router_is_spread_over_many_groups(spark, small_dir):
    from fleetlens.operators import router_state as R
    from fleetlens.operators import updates as U
    log, _ = U.flatten_notifications(spark.read.parquet(f"{small_dir}/gnmi_notifications.parquet").where("target = 'rtr-hub-01'"))
    events = R.entity_events(log, 5_000_000_000).persist()
    changes = R.entity_changes(events).persist()
    folds = [sorted(map(repr, R.fold_snapshots(changes, events.select("target", "period"), periods).collect())) for periods in (7, 720, 10**6)]
    assert folds[0] == folds[1] == folds[2] != []
