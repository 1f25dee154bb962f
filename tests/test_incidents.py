"""Incidents, outages, coverage, evidence and rates against plain-Python readings of the same rules."""

import datetime as dt
import math
import os
import sys
from itertools import groupby

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from fleetlens.operators import snapshots as S
from fleetlens.plans import incidents, snapshots, updates

from oracle import assert_same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def found(spark, folder):
    return incidents.alert_incidents(spark, folder).collect()


def test_incidents(spark, folder, found):
    reasons = {(r.partition, r.offset): r.reason for r in snapshots.bgp_alerts(spark, folder).collect()}
    rows = sorted((r.router, r.parsed_ts, r.partition, r.offset) for r in snapshots.decoded_snapshots(spark, folder).where("parsed_ts is not null").collect())
    want = []
    for router, own in groupby(rows, key=lambda r: r[0]):
        runs = [(reason, list(run)) for reason, run in groupby(own, key=lambda r: reasons.get(r[2:]))]
        ends = [run[0][1] for _, run in runs[1:]] + [None]
        want += [(*run[0][2:], router, reason, run[0][1], run[-1][1], end, len(run)) for (reason, run), end in zip(runs, ends) if reason]
    assert sorted(map(tuple, found)) == sorted(want) != []


def test_outage_timeline(spark, folder, found):
    spans = [(r.reason, r.start_ts, r.end_ts) for r in found if r.router != "unknown"]
    want, last = [], (0, 0)
    for ts in sorted({t for _, a, b in spans for t in (a, b) if t}):
        now = tuple(sum(reason == name and a <= ts and (b is None or b > ts) for reason, a, b in spans) for name in S.REASONS)
        if now != last:
            want.append((ts, *now))
            last = now
    assert sorted(map(tuple, incidents.fleet_outage_timeline(spark, folder).collect())) == want


def test_coverage_equals_sql(spark, folder):
    assert_same(incidents.telemetry_coverage(spark, folder), folder, incidents.TELEMETRY_COVERAGE_SQL)


def test_evidence(spark, folder, found):
    metrics = [r for r in spark.read.parquet(f"{folder}/device_metrics.parquet").collect() if r.timestamp]
    keys = {(r.msg_id, r.position): (r.interface, r.leaf) for r in updates.path_keys(spark, folder).collect()}
    down = [(r.target, r.ts, keys[r.msg_id, r.position][0]) for r in updates.update_log(spark, folder).collect()
            if r.op == "update" and keys[r.msg_id, r.position][1] == "oper-status" and (r.value or "").strip().upper() == "DOWN"]
    most = lambda values: max((v for v in values if v is not None and not math.isnan(v)), default=None)
    for r in incidents.incident_evidence(spark, folder).collect():
        near = lambda ts: r.start_ts - dt.timedelta(minutes=10) <= ts <= r.start_ts
        own = [m for m in metrics if m.device_id == r.router and near(m.timestamp)]
        links = {name for target, ts, name in down if target == r.router and near(ts) and name != "unknown"}
        assert (r.max_cpu, r.max_latency, r.max_loss, r.links_down) == (most(m.cpu_usage for m in own), most(m.latency_ms for m in own), most(m.packet_loss for m in own), len(links))


def test_interface_rates(spark, folder):
    records = {(r.partition, r.offset): r for r in snapshots.decoded_snapshots(spark, folder).where("parsed_ts is not null and router != 'unknown'").collect()}
    readings = {}
    for r in snapshots.interface_series(spark, folder).collect():
        record = records.get((r.partition, r.offset))
        if record is None:
            continue
        fields = record.interfaces_v[r.item].toPython()
        for side, names, value in (("in", S.IN_COUNTER_ALIASES, r.in_packets), ("out", S.OUT_COUNTER_ALIASES, r.out_packets)):
            taken = [fields[n] for n in names if fields.get(n) not in (None, "", False, 0, "0", "false")]
            zero = any(fields.get(n) == 0 and not isinstance(fields.get(n), bool) for n in names)
            try:
                known = math.isfinite(float(taken[0])) if taken else zero
            except (TypeError, ValueError):
                known = False
            if known:
                readings.setdefault((r.router, r.interface, side), {}).setdefault(r.ts, []).append((r.partition, r.offset, r.item, value))
    want = []
    for key, by_ts in readings.items():
        series = [(ts, max(values)[3]) for ts, values in sorted(by_ts.items())]
        for (before, previous), (ts, counter) in zip(series, series[1:]):
            seconds, delta = (ts - before).total_seconds(), counter - previous if counter >= previous else None
            want.append((*key, ts, counter, previous, seconds, delta, None if delta is None else delta / seconds, counter < previous))
    got = [tuple(r) for r in snapshots.interface_rate_series(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) != []


def test_an_instant_of_trouble_counts_nowhere(spark):
    at = lambda s: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)
    rows = [("a", "neighbor_down", at(1), at(1)), ("a", "neighbor_down", at(2), at(4)), ("b", "neighbor_down", at(4), at(9)), ("b", "zero_in_packets", at(9), None), ("unknown", "neighbor_down", at(3), None)]
    from fleetlens.operators.incidents import outage_timeline
    got = outage_timeline(spark.createDataFrame(rows, "router string, reason string, start_ts timestamp, end_ts timestamp")).orderBy("ts").collect()
    assert [tuple(r) for r in got] == [(at(2), 1, 0), (at(9), 0, 1)]
