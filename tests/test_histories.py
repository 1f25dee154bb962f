"""Merged histories, get requests, hourly load, drift, enforcement and top talkers against plain-Python readings."""

import datetime as dt
import ipaddress
import json
import os
import re
from collections import defaultdict

import pandas as pd
import pytest
from fleetlens.plans import  policy, sessions, snapshots, updates


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_merged_history_and_flaps(spark, folder):
    timed = {(r.partition, r.offset) for r in snapshots.event_time_parse(spark, folder).where("ts_or_null is not null").collect()}
    rows = [(r.neighbor, r.ts, r.state, "snapshot") for r in snapshots.neighbor_series(spark, folder).collect() if (r.partition, r.offset) in timed]
    for source, job in (("update", updates.session_state_updates), ("event", updates.structured_state_events), ("message", updates.text_state_events),
                        ("poll", sessions.session_history_load), ("log", sessions.state_log_load)):
        rows += [(r.neighbor, r.ts, r.state, source) for r in job(spark, folder).collect() if source != "message" or r.mode == "search"]
    merged = defaultdict(set)
    for neighbor, ts, state, source in rows:
        neighbor, state = (neighbor or "").strip(), (state or "").strip().upper()
        if neighbor and state:
            merged[neighbor, ts, state].add(source)
    got = {(r.neighbor, r.ts, r.state): r.sources for r in sessions.session_history_merge(spark, folder).collect()}
    assert got == {k: sorted(v) for k, v in merged.items()} and len(got) > 100

    states = defaultdict(lambda: defaultdict(set))
    for neighbor, ts, state in merged:
        if state != "UNKNOWN":
            states[neighbor][ts].add(state)
    want = {}
    for neighbor, instants in states.items():
        up = [(ts, found == {"ESTABLISHED"}) for ts, found in sorted(instants.items())]
        drops = [ts for (_, a), (ts, b) in zip(up, up[1:]) if a and not b]
        want[neighbor] = (len(up), len(drops), sum(b and not a for (_, a), (_, b) in zip(up, up[1:])), drops[-1] if drops else None, up[-1][1])
    assert {r[0]: tuple(r[1:]) for r in sessions.neighbor_flap_report(spark, folder).collect()} == want


def _elements(path):
    text = re.sub(r"^/*(?:[^:/\[]+:)?", "", path)
    return [(re.match(r"[^\[]*", e)[0], dict(s.split("=", 1) for s in re.findall(r"\[([^\]]*)\]", e))) for e in re.findall(r"[^/\[\]]+(?:\[[^\]]*\])*", text)]


def test_get_requests(spark, folder):
    from fleetlens.operators import updates as U
    state = U.state_as_of(updates.full_log(spark, folder)).persist()
    leaves = state.collect()
    cases = [(updates.GET_PREFIX, updates.GET_PATHS, "state"), (None, ["/interfaces/interface[name=*]/state", "openconfig:interfaces", "*/interface", "nothing"], "all")]
    for prefix, paths, datatype in cases:
        want = set()
        for r in leaves:
            own = _elements(r.path)
            log_path = "".join("/" + n + ("[" + ",".join(f"{k}={v}" for k, v in sorted(keys.items())) + "]" if keys else "") for n, keys in own)
            for path in paths:
                asked = (_elements(prefix) if prefix else []) + _elements(path)
                fits = len(own) >= len(asked) and all(n in ("*", m) and all(k in has and v in ("*", has[k]) for k, v in keys.items()) for (n, keys), (m, has) in zip(asked, own))
                if fits and (datatype == "all" or datatype in [n for n, _ in own]):
                    want.add((path, r.target, r.path, log_path, r.value))
        got = [tuple(r) for r in U.answer_get(state, prefix, paths, datatype).collect()]
        assert len(got) == len(set(got)) and set(got) == want != set()


def test_enforced_rules(spark, folder):
    rules, flows = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("acl_rules", "flows"))
    want = {}
    for r in rules:
        m = re.fullmatch(r"\s*deny\s+ip\s+(\S+/\d+)\s+host\s+(\S+)\s*", r.rule, re.I)
        if not m:
            continue
        net, leaks = ipaddress.ip_network(m[1], strict=False), []
        for f in flows:
            try:
                inside = ipaddress.IPv4Address((f.src or "").strip(" ")) in net
            except ValueError:
                inside = False
            if inside and (f.exporter, f.dst) == (r.device, m[2]) and f.observed_at > r.applied_at:
                leaks.append(f)
        want[r.rule_id] = (r.device, r.rule, len(leaks), sum(f.bytes for f in leaks), len({f.src.strip(" ") for f in leaks}), max((f.observed_at for f in leaks), default=None))
    assert {r[0]: tuple(r[1:]) for r in policy.acl_enforcement_check(spark, folder).collect()} == want != {}


def test_top_talkers(spark, folder):
    sums, totals = defaultdict(lambda: [0, 0]), defaultdict(int)
    for f in spark.read.parquet(f"{folder}/flows.parquet").collect():
        hour, src = f.observed_at.replace(minute=0, second=0, microsecond=0), (f.src or "").strip().lower()
        totals[f.exporter, hour] += f.bytes
        if src:
            sums[f.exporter, hour, src][0] += f.bytes
            sums[f.exporter, hour, src][1] += 1
    want = []
    for key, total in totals.items():
        own = sorted((-b, src, n) for (e, h, src), (b, n) in sums.items() if (e, h) == key)[:3]
        want += [(*key, i + 1, src, -b, n, -b / total if total else None) for i, (b, src, n) in enumerate(own)]
    assert sorted(tuple(r) for r in policy.top_talkers_hourly(spark, folder, 3).collect()) == sorted(want) != []
