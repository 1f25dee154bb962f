"""Session windows, inventory structure and policy summaries against plain-Python readings."""

import datetime as dt
import ipaddress
from collections import defaultdict

import pandas as pd
import pytest

from fleetlens.operators import policy as Pol
from fleetlens.operators import sessions as X
from fleetlens.operators import snapshots as S
from fleetlens.operators import validation as V
from fleetlens.sources.switch_inventory import read_switch_inventory

NOW = "2026-03-09T00:00:00Z"


@pytest.fixture(scope="module")
def series(spark, small_dir):
    recs = spark.read.parquet(f"{small_dir}/topic_records.parquet").where("topic = 'bgp-telemetry'")
    good, _ = S.decode_snapshots(recs, NOW)
    return S.neighbor_series(good).persist()


def test_bands_durations_latest_last_n(series):
    rows = series.collect()
    by = defaultdict(list)
    for r in rows:
        by[(r["router"], r["neighbor"])].append(r)
    bands, latest, last3 = set(), {}, {}
    dur = defaultdict(lambda: [0, 0.0])
    for key, samples in by.items():
        samples.sort(key=lambda r: (r["ts"], r["partition"], r["offset"], r["item"]))
        latest[key] = (samples[-1]["state"], samples[-1]["ts"])
        last3[key] = [(i + 1, r["ts"], r["state"]) for i, r in enumerate(reversed(samples[-3:]))]
        coded = [r for r in samples if r["state"] in ("IDLE", "ACTIVE", "ESTABLISHED")]
        starts = [r for i, r in enumerate(coded) if i == 0 or coded[i - 1]["state"] != r["state"]]
        for i, r in enumerate(starts):
            end = starts[i + 1]["ts"] if i + 1 < len(starts) else coded[-1]["ts"] + dt.timedelta(seconds=1)
            bands.add((*key, r["state"], r["ts"], end))
            dur[(*key, r["state"])][0] += 1
            dur[(*key, r["state"])][1] += (end - r["ts"]).total_seconds()
    got = {tuple(r) for r in X.state_bands(S.code_states(series)).collect()}
    assert got == bands
    got_d = {(r["router"], r["neighbor"], r["state"]): (r["bands"], round(r["seconds"], 3))
             for r in X.state_durations(X.state_bands(S.code_states(series))).collect()}
    assert got_d == {k: (v[0], round(v[1], 3)) for k, v in dur.items()}
    got_l = {(r["router"], r["neighbor"]): (r["state"], r["ts"]) for r in X.latest_neighbor_states(series).collect()}
    assert got_l == latest
    got_n = defaultdict(list)
    for r in X.last_n_per_key(series, 3).collect():
        got_n[(r["router"], r["neighbor"])].append((r["rank"], r["ts"], r["state"]))
    assert {k: sorted(v) for k, v in got_n.items()} == last3


def test_structure_violations(spark, small_dir):
    rows, _ = read_switch_inventory(spark.read.parquet(f"{small_dir}/switch_documents.parquet"))
    data = rows.collect()
    want = set()
    seen = defaultdict(set)
    for r in sorted(data, key=lambda r: (r["doc_id"], r["position"])):
        if r["name"] is not None:
            if r["name"] in seen[r["doc_id"]]:
                want.add((r["doc_id"], r["position"], "duplicate_name", None))
            seen[r["doc_id"]].add(r["name"])
        vl = r["trunked_vlan"] or []
        for i, v in enumerate(vl):
            if v in vl[:i]:
                want.add((r["doc_id"], r["position"], "duplicate_trunk_vlan", v))
        if r["has_access_vlan"] and r["mode"] != "access":
            want.add((r["doc_id"], r["position"], "access_vlan_outside_access", None))
        if r["has_trunked_vlan"] and r["mode"] != "trunk":
            want.add((r["doc_id"], r["position"], "trunked_vlan_outside_trunk", None))
    got = [(r["doc_id"], r["position"], r["violation"], r["detail"]) for r in V.structure_violations(rows).collect()]
    assert set(got) == want
    n_dup = sum(1 for r in data for i, v in enumerate(r["trunked_vlan"] or []) if v in (r["trunked_vlan"] or [])[:i])
    assert sum(1 for g in got if g[2] == "duplicate_trunk_vlan") == n_dup


def test_policy_summaries(spark, small_dir):
    flows = pd.read_parquet(f"{small_dir}/flows.parquet")
    intents = pd.read_parquet(f"{small_dir}/intents.parquet")
    applied = set(pd.read_parquet(f"{small_dir}/acl_rules.parquet").rule)
    summary, rules = {}, defaultdict(set)
    for i in intents.itertuples():
        hit = flows[flows.dst == i.dst_host]
        viol = []
        for f in hit.itertuples():
            try:
                if ipaddress.IPv4Address((f.src or "").strip()) in ipaddress.ip_network(i.src_cidr, strict=False):
                    viol.append(f)
            except ValueError:
                pass
        summary[i.intent_id] = (len(hit), len(viol), len({v.src.strip() for v in viol}),
                                sum(v.bytes for v in viol), sum(v.packets for v in viol))
        if viol:
            rule = f"deny ip {i.src_cidr} host {i.dst_host}"
            if rule not in applied:
                rules[rule].add(i.policy)
    checked = Pol.check_intents(spark.read.parquet(f"{small_dir}/flows.parquet"),
                                spark.read.parquet(f"{small_dir}/intents.parquet"))
    got = {r["intent_id"]: (r["checked"], r["violations"], r["sources"], r["bytes"], r["packets"])
           for r in Pol.intent_summary(checked, spark.read.parquet(f"{small_dir}/intents.parquet")).collect()}
    assert got == summary
    got_rules = {r["rule"]: r["policies"] for r in
                 Pol.derive_acl_rules(checked, spark.read.parquet(f"{small_dir}/acl_rules.parquet")).collect()}
    assert got_rules == {k: sorted(v) for k, v in rules.items()}
