"""Snapshot decoding and alert rules, against hand-made records and a plain-Python reading."""

import json
import math

import pandas as pd

from fleetlens.operators import snapshots as S
from fleetlens.sources.topics import RECORD_SCHEMA

NOW = "2026-03-09T00:00:00Z"


def _records(spark, values):
    rows = [("bgp-telemetry", 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _alerts(spark, values):
    good, bad = S.decode_snapshots(_records(spark, values), NOW)
    out = {r["offset"]: r for r in S.bgp_alerts(good, NOW).collect()}
    return out, bad


def test_alert_rules(spark):
    # Records made up for the test; the last one is deliberately not JSON.
    values = [
        json.dumps({"router": "r1", "timestamp": 1, "interfaces": [{"name": "e1", "in_packets": 0}],
                    "bgp_neighbors": [{"neighbor_ip": "a", "state": "IDLE"}]}),
        json.dumps({"router": "r1", "interfaces": [], "bgp_neighbors": None}),
        json.dumps({"router": "r1", "interfaces": [{"name": "e1", "in_packets": 5}],
                    "bgp_neighbors": [{"neighbor_ip": "a", "state": " established\t"}]}),
        json.dumps({"router": "r1", "interfaces": [{"name": "e1", "in_packets": 5}],
                    "bgp_neighbors": [{"neighbor_ip": "a", "state": None}]}),
        "not json",
    ]
    alerts, bad = _alerts(spark, values)
    assert alerts[0]["reason"] == "neighbor_down"
    assert alerts[1]["reason"] == "zero_in_packets"
    assert 2 not in alerts
    assert alerts[3]["reason"] == "neighbor_down"
    assert alerts[1]["alert_ts"] == NOW
    assert json.loads(alerts[1]["detail"]) == {"ts": None, "router": "r1", "interfaces": [], "bgp_neighbors": []}
    assert [r["offset"] for r in bad.collect()] == [4]


def test_lenient_lists_and_counters(spark):
    # A made-up record with alias names, a non-object item and single-quoted list text.
    values = [json.dumps({"router_name": "r2", "timestamp": "2024-01-01T00:00:03Z",
                          "interfaces": [{"in_packets": 0, "in-octets": 7, "name": "x"}, 5, {"ifname": "y", "in": "12.9"}],
                          "bgp_neighbors": "[{'ip':'a','state':'idle'}, 5]"})]
    good, _ = S.decode_snapshots(_records(spark, values), NOW)
    series = S.neighbor_series(good).collect()
    assert [(r["neighbor"], r["state"]) for r in series] == [("a", "IDLE")]
    ifs = S.interface_series(good).orderBy("item").collect()
    assert [(r["interface"], r["in_packets"]) for r in ifs] == [("x", 7), ("y", 12)]
    row = S.with_measures(good).collect()[0]
    assert row["total_in"] == 19 and row["router"] == "r2"


def test_event_times(spark):
    values = [json.dumps({"timestamp": 1704067203}), json.dumps({"timestamp": 1704067203000000000}),
              json.dumps({"timestamp": "2024-01-01T00:00:03Z"}), json.dumps({"timestamp": "junk"}),
              json.dumps({"ts": "1704067203", "timestamp": 5})]
    rows = {r["offset"]: r for r in S.event_times(_records(spark, values), NOW).collect()}
    instants = {rows[i]["ts_or_now"] for i in (0, 1, 2, 4)}
    assert len(instants) == 1
    assert rows[3]["ts_or_null"] is None and rows[3]["ts_or_now"] is not None
    assert rows[4]["raw"] == "1704067203"


def _py_items(field):
    if isinstance(field, list):
        items = field
    elif isinstance(field, str):
        try:
            p = json.loads(field)
        except ValueError:
            try:
                p = json.loads(field.replace("'", '"'))
            except ValueError:
                p = None
        items = p if isinstance(p, list) else [p] if isinstance(p, dict) else []
    else:
        items = []
    return [x for x in items if isinstance(x, dict)]


def _py_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def _py_first(item, names, falsy=("", "false", "0")):
    for n in names:
        t = _py_text(item.get(n))
        if t is not None and t not in falsy:
            return t
    return None


def _py_counter(item, names):
    t = _py_first(item, names)
    try:
        f = float(t)
        return int(f) if not (math.isnan(f) or math.isinf(f)) else 0
    except (TypeError, ValueError):
        return 0


def test_alerts_match_plain_python(spark, small_dir):
    recs = pd.read_parquet(f"{small_dir}/topic_records.parquet")
    recs = recs[recs.topic == "bgp-telemetry"]
    expected = {}
    for r in recs.itertuples():
        try:
            v = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if not isinstance(v, dict):
            continue
        ifs, nbs = _py_items(v.get("interfaces")), _py_items(v.get("bgp_neighbors"))
        total = sum(_py_counter(i, S.IN_COUNTER_ALIASES) for i in ifs)
        down = any((_py_first(n, S.NEIGHBOR_STATE_ALIASES, ("",)) or "").strip().upper() != "ESTABLISHED"
                   for n in nbs)
        if down or total == 0:
            expected[(r.partition, r.offset)] = "neighbor_down" if down else "zero_in_packets"
    good, _ = S.decode_snapshots(_records(spark, []).sparkSession.read.parquet(
        f"{small_dir}/topic_records.parquet").where("topic = 'bgp-telemetry'"), NOW)
    got = {(r["partition"], r["offset"]): r["reason"] for r in S.bgp_alerts(good, NOW).collect()}
    assert got == expected
