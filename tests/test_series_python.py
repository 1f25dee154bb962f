"""Neighbour and interface series, counter series and the state-event round trip against Python."""

import json
import math

import pytest
from fleetlens.operators import sessions as X
from fleetlens.operators import snapshots as S

NOW = "2026-03-09T00:00:00Z"


def _items(field):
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


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _first(item, names, falsy=("", "false", "0")):
    for n in names:
        t = _text(item.get(n))
        if t is not None and t not in falsy:
            return t
    return None


def _count(item, names):
    t = _first(item, names)
    try:
        f = float(t)
    except (TypeError, ValueError):
        return 0
    return 0 if math.isnan(f) or math.isinf(f) else int(f)


@pytest.fixture(scope="module")
def decoded(spark, small_dir):
    recs = spark.read.parquet(f"{small_dir}/topic_records.parquet").where("topic = 'bgp-telemetry'")
    good, _ = S.decode_snapshots(recs, NOW)
    return recs.toPandas(), good.persist()


def test_series(decoded):
    pdf, good = decoded
    nbs, ifs = set(), set()
    for r in pdf.itertuples():
        try:
            v = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if not isinstance(v, dict):
            continue
        for i, n in enumerate(_items(v.get("bgp_neighbors"))):
            addr, st = _first(n, S.NEIGHBOR_ADDRESS_ALIASES), _first(n, S.NEIGHBOR_STATE_ALIASES)
            st = st.strip().upper() if st is not None else None
            if addr and st:
                nbs.add((r.partition, r.offset, i, addr, st))
        for i, itf in enumerate(_items(v.get("interfaces"))):
            name = next((_text(itf[k]) for k in S.INTERFACE_NAME_ALIASES if _text(itf.get(k)) not in (None, "")),
                        None)
            if name is not None:
                ifs.add((r.partition, r.offset, i, name, _count(itf, S.IN_COUNTER_ALIASES),
                         _count(itf, S.OUT_COUNTER_ALIASES)))
    got_n = {(r["partition"], r["offset"], r["item"], r["neighbor"], r["state"])
             for r in S.neighbor_series(good).collect()}
    got_i = {(r["partition"], r["offset"], r["item"], r["interface"], r["in_packets"], r["out_packets"])
             for r in S.interface_series(good).collect()}
    assert got_n == nbs
    assert got_i == ifs


def test_counter_series_order(decoded):
    _, good = decoded
    ifs = S.interface_series(good)
    router = ifs.groupBy("router").count().orderBy("count", ascending=False).first()["router"]
    rows = X.counter_series(ifs, router).collect()
    want = sorted((r for r in ifs.collect() if r["router"] == router),
                  key=lambda r: (r["ts"], r["partition"], r["offset"], r["item"]))
    assert [r["seq"] for r in sorted(rows, key=lambda r: r["seq"])] == list(range(1, len(want) + 1))
    assert [(r["ts"], r["interface"], r["in_packets"]) for r in sorted(rows, key=lambda r: r["seq"])] == \
        [(r["ts"], r["interface"], r["in_packets"]) for r in want]
