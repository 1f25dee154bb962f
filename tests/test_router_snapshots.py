"""The snapshot fold against a sequential plain-Python fold over the same update log."""

from collections import defaultdict

from fleetlens.operators import router_state as R
from fleetlens.operators import updates as U

EVERY = 5_000_000_000


def _under(path, ancestor):
    return path == ancestor or path.startswith(ancestor + "/")


def test_fold_matches_sequential_python(spark, small_dir):
    log, _ = U.flatten_notifications(spark.read.parquet(f"{small_dir}/gnmi_notifications.parquet"))
    log = log.persist()
    states = {(r["msg_id"], r["position"]): (r["neighbor"], r["state"])
              for r in U.session_state_updates(log).collect()}
    keys = {(r["msg_id"], r["position"]): (r["interface"], r["leaf"]) for r in U.path_keys(log).collect()}
    rows = sorted(U.log_rows(log).collect(), key=lambda r: (r["target"], r["ts_ns"], r["seq"], r["position"]))
    by_router = defaultdict(list)
    for r in rows:
        by_router[r["target"]].append(r)
    expected = {}
    for router, entries in by_router.items():
        nbs, ifs = {}, {}
        buckets = sorted({r["ts_ns"] // EVERY for r in entries})
        i = 0
        for b in buckets:
            while i < len(entries) and entries[i]["ts_ns"] < (b + 1) * EVERY:
                r = entries[i]
                k = (r["msg_id"], r["position"])
                if r["op"] == "delete":
                    nbs = {n: v for n, v in nbs.items() if not _under(v[1], r["path"])}
                    ifs = {n: v for n, v in ifs.items() if not _under(v[1], r["path"])}
                else:
                    if k in states:
                        nbs[states[k][0]] = (states[k][1], r["path"])
                    name, leaf = keys[k]
                    if leaf in ("in-octets", "out-octets") and name != "unknown":
                        try:
                            ifs[(name, leaf)] = (int(float(r["value"])), r["path"])
                        except (TypeError, ValueError):
                            ifs[(name, leaf)] = (None, r["path"])
                i += 1
            names = sorted({n for n, _ in ifs})
            expected[(router, b)] = (
                [(n, ifs.get((n, "in-octets"), (0,))[0] or 0, ifs.get((n, "out-octets"), (0,))[0] or 0)
                 for n in names],
                sorted((n, v[0]) for n, v in nbs.items()))
    got = {}
    for r in R.assemble_snapshots(log, EVERY).collect():
        b = int(r["ts"].timestamp() * 1_000_000) * 1000 // EVERY
        got[(r["router"], b)] = ([(i["name"], i["in_packets"], i["out_packets"]) for i in r["interfaces"]],
                                 [(n["neighbor_ip"], n["state"]) for n in r["bgp_neighbors"]])
    assert got.keys() == expected.keys()
    bad = [k for k in got if got[k] != expected[k]]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:2]]


def test_values_are_decoded_once_per_update(spark, small_dir):
    log, _ = U.flatten_notifications(spark.read.parquet(f"{small_dir}/gnmi_notifications.parquet"))
    decoded = [df._jdf.queryExecution().optimizedPlan().toString().count("digits") for df in (log, R.entity_events(log, EVERY))]
    assert 0 < decoded[1] <= decoded[0]
