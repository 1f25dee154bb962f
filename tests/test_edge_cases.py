"""Hand-made edge cases for paths, trees, diff and apply, VLAN rules, intents, bands and CPU."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlens.functions import paths as P
from fleetlens.operators import policy as Pol
from fleetlens.operators import sessions as X
from fleetlens.operators import updates as U
from fleetlens.operators import validation as V


def test_path_parse_and_render_round_trip(spark):
    df = spark.createDataFrame([("m:a/b[x=::/0][y=]/n:c",), ("/a[z=1][b=2]/c",), ("",)], "p string")
    rows = df.select(P.origin(F.col("p")).alias("o"), P.parse_path(F.col("p")).alias("e")) \
        .select("o", "e", P.render_path(F.col("e")).alias("r")).collect()
    assert rows[0]["o"] == "m"
    assert [e["name"] for e in rows[0]["e"]] == ["a", "b", "n:c"]
    assert rows[0]["e"][1]["key"] == {"x": "::/0", "y": ""}
    assert rows[1]["r"] == "a[b=2][z=1]/c"
    assert rows[2]["e"] == [] and rows[2]["r"] is None
    again = spark.createDataFrame([(rows[1]["r"],)], "p string") \
        .select(P.render_path(P.parse_path(F.col("p")))).collect()[0][0]
    assert again == rows[1]["r"]


def _leaves(spark, rows):
    return spark.createDataFrame(rows, "target string, path string, value string")


def test_vlan_rules(spark):
    rows = spark.createDataFrame(
        [(1, "sw", i, "Ethernet0/1", "desk port", "100", "access", vlan, None, True, False)
         for i, vlan in enumerate(["0", "1", "4094", "4095"])],
        "doc_id bigint, hostname string, position int, name string, description string, speed string, "
        "mode string, access_vlan string, trunked_vlan array<string>, has_access_vlan boolean, "
        "has_trunked_vlan boolean")
    got = [r["valid"] for r in V.validate_interfaces(rows).orderBy("position").collect()]
    assert got == [False, True, True, False]


def test_two_flows_one_rule(spark):
    # Made-up flows and addresses; an IPv6 and a null source never violate.
    flows = spark.createDataFrame([(1, "10.0.0.5 ", "10.9.9.9", 1, 1), (2, "10.0.0.6", "10.9.9.9", 1, 1),
                                   (3, "fe80::1", "10.9.9.9", 1, 1), (4, None, "10.9.9.9", 1, 1)],
                                  "flow_id bigint, src string, dst string, bytes bigint, packets bigint")
    intents = spark.createDataFrame([(7, "p", "10.0.0.0/24", "10.9.9.9")],
                                    "intent_id bigint, policy string, src_cidr string, dst_host string")
    checked = Pol.check_intents(flows, intents)
    assert {r["flow_id"]: r["violation"] for r in checked.collect()} == {1: True, 2: True, 3: False, 4: False}
    applied = spark.createDataFrame([("deny  ip 10.0.0.0/24 host 10.9.9.9",)], "rule string")
    rules = Pol.derive_acl_rules(checked, applied).collect()
    assert [(r["rule"], r["policies"]) for r in rules] == [("deny ip 10.0.0.0/24 host 10.9.9.9", ["p"])]


def test_bands(spark):
    def t(s):
        return dt.datetime(2026, 3, 2, 0, 0, s)

    rows = [("r", "n", t(0), 0, 0, 0, "ACTIVE"), ("r", "n", t(10), 0, 1, 0, "ACTIVE"),
            ("r", "n", t(20), 0, 2, 0, "CONNECT"), ("r", "n", t(30), 0, 3, 0, "ESTABLISHED")]
    df = spark.createDataFrame(rows, "router string, neighbor string, ts timestamp, partition int, "
                                     "offset bigint, item int, state string")
    bands = X.state_bands(df.where(F.col("state") != "CONNECT")).orderBy("start").collect()
    assert [(b["state"], b["start"], b["end"]) for b in bands] == [
        ("ACTIVE", t(0), t(30)), ("ESTABLISHED", t(30), t(31))]


def test_as_of_subtree_delete(spark):
    notes = spark.createDataFrame(
        [(1, "r", 1, 10, None, [("a/b/x", '{"uintVal":1}'), ("a/bc", '{"uintVal":2}')], None, None, False),
         (2, "r", 2, 20, None, None, ["a/b"], None, False)],
        "msg_id bigint, target string, seq bigint, timestamp bigint, prefix string, "
        "update array<struct<path:string,val:string>>, delete array<string>, atomic boolean, sync_response boolean")
    log, _ = U.flatten_notifications(notes)
    assert {r["path"] for r in U.state_as_of(log, 30).collect()} == {"a/bc"}


def test_sql_functions_match_typed_alerts(spark):
    from fleetlens.functions.sql import register_sql_functions
    from fleetlens.operators.snapshots import typed_snapshot_alerts
    register_sql_functions(spark)
    snaps = spark.createDataFrame(
        [("r1", dt.datetime(2026, 3, 2), [("e1", 0, 1)], [("a", "IDLE")]),
         ("r2", dt.datetime(2026, 3, 2), [], []),
         ("r3", dt.datetime(2026, 3, 2), [("e1", 5, 1)], [("a", " established\t")]),
         ("r4", dt.datetime(2026, 3, 2), [("e1", 5, 1)], [("a", None)])],
        "router string, ts timestamp, interfaces array<struct<name:string,in_packets:bigint,out_packets:bigint>>, "
        "bgp_neighbors array<struct<neighbor_ip:string,state:string>>")
    got = {r["router"]: r["reason"] for r in typed_snapshot_alerts(snaps).collect()}
    assert got == {"r1": "neighbor_down", "r2": "zero_in_packets", "r4": "neighbor_down"}
    snaps.createOrReplaceTempView("typed_snaps")
    sql = spark.sql("SELECT router, neighbor_down(bgp_neighbors) AS d, total_in_packets(interfaces) AS t, "
                    "make_detail(NULL, router, interfaces, bgp_neighbors) AS j FROM typed_snaps").collect()
    by = {r["router"]: r for r in sql}
    assert [by[k]["d"] for k in ("r1", "r2", "r3", "r4")] == [True, False, False, True]
    assert [by[k]["t"] for k in ("r1", "r2", "r3", "r4")] == [0, 0, 5, 5]
    assert json.loads(by["r2"]["j"]) == {"ts": None, "router": "r2", "interfaces": [], "bgp_neighbors": []}
