"""File readers and writers: state logs, JSON records, CSV round trip, captures, inventories."""

import datetime as dt
from fleetlens.sources import files
from fleetlens.sources.switch_inventory import read_switch_inventory_files
from fleetlens.sources.topics import RECORD_SCHEMA


def test_state_log_files(spark, tmp_path):
    # A made-up log with deliberately malformed lines.
    (tmp_path / "bgp_status.log").write_text(
        "2026-03-02 10:00:00.123456 | 10.0.0.1 | idle\n2026-03-02 10:00:01|10.0.0.2|ESTABLISHED  \n"
        "free text\n2026-03-02 10:00:0 | x | y\n\n")
    rows = files.read_state_log(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["neighbor"], r["state"]) for r in rows] == [(1, "10.0.0.1", "IDLE"),
                                                                         (2, "10.0.0.2", "ESTABLISHED")]
    assert rows[0]["ts"] == dt.datetime(2026, 3, 2, 10, 0, 0, 123456)


def test_json_records_and_csv_round_trip(spark, tmp_path):
    # Made-up records; "junk" and a bare array are deliberately not JSON objects.
    recs = spark.createDataFrame([("t", 0, 0, None, None, '{"a":1,"c":true}'), ("t", 0, 1, None, None, "junk"),
                                  ("t", 0, 2, None, None, "[1]")], RECORD_SCHEMA)
    good, bad = files.decode_json_records(recs, "a int, b string")
    assert [(r["a"], r["b"]) for r in good.collect()] == [(1, None)]
    assert sorted(r["offset"] for r in bad.collect()) == [1, 2]
    out = str(tmp_path / "csv")
    files.write_csv_table(good.select("offset", "a"), out)
    back = files.read_csv_table(spark, out, "offset bigint, a int").collect()
    assert [(r["offset"], r["a"]) for r in back] == [(0, 1)]


def test_inventory_files(spark, tmp_path):
    (tmp_path / "sw.xml").write_text(
        '<?xml version="1.0"?><data xmlns="urn:x"><switch><hostname>sw-1</hostname>'
        "<interface><name>Ethernet0/1</name><mode>trunk</mode><trunked-vlan>11</trunked-vlan>"
        "<trunked-vlan>12</trunked-vlan></interface></switch></data>")
    rows, bad = read_switch_inventory_files(spark, str(tmp_path), "xml")
    r = rows.collect()[0]
    assert (r["hostname"], r["name"], r["trunked_vlan"], r["has_access_vlan"]) == ("sw-1", "Ethernet0/1",
                                                                                  ["11", "12"], False)
    assert bad.count() == 0


def test_session_history_csv_round_trip(spark, small_dir, tmp_path):
    from fleetlens.operators import sessions as X
    history = X.session_history(spark.read.parquet(f"{small_dir}/session_polls.parquet"))
    out = str(tmp_path / "history")
    X.write_state_csv(history, out)
    X.write_state_csv(history, out)
    back = X.read_state_csv(spark, out)
    want = sorted((r["ts"], r["neighbor"], r["state"]) for r in history.collect())
    got = sorted((r["ts"], r["neighbor"], r["state"]) for r in back.collect())
    assert got == want
