"""Typed values and saved captures; all values are made up."""

import json
import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.functions import typed_values as V
from fleetlens.operators.updates import flatten_notifications
from fleetlens.sources.captures import as_json_array, read_saved_captures


def test_floats_from_four_bytes(spark):
    pick = random.Random(1)
    data = [struct.pack(">I", n) for n in (0, 1, 1 << 31, 0x7F7FFFFF, 0x7F800000, 0xFF800000, 0x7FC00000, 0x00800000, 0x807FFFFF, *(pick.getrandbits(32) for _ in range(300)))]
    got = spark.createDataFrame([(i, bytearray(d)) for i, d in enumerate([*data, b"", b"abc"])], "i int, d binary").orderBy("i").select(V.float32(F.col("d"))).collect()
    for raw, (value,) in zip(data, got):
        want = struct.unpack(">f", raw)[0]
        assert value == want or math.isnan(want) and math.isnan(value), raw
    assert [r[0] for r in got[-2:]] == [None, None]


def test_decimals_keep_every_digit(spark):
    rows = [(d, p) for d in (0, 12, -5000, -7, 2**63 - 1, -2**63, 100) for p in (0, 1, 3, 18)]
    got = spark.createDataFrame(rows, "d long, p int").select("d", "p", V.decimal_text(F.col("d"), F.col("p")).alias("t")).collect()
    assert [r.t for r in got] == [f"{Decimal(d).scaleb(-p):.{p}f}".replace("-0.000", "-0.000") for d, p in rows]


def test_the_update_log_reads_lists_and_decimals(spark):
    texts = ['é "q" \\ \n', "", "10", " padded "]
    values = [{"leaflistVal": {"element": [{"stringVal": t} for t in texts] + [{"uintVal": "7"}, {"intVal": -3}, {"boolVal": True}]}}, {"leaflistVal": {"element": []}},
              {"decimalVal": {"digits": 12, "precision": 3}}]
    notes = spark.createDataFrame([(1, "t", 1, 0, None, [(f"p{i}", json.dumps(v)) for i, v in enumerate(values)], None, False)],
                                  "msg_id long, target string, seq long, timestamp long, prefix string, `update` array<struct<path:string,val:string>>, `delete` array<string>, sync_response boolean")
    got = [r.value for r in flatten_notifications(notes)[0].orderBy("position").collect()]
    assert json.loads(got[0]) == [*texts, 7, -3, True] and got[1:] == ["[]", "0.012"]


def test_objects_written_back_to_back(spark):
    objects = [{"a": "}{", "b": {"c": [{"d": 1}, {}]}}, {}, {"e": 'quote " and \\'}, {"f": "}\n{"}, {"g": {"h": "\\\"} {"}}]
    for gap in ("", " ", "\n\r\t"):
        text = gap.join(json.dumps(o, ensure_ascii=False) for o in objects * 300)
        got = spark.createDataFrame([(text,), ("",), ('{"a":1}',)], "t string").select(as_json_array(F.col("t"))).collect()
        assert json.loads(got[0][0]) == objects * 300
        assert [r[0] for r in got[1:]] == ["[]", '[{"a":1}]']


def test_saved_captures_of_both_dialects(spark):
    array = [{"source": "r1", "timestamp": 5, "updates": [{"Path": "/b[y=2][x=1]/c", "values": {"b/c": "v"}}, {"Path": "d", "values": {"d": {"k": [1, 2]}}}]}]
    objects = [{"path": {"elem": [{"name": "b", "key": {"y": "2", "x": "}{"}}, {"name": "c"}]}, "val": {"Value": {"UintVal": 7}}}, {"path": {"elem": [{"name": "d"}]}, "val": {"Value": {"StringVal": None}}}]
    texts = spark.createDataFrame([("array", 1, json.dumps(array)), ("objects", 2, "".join(map(json.dumps, objects))), ("array", 3, "junk"), ("objects", 4, None)], "dialect string, msg_id long, body string")
    assert [tuple(r) for r in read_saved_captures(texts).orderBy("msg_id", "n").collect()] == [
        ("array", 1, 0, "r1", 5, "b[x=1][y=2]/c", "v"), ("array", 1, 1, "r1", 5, "d", '{"k":[1,2]}'),
        ("objects", 2, 0, None, None, "b[x=}{][y=2]/c", "7"), ("objects", 2, 1, None, None, "d", None)]
