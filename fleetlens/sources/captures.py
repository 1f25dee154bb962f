"""Subscription captures saved as text, in the two dialects that capture tools write.

``array`` is one JSON array of ``{"source", "timestamp", "updates": [{"Path", "values"}]}``.
``objects`` is one object ``{"path", "val"}`` per update, written back to back without commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import paths as P

_ARRAY = "array<struct<source:string,timestamp:bigint,updates:array<struct<Path:string,values:map<string,string>>>>>"
_OBJECTS = "array<struct<path:struct<elem:array<struct<name:string,key:map<string,string>>>>,val:struct<Value:map<string,string>>>>"
#: Everything from the last boundary up to the next ``}{`` that is not inside a string.
_UP_TO_NEXT_OBJECT = r'\G((?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?!\s*+\{))*+)\}\s*+\{'


def as_json_array(text: Column) -> Column:
    """JSON objects written back to back as one JSON array.

    In valid JSON a closing brace is followed by an opening one only between two such objects,
    so only strings need care, whatever the depth.
    """
    return F.concat(F.lit("["), F.regexp_replace(text, rf"(?s){_UP_TO_NEXT_OBJECT}", "$1},{"), F.lit("]"))


def read_saved_captures(texts: DataFrame) -> DataFrame:
    """Rows of ``dialect, msg_id, body`` to one row per saved update, in the order of the text.

    ``objects`` texts name neither device nor time, so both are null. Bodies that are not of their
    dialect give no rows. Returns dialect, msg_id, n, target, ts_ns, path (canonical) and value as text.
    """
    value = F.try_element_at(F.map_values(F.col("u.values")), F.lit(1))
    arrays = texts.where(F.col("dialect") == "array").select("dialect", "msg_id", F.explode(F.from_json("body", _ARRAY)).alias("m")) \
        .select("dialect", "msg_id", F.posexplode("m.updates").alias("n", "u"), F.col("m.source").alias("target"), F.col("m.timestamp").alias("ts_ns")) \
        .select("dialect", "msg_id", "n", "target", "ts_ns", P.canonical(F.col("u.Path")).alias("path"), value.alias("value"))
    value = F.try_element_at(F.map_values(F.col("u.val.Value")), F.lit(1))
    elem = F.transform("u.path.elem", lambda e: F.struct(e["name"].alias("name"), F.coalesce(e["key"], F.create_map().cast("map<string,string>")).alias("key")))
    objects = texts.where(F.col("dialect") == "objects").select("dialect", "msg_id", F.posexplode(F.from_json(as_json_array(F.col("body")), _OBJECTS)).alias("n", "u")) \
        .select("dialect", "msg_id", "n", F.lit(None).cast("string").alias("target"), F.lit(None).cast("bigint").alias("ts_ns"), P.render_path(elem).alias("path"), value.alias("value"))
    return arrays.unionByName(objects)
