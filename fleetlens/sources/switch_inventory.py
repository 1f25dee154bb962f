"""Switch inventory documents (JSON or NETCONF XML) to one row per interface entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json as J

INTERFACE_FIELDS = ["name", "description", "speed", "mode", "access-vlan"]
_XML_SCHEMA = ("struct<switch:struct<hostname:string,interface:array<struct<name:string,description:string,"
               "speed:string,mode:string,`access-vlan`:string,`trunked-vlan`:array<string>>>>>")


def _json_rows(docs: DataFrame) -> DataFrame:
    body = F.from_json("document", "struct<switch:struct<hostname:string,interface:array<string>>>")
    parsed = docs.select("doc_id", J.parse_strict(F.col("document")).alias("_v"), body.alias("_b"))
    ok = parsed.where(F.col("_v").isNotNull())
    items = ok.select("doc_id", F.col("_b.switch.hostname").alias("hostname"),
                      F.posexplode(F.col("_b.switch.interface")).alias("position", "_item"))
    m = F.from_json(F.col("_item"), "map<string,string>")
    return items.select(
        "doc_id", "hostname", F.col("position").cast("int"),
        *[F.try_element_at(m, F.lit(f)).alias(f.replace("-", "_")) for f in INTERFACE_FIELDS],
        F.from_json(F.try_element_at(m, F.lit("trunked-vlan")), "array<string>").alias("trunked_vlan"),
        F.coalesce(F.map_contains_key(m, F.lit("access-vlan")), F.lit(False)).alias("has_access_vlan"),
        F.coalesce(F.map_contains_key(m, F.lit("trunked-vlan")), F.lit(False)).alias("has_trunked_vlan"))


def _xml_body() -> Column:
    """The parsed XML document, whatever namespace prefixes its elements carry."""
    return F.from_xml(F.regexp_replace("document", r"(</?)[^\s<>/:!?]+:", "$1"), _XML_SCHEMA)


def _xml_rows(docs: DataFrame) -> DataFrame:
    parsed = docs.select("doc_id", _xml_body().alias("_b"))
    items = parsed.where(F.col("_b.switch").isNotNull()).select(
        "doc_id", F.col("_b.switch.hostname").alias("hostname"),
        F.posexplode(F.col("_b.switch.interface")).alias("position", "_i"))
    i = F.col("_i")
    return items.select(
        "doc_id", "hostname", F.col("position").cast("int"),
        *[i[f].alias(f.replace("-", "_")) for f in INTERFACE_FIELDS],
        i["trunked-vlan"].alias("trunked_vlan"),
        i["access-vlan"].isNotNull().alias("has_access_vlan"), i["trunked-vlan"].isNotNull().alias("has_trunked_vlan"))


def read_switch_inventory(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(interface rows, documents that do not parse)."""
    is_json = F.lower(F.col("format")) == "json"
    json_docs, xml_docs = docs.where(is_json), docs.where(~is_json)
    rows = _json_rows(json_docs).unionByName(_xml_rows(xml_docs))
    json_bad = J.parse_strict(F.col("document")).isNull()
    xml_bad = _xml_body()["switch"].isNull()
    bad = docs.where(F.when(is_json, json_bad).otherwise(xml_bad)).select("doc_id", "format")
    return rows, bad


def vlan_ok(text: Column) -> Column:
    n = F.when(F.regexp_like(text, F.lit(r"^[+-]?[0-9]+\z")), text.try_cast("bigint"))
    return F.coalesce(n.between(1, 4094), F.lit(False))


def read_switch_inventory_files(spark, path: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    """One document per file (``fmt`` json or xml) to (interface rows, unparsed documents)."""
    docs = spark.read.text(path, wholetext=True).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"), F.lit(fmt).alias("format"),
        F.col("value").alias("document"))
    return read_switch_inventory(docs)
