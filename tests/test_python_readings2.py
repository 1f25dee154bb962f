"""Event times, stored events, inventory reading, triage and capabilities against Python readings."""

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from fleetlens.sources.switch_inventory import read_switch_inventory

UTC = dt.timezone.utc


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _instant(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        if v > 10**12:
            return dt.datetime.fromtimestamp(int(v) // 1000 / 10**6, UTC) if isinstance(v, int) else None
        try:
            return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=v)
        except OverflowError:
            return None
    if isinstance(v, str):
        if re.fullmatch(r"[0-9]+", v):
            try:
                return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=int(v))
            except OverflowError:
                return None
        try:
            d = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
        except ValueError:
            return None
        return d.replace(tzinfo=UTC) if d.tzinfo is None else d.astimezone(UTC)
    return None


@pytest.fixture(scope="module")
def telemetry(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/topic_records.parquet").where("topic = 'bgp-telemetry'")


def _naive(d):
    return None if d is None else d.astimezone(UTC).replace(tzinfo=None)


def _local(tag):
    return tag.split("}")[-1]


def test_switch_read_against_element_tree(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/switch_documents.parquet")
    want = {}
    for d in docs.itertuples():
        if d.format != "xml":
            continue
        try:
            root = ET.fromstring(d.document.encode())
        except ET.ParseError:
            continue
        sw = next((e for e in root.iter() if _local(e.tag) == "switch"), None)
        if sw is None:
            continue
        for i, itf in enumerate(e for e in sw if _local(e.tag) == "interface"):
            kids = {}
            for c in itf:
                kids.setdefault(_local(c.tag), []).append(c.text)
            want[(d.doc_id, i)] = ((kids.get("name") or [None])[0], (kids.get("mode") or [None])[0],
                                   kids.get("trunked-vlan"))
    rows, _ = read_switch_inventory(spark.read.parquet(f"{small_dir}/switch_documents.parquet").where(
        "format = 'xml'"))
    got = {(r["doc_id"], r["position"]): (r["name"], r["mode"], r["trunked_vlan"]) for r in rows.collect()}
    assert got == want
