"""The update log against a plain-Python flattening of the notifications table."""

import json
import re

import pandas as pd

from fleetlens.operators import updates as U

_ELEMENT = re.compile(r"[^/\[\]]+(?:\[[^\]]*\])*")


def _canonical(text):
    elems = _ELEMENT.findall(text.lstrip("/"))
    out = []
    for i, e in enumerate(elems):
        name = re.match(r"^[^\[]*", e).group(0)
        if i == 0 and ":" in name:
            name = name.split(":", 1)[1]
        keys = sorted(s.partition("=")[::2] for s in re.findall(r"\[([^\]]*)\]", e))
        out.append(name + "".join(f"[{k}={v}]" for k, v in keys))
    return "/".join(out) if out else None


def _value(val):
    try:
        m = json.loads(val)
    except (TypeError, ValueError):
        return "bad", None
    if not isinstance(m, dict) or len(m) != 1:
        return "bad", None
    (t, v), = m.items()
    if v is None:
        return t, None
    if isinstance(v, bool):
        return t, "true" if v else "false"
    if isinstance(v, str):
        return t, v or None
    if isinstance(v, (dict, list)):
        return t, json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return t, str(v) if isinstance(v, int) else json.dumps(v)


def test_update_log_matches_plain_python(spark, small_dir):
    notes = pd.read_parquet(f"{small_dir}/gnmi_notifications.parquet").drop_duplicates("msg_id")
    expected = {}
    for r in notes.itertuples():
        if r.sync_response:
            continue
        ups = list(r.update) if r.update is not None else []
        dels = list(r.delete) if r.delete is not None else []
        entries = [("update", u["path"], u["val"]) for u in ups] + [("delete", d, None) for d in dels]
        for pos, (op, path, val) in enumerate(entries):
            entry = re.sub(r"^/+", "", path)
            full = entry if not r.prefix else r.prefix.rstrip("/") + "/" + entry
            vt, v = _value(val) if op == "update" else (None, None)
            if vt == "bad":
                continue
            expected[(r.msg_id, pos)] = (op, _canonical(full), vt, v)
    log, _ = U.flatten_notifications(spark.read.parquet(f"{small_dir}/gnmi_notifications.parquet"))
    got = {(r["msg_id"], r["position"]): (r["op"], r["path"], r["value_type"], r["value"])
           for r in U.log_rows(log).collect()}
    assert got.keys() == expected.keys()
    mismatched = [k for k in got if got[k] != expected[k]]
    assert not mismatched, [(got[k], expected[k]) for k in mismatched[:3]]
