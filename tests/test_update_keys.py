"""Path keys, session states and neighbour fields against plain-Python readings."""

import json
import re

import pytest

from fleetlens.operators import updates as U

_ELEMENT = re.compile(r"[^/\[\]]+(?:\[[^\]]*\])*")


def _elements(path):
    out = []
    for e in _ELEMENT.findall(path or ""):
        name = re.match(r"^[^\[]*", e).group(0)
        keys = dict(s.partition("=")[::2] for s in re.findall(r"\[([^\]]*)\]", e))
        out.append((name, keys))
    return out


def _members(value):
    try:
        v = json.loads(value)
    except (TypeError, ValueError):
        return None
    return list(v.items()) if isinstance(v, dict) else None


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return None
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def log(spark, small_dir):
    full, _ = U.flatten_notifications(spark.read.parquet(f"{small_dir}/gnmi_notifications.parquet"))
    return full.persist()


def test_keys_states_fields(log):
    rows = log.collect()
    keys, states, fields = {}, {}, set()
    for r in rows:
        el = _elements(r["path"])
        nbs = [k for n, k in el if n == "neighbor"]
        ifs = [k for n, k in el if n == "interface"]
        nb = nbs[-1].get("neighbor-address", "unknown") if nbs else "unknown"
        itf = ifs[-1].get("name", "unknown") if ifs else "unknown"
        leaf = el[-1][0] if el else None
        keys[(r["msg_id"], r["position"])] = (nb, itf, leaf)
        if r["op"] != "update":
            continue
        members = _members(r["value"]) if r["value"] else None
        if nb != "unknown":
            state = r["value"] if leaf == "session-state" else next(
                (v for k, v in (members or []) if re.fullmatch(r"([^:]+:)?session-state", k)), None)
            if state is not None:
                states[(r["msg_id"], r["position"])] = (nb, str(state).upper())
        idx = [i for i, (n, k) in enumerate(el) if n == "neighbor" and "neighbor-address" in k]
        if idx:
            i = idx[-1]
            base = "/".join(n for n, _ in el[i + 1:])
            addr = el[i][1]["neighbor-address"]
            if members is None:
                if r["value"] and base:
                    fields.add((r["msg_id"], r["position"], addr, base, r["value"]))
            else:
                for k, v in members:
                    f = re.sub(r"^[^:]*:", "", k)
                    f = f if not base else base + "/" + f
                    t = _text(v)
                    if t:
                        fields.add((r["msg_id"], r["position"], addr, f, t))
    got = {(r["msg_id"], r["position"]): (r["neighbor"], r["interface"], r["leaf"]) for r in U.path_keys(log).collect()}
    assert got == keys
    got_s = {(r["msg_id"], r["position"]): (r["neighbor"], r["state"]) for r in U.session_state_updates(log).collect()}
    assert got_s == states
    got_f = {(r["msg_id"], r["position"], r["neighbor"], r["field"], r["value"]) for r in U.neighbor_fields(log).collect()}
    assert got_f == fields
