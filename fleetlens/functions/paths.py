"""Path text <-> keyed elements, as column expressions.

A path is ``origin:elem[k=v]/elem/...``. Key values may hold ``/``, ``:`` and ``=``,
so elements are found with a bracket-aware regular expression rather than a split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One element: a name without '/', '[' or ']' followed by any number of [selector]s.
_ELEMENT = r"[^/\[\]]+(?:\[[^\]]*\])*"
_SELECTOR = r"\[([^\]]*)\]"

ELEM_TYPE = "array<struct<name:string,key:map<string,string>>>"


def join_path(prefix: Column, path: Column) -> Column:
    """Prefix and entry path joined by '/', the entry's leading '/' dropped."""
    entry = F.regexp_replace(path, r"^/+", "")
    return F.when(prefix.isNull() | (prefix == ""), entry).otherwise(
        F.concat(F.regexp_replace(prefix, r"/+$", ""), F.lit("/"), entry))


def _raw_elements(text: Column) -> Column:
    return F.regexp_extract_all(F.regexp_replace(text, r"^/+", ""), F.lit(_ELEMENT), 0)


def _name_part(e: Column) -> Column:
    return F.substring_index(e, "[", 1)


def origin(text: Column) -> Column:
    """Text before the first ':' of the first element's name; null when it has none."""
    first = _name_part(F.try_element_at(_raw_elements(text), F.lit(1)))
    return F.when(F.instr(first, ":") > 0, F.substring_index(first, ":", 1))


def _element(e: Column, i: Column) -> Column:
    name = _name_part(e)
    name = F.when((i == 0) & (F.instr(name, ":") > 0),
                  F.substring(name, F.instr(name, ":") + 1, 1 << 30)).otherwise(name)
    sels = F.when(F.instr(e, "[") > 0, F.regexp_extract_all(e, F.lit(_SELECTOR), 1)).otherwise(F.array().cast("array<string>"))
    entries = F.transform(sels, lambda s: F.struct(
        F.substring_index(s, "=", 1).alias("key"),
        F.when(F.instr(s, "=") > 0, F.substring(s, F.instr(s, "=") + 1, 1 << 30)).otherwise(F.lit(""))
        .alias("value")))
    return F.struct(name.alias("name"), F.map_from_entries(entries).alias("key"))


def parse_path(text: Column) -> Column:
    """Path text to ``array<struct<name, key map>>``; an empty text gives ``[]``."""
    return F.transform(_raw_elements(F.coalesce(text, F.lit(""))), _element)


def render_element(e: Column) -> Column:
    keys = F.sort_array(F.map_entries(e["key"]))
    sels = F.transform(keys, lambda kv: F.concat(F.lit("["), kv["key"], F.lit("="), kv["value"], F.lit("]")))
    return F.when(F.size(e["key"]) == 0, e["name"]).otherwise(F.concat(e["name"], F.array_join(sels, "")))


def rendered_elements(elem: Column) -> Column:
    return F.transform(elem, render_element)


def render_path(elem: Column) -> Column:
    """Canonical text: keys sorted by name, no leading '/', no origin; null when empty."""
    return F.when(F.size(elem) > 0, F.array_join(rendered_elements(elem), "/"))


def render_log_path(elem: Column) -> Column:
    """Collector style: a leading '/' and each element's selectors in one bracket, as in ``/a/b[k=v,l=w]/c``."""
    def element(e: Column) -> Column:
        pairs = F.transform(F.array_sort(F.map_entries(e["key"])), lambda kv: F.concat(kv["key"], F.lit("="), kv["value"]))
        return F.concat(e["name"], F.when(F.size(pairs) > 0, F.concat(F.lit("["), F.array_join(pairs, ","), F.lit("]"))).otherwise(""))
    return F.concat(F.lit("/"), F.array_join(F.transform(elem, element), "/"))


def render_names(elem: Column) -> Column:
    """Element names alone joined by '/'."""
    return F.array_join(F.transform(elem, lambda e: e["name"]), "/")


def canonical(text: Column) -> Column:
    return render_path(parse_path(text))


def ancestor_paths(elem: Column) -> Column:
    """Canonical text of every leading part of a path: first the root, an empty text, last the path itself."""
    r = rendered_elements(elem)
    return F.transform(F.sequence(F.lit(0), F.size(r)),
                       lambda i: F.array_join(F.slice(r, 1, i), "/"))


def leading_paths(path: Column) -> Column:
    """``ancestor_paths`` from a path's canonical text; null stands for the root.

    Elements are parted at each '/' outside brackets. The mark put there cannot occur in
    canonical text, where no element starts with ']'.
    """
    marked = F.regexp_replace(path, r"\G((?:[^/\[]++|\[[^\]]*+\])*+)/", "$1]/]")
    parts = F.split(marked, r"\]/\]")
    leading = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.when(path.isNull(), F.array(F.lit(""))).otherwise(leading)


def last_key(elem: Column, name: str, key: str, default: str = "unknown") -> Column:
    """The ``key`` of the last element named ``name``; ``default`` when there is none."""
    hits = F.filter(elem, lambda e: e["name"] == name)
    last = F.try_element_at(hits, F.lit(-1))
    return F.coalesce(F.try_element_at(last["key"], F.lit(key)), F.lit(default))
