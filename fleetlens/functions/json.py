"""Lenient JSON expressions over Spark's VARIANT type.

Producers send loosely typed JSON: members under alias names, numbers as text,
lists as JSON text with single quotes, junk. These builders keep the decoding
in native Catalyst expressions (no Python per row) and never raise on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Texts that count as "absent" in an alias chain: the producer scripts pick the
#: first alias whose value is truthy, so empty, false and 0 fall through.
FALSY_TEXTS = ("", "false", "0")


def member_path(name: str) -> str:
    """Variant path of a top-level member; brackets allow names such as ``in-octets``."""
    return "$['" + name + "']"


def parse_strict(text: Column) -> Column:
    """Text to VARIANT; null when the text is not valid JSON. Of members that repeat a name the last one counts."""
    # Spark reads this when the expression is analysed, so a session made elsewhere gives the same rows.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def parse_lenient(text: Column) -> Column:
    """Text to VARIANT, retrying with single quotes turned into double quotes."""
    return F.coalesce(parse_strict(text), parse_strict(F.replace(text, F.lit("'"), F.lit('"'))))


def is_object_text(text: Column) -> Column:
    """True when JSON text (already known to parse) is an object."""
    return F.regexp_like(text, F.lit(r"^\s*\{"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for other types."""
    return F.try_variant_get(v, "$", "array<variant>")


def member(v: Column, name: str) -> Column:
    """A member as VARIANT (null when absent or when ``v`` is not an object)."""
    return F.try_variant_get(v, member_path(name), "variant")


def member_text(v: Column, name: str) -> Column:
    """A member as text: strings bare, numbers and booleans as written, containers as JSON."""
    return F.try_variant_get(v, member_path(name), "string")


def has_member(v: Column, name: str) -> Column:
    """True when the member exists, even with a JSON null value."""
    return F.coalesce(F.array_contains(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")),
                                       F.lit(name)), F.lit(False))


def first_truthy_text(v: Column, names: list[str]) -> Column:
    """Text of the first alias whose value is present and not empty, false or 0."""
    texts = [member_text(v, n) for n in names]
    return F.coalesce(*[F.when(~t.isin(*FALSY_TEXTS), t) for t in texts])


def first_nonempty_text(v: Column, names: list[str]) -> Column:
    """Text of the first alias whose value is present and not empty."""
    return F.coalesce(*[F.when(member_text(v, n) != F.lit(""), member_text(v, n)) for n in names])


def strip_ws(text: Column) -> Column:
    """Remove white space (spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def truncated_long(text: Column) -> Column:
    """Numeric text to a 64-bit integer truncated toward zero; null when not numeric."""
    # The decimal only tells numbers from other text: it would round 99.9999999999 up.
    numeric = text.try_cast("decimal(38,9)").isNotNull()
    # A double would round what stands before the point of a large fraction.
    whole = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\.[0-9]*\s*\z", 1).try_cast("bigint")
    return F.when(numeric, F.coalesce(text.try_cast("bigint"), whole, text.try_cast("double").try_cast("bigint")))


def _items_from_text(field: Column) -> Column:
    text = F.when(is_string(field), F.try_variant_get(field, "$", "string"))
    parsed = parse_lenient(text)
    return F.coalesce(as_array(parsed), F.when(is_object_text(text) & parsed.isNotNull(), F.array(parsed)))


def item_list_any(field: Column) -> Column:
    """A list-valued member as ``array<variant>``, every item kept.

    An array is taken as is; a string is parsed as JSON (single quotes accepted) and
    a lone object in it becomes a one-item list; anything else gives ``[]``. The array
    case is tried first, so the costlier type test only runs for other values.
    """
    return F.coalesce(as_array(field), _items_from_text(field), F.array().cast("array<variant>"))


def item_list(field: Column) -> Column:
    """``item_list_any`` restricted to items that are JSON objects."""
    return F.filter(item_list_any(field), is_object)


def text_item_list(text: Column) -> Column:
    """JSON text holding a list (or a lone object) as ``array<variant>`` of objects."""
    parsed = parse_lenient(text)
    items = F.coalesce(as_array(parsed),
                       F.when(is_object_text(text) & parsed.isNotNull(), F.array(parsed)),
                       F.array().cast("array<variant>"))
    return F.filter(items, is_object)


def json_texts(items: Column) -> Column:
    """``array<variant>`` to compact JSON texts."""
    return F.transform(items, lambda x: F.to_json(x))
