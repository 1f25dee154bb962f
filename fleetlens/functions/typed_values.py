"""Typed values that devices send besides plain scalars, as column expressions.

A leaf-list is ``{"element": [{"stringVal": "tcp"}, {"uintVal": 443}]}``, a decimal is
``{"digits": 12, "precision": 3}`` (0.012), and some devices send 32-bit floats as four bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Members of a typed value that hold text; all others hold numbers or booleans.
TEXT_MEMBERS = ["stringVal", "asciiVal", "bytesVal"]


def leaf_list(body: Column) -> Column:
    """The elements of a leaf-list as a JSON array: text quoted, numbers and booleans bare even if sent as text."""
    elements = F.from_json(body, "struct<element:array<map<string,string>>>")["element"]

    def rendered(element: Column) -> Column:
        value = F.try_element_at(F.map_values(element), F.lit(1))
        quoted = F.to_json(F.array(value))
        is_text = F.try_element_at(F.map_keys(element), F.lit(1)).isin(*TEXT_MEMBERS)
        return F.coalesce(F.when(is_text, F.substring(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(value), F.lit("null"))

    return F.concat(F.lit("["), F.array_join(F.transform(elements, rendered), ","), F.lit("]"))


def decimal_text(digits: Column, precision: Column) -> Column:
    """``digits`` / 10 ** ``precision`` exactly: always ``precision`` digits after the point and one or more before it."""
    text = digits.cast("string")
    plain = F.regexp_replace(text, "^-", "")
    padded = F.lpad(plain, F.greatest(F.length(plain), precision + 1), F.lit("0"))
    whole = F.left(padded, F.length(padded) - precision)
    sign = F.when(F.startswith(text, F.lit("-")), "-").otherwise("")
    return F.concat(sign, whole, F.when(precision > 0, F.concat(F.lit("."), F.right(padded, precision))).otherwise(""))


def decimal_value(body: Column) -> Column:
    """A decimal's JSON as exact plain text."""
    parts = F.from_json(body, "struct<digits:string,precision:int>")
    return decimal_text(parts["digits"], F.coalesce(parts["precision"], F.lit(0)))


def float32(data: Column) -> Column:
    """The number in four bytes, a big-endian IEEE 754 float, as a double; null for any other length."""
    bits = F.when(F.length(data) == 4, F.conv(F.hex(data), 16, 10).cast("bigint"))
    exponent, fraction = F.shiftright(bits, 23).bitwiseAND(F.lit(255)), bits.bitwiseAND(F.lit((1 << 23) - 1))
    size = F.when(exponent == 0, fraction * F.lit(2.0**-149)) \
        .when(exponent == 255, F.when(fraction == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))) \
        .otherwise((fraction + (1 << 23)) * F.pow(F.lit(2.0), exponent - 150))
    return F.when(bits >= 1 << 31, -size).otherwise(size)
