"""Matches of patterns in whole texts with their places, by column expressions alone."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once; inside lambdas Spark would repeat it at every mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(lengths: Column, piece: int = 256) -> Column:
    """Running sums of an array, in pieces, so that a text with very many matches stays cheap."""
    nothing = F.array().cast("array<int>")

    def sums(values: Column) -> Column:
        return F.aggregate(values, nothing, lambda done, n: F.array_append(done, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + n))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(piece))
    last = lambda part: F.coalesce(F.get(part, F.size(part) - 1), F.lit(0))
    shift = lambda pieces, ends: F.flatten(F.transform(pieces, lambda part, i: once(F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda before: F.transform(part, lambda n: n + before))))
    return once(F.transform(starts, lambda at: sums(F.slice(lengths, at, piece))), lambda pieces: once(sums(F.transform(pieces, last)), lambda ends: shift(pieces, ends)))


def find_all(text: Column, pattern: str, hints: Sequence[str] = ()) -> Column:
    """All matches of ``pattern`` from left to right: start, end (code points), value, and what stands before.

    ``hints`` are plain pieces of text of which every match holds one; they spare most texts the search.
    Null if nothing matches.
    """
    seen = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
        lambda gap, value: F.struct((F.length(gap) + F.length(value)).alias("n"), value.alias("value"), F.right(gap, F.lit(24)).alias("before"))))
    placed = once(seen, lambda found: F.zip_with(found, once(F.transform(found, lambda m: m["n"]), lambda n: _running(n)), lambda m, end: F.struct(
        (end - F.length(m["value"])).alias("start"), end.alias("end"), m["value"].alias("value"), m["before"].alias("before"))))
    possible = reduce(Column.__or__, (text.contains(hint) for hint in hints), F.lit(not hints))
    return F.when(possible & text.rlike(pattern), placed)
