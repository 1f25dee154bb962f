"""Removing long strings that start earlier in the corpus, by suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import table
from fleetlens.llm.repeats import Windows, covered, repeated_windows, with_runs

_UNITS = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte of all texts, and how many bytes each text has."""
    return _UNITS[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)], pc.binary_length(texts).to_numpy()


def suffix_array(text: Sequence[int]) -> list[int]:
    """The suffixes of ``text``, values of 0 or more, in order.

    Suffixes are ranked by their first values, then by twice as many in each turn, as the rank of
    what follows is known from the turn before. Only those that still share a rank are sorted again.
    """
    rank = np.unique(np.asarray(text), return_inverse=True)[1].astype(np.int64)
    order = np.argsort(rank, kind="stable")
    rank = np.searchsorted(rank[order], rank)
    places, known = np.arange(len(order)), 1
    while len(places):
        suffixes = order[places]
        after = np.zeros(len(places), np.int64)
        more = suffixes + known < len(rank)
        after[more] = rank[suffixes[more] + known] + 1
        pairs = rank[suffixes] << 32 | after
        turn = np.argsort(pairs)
        suffixes, pairs = suffixes[turn], pairs[turn]
        order[places] = suffixes
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = pairs[1:] != pairs[:-1]
        rank[suffixes] = places[np.maximum.accumulate(np.where(new[:-1], np.arange(len(places)), 0))]
        places, known = places[~(new[:-1] & new[1:])], 2 * known
    return order.tolist()


def _shared(parts: Sequence[bytes]) -> int:
    """How many first bytes all parts share."""
    low, high = min(parts), max(parts)
    size = min(len(low), len(high))
    return size - ((int.from_bytes(low[:size]) ^ int.from_bytes(high[:size])).bit_length() + 7) // 8


def earlier_windows(contents: list[bytes], places: list[tuple], cores: list[int], keys: list[int], length: int, core: int) -> list[list[tuple[int, int]]]:
    """For each content, its windows that start earlier in another one, as runs (start, count).

    ``places`` has (has an id, doc_id, hash, start) of each content, which orders their windows.
    Contents under one key, which come together, share ``core`` bytes, from ``cores`` on, that lie in
    each of their windows, and equal windows hold them at the same place. So these bytes, with all that
    these contents also share on both sides, are one sign of their own in the text whose suffix array
    makes equal windows neighbours.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in contents]
    parts, around, rank, end = [], [], [0] * len(contents), chr(0x100)
    for number, (_, group) in enumerate(groupby(range(len(contents)), key=keys.__getitem__)):
        group = list(group)
        lefts, rights = [contents[i][:cores[i]] for i in group], [contents[i][cores[i] + core:] for i in group]
        before, after = _shared([left[::-1] for left in lefts]), _shared(rights)
        # Windows that hold nothing but what all share, by how far left of the core they begin, from ``least`` on.
        least = max(0, length - core - after)
        order = sorted(group, key=lambda i: (places[i][0], places[i][1] or 0, places[i][2], places[i][3] + cores[i]))
        for place, i in enumerate(order):
            rank[i] = place
            if place and least <= before:
                found[i].append((cores[i] - before, before - least + 1))
        for i, left, right in zip(group, lefts, rights, strict=True):
            part = left[:len(left) - before].decode("latin-1") + chr(0x101 + number) + right[after:].decode("latin-1") + end
            parts.append(part)
            around.append((before, after, least))
    text = "".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    owner = np.repeat(np.arange(len(contents)), sizes)
    # How far right of each place its content's sign stands, and whether a whole window that holds the sign begins there.
    left_of_sign = np.array([at - before for at, (before, *_) in zip(cores, around, strict=True)], np.int64)
    ahead = left_of_sign[owner] - np.arange(len(text)) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    begins = (ahead == 0) | (ahead > 0) & (left_of_sign[owner] - ahead + length <= np.fromiter(map(len, contents), np.int64, len(contents))[owner])
    same: dict[tuple[int, int], tuple[str, list[int]]] = {}

    def report(left: int, group: list[int]) -> None:
        if len(group) > 1:
            first = min(group, key=rank.__getitem__)
            for i in group:
                if i != first:
                    found[i].append((cores[i] - left, 1))

    suffixes = np.array(suffix_array(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)), np.int64)
    suffixes = suffixes[begins[suffixes]]
    for at, i, right in zip(suffixes.tolist(), owner[suffixes].tolist(), ahead[suffixes].tolist(), strict=True):
        before, after, least = around[i]
        for left in (right + before,) if right else range(min(before + 1, least)):
            if cores[i] - left + length > len(contents[i]):
                continue
            window = text[at:at + right + 1 + max(0, length - core - left - after)]
            known = same.get((keys[i], left))
            if known and known[0] == window:
                known[1].append(i)
            else:
                if known:
                    report(left, known[1])
                same[keys[i], left] = window, [i]
    for (_, left), (_, group) in same.items():
        report(left, group)
    return found


def drop_earlier_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the same one. Strings
    may overlap, never cross documents, and are judged on the input, not on what is left.

    Null texts count as empty; texts shorter than ``length`` lose nothing. Rows that repeat id and
    text share their result; a null doc_id comes first. Other columns are ignored; an empty table
    gives no rows. Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    windows = Windows(_bytes, lambda text: lambda a, b: text[a:b], length, max(1, length * 32 // 100), max(1, length * 34 // 100))
    runs = repeated_windows(docs, windows, lambda contents, places, cores, keys: earlier_windows(contents, places, cores, keys, length, windows.core), keep_first=True)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), covered(batch.column("runs"), length), strict=True):
                text, kept, at = text.as_py(), hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(text[at:start])
                    at = end
                kept.update(text[at:])
                out.append((len(text), sum(b - a for a, b in spans), len(spans), kept.hexdigest()))
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                                             ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = with_runs(docs, runs)
    schema = f"doc {joined.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return joined.mapInArrow(drop, schema).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def unique_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the strings of 100 bytes that start earlier."""
    return drop_earlier_strings(table(spark, data_dir, "documents"))
