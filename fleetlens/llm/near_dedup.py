"""Near duplicates of texts: SimHash fingerprints, compared bit-sliced."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table, whole_groups
from fleetlens.llm.components import connected_components

#: Shingles hashed and voted on at once, which bounds the memory for a very long text.
_PIECE = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[: len(words) - shingle]] if len(words) > shingle else [0]
    ends = ends[shingle - 1:] or ends[-1:]
    votes = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _PIECE):
        hashes = [hashed(joined[a:b - 1], 42) for a, b in zip(starts[at:at + _PIECE], ends[at:at + _PIECE], strict=True)]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the SimHash ``print`` of each text's word shingles, A-Z lower-cased; 0 without words."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(prints, f"doc_id {kind}, print long")


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of one group that differ in at most ``radius`` bits.

    ``groups`` is sorted. Bit k of 64 neighbouring fingerprints shares one machine word
    (plane k), so one XOR compares 64 fingerprints with those ``lag`` rows further on.
    Carry-save counters add up the differing bits and start so high that they overflow
    at radius + 1; words in which every pair has overflowed are abandoned.
    """
    rows = len(prints)
    words = -(-rows // 64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pack = lambda flags: np.packbits(np.pad(flags, ((0, 0), (0, words * 64 + 128 - flags.shape[1]))), axis=1, bitorder="little").view("<u8")
    planes = pack(np.ascontiguousarray(bits.T))
    width = radius.bit_length()
    for lag in range(1, rows):
        same = groups[:-lag] == groups[lag:]
        if not same.any():
            return
        left = pack(same[None])[0]
        at = np.flatnonzero(left)
        left, skip, turn = left[at], lag // 64, np.uint64(lag % 64)

        def differ(k: int) -> np.ndarray:
            other = planes[k, np.minimum(at + skip, words)] >> turn
            if turn:
                other = other | planes[k, np.minimum(at + skip + 1, words + 1)] << (np.uint64(64) - turn)
            return planes[k, at] ^ other

        counters = [np.full(len(at), -(((1 << width) - 1 - radius) >> k & 1) & 0xFFFFFFFFFFFFFFFF, np.uint64) for k in range(width)]
        for k in range(0, 64, 2):
            x, y = differ(k), differ(k + 1)
            if not width:
                left &= ~(x | y)
            else:
                half = x ^ y
                carry = x & y | counters[0] & half
                counters[0] ^= half
                for counter in counters[1:]:
                    counter ^= carry
                    carry &= ~counter
                left &= ~carry
            if k % 8 == 6:
                live = left != 0
                if not live.any():
                    break
                if live.mean() < 0.5:
                    at, left, counters = at[live], left[live], [counter[live] for counter in counters]
        else:
            word, bit = np.nonzero(np.unpackbits(left.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found = at[word] * 64 + bit
            if len(found):
                yield found, found + lag


def _forest(rows: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[list[int], list[int]]:
    """Of the pairs, just enough to hold their connected groups together."""
    root = np.arange(rows)
    left: list[int] = []
    right: list[int] = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in pairs:
        while not np.array_equal(higher := root[root], root):
            root = higher
        apart = root[a] != root[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            x, y = top(i), top(j)
            if x != y:
                root[y] = x
                left.append(i)
                right.append(j)
    return left, right


def near_links(prints: DataFrame, radius: int = 3, blocks: int = 5, bucket: int = 4096) -> DataFrame:
    """Links (a, b) that join distinct fingerprints, column ``print``, at most ``radius`` bits apart.

    The 64 bits fall into ``blocks`` ranges. Two fingerprints within the radius agree in
    at least blocks - radius of them, so they meet in the bucket of those ranges. A bucket
    with more than ``bucket`` fingerprints is split into chunks, and every pair of chunks
    is compared in a task of its own: nothing is left out. Of the pairs within a comparison
    only a spanning forest is returned, which keeps all connected groups.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1] - edges[i]) - 1) << edges[i] for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(mask)))) for i, mask in enumerate(masks))))
    rows = prints.select("print", keys.alias("key"))
    large = rows.groupBy("key").count().filter(F.col("count") > bucket).select("key", F.ceil(F.col("count") / bucket).alias("chunks"))
    own = F.pmod(F.xxhash64("print"), F.col("chunks"))
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda i: F.xxhash64("key", F.least(i, own), F.greatest(i, own)))
    dealt = rows.join(large, "key", "left").select("print", F.explode(F.coalesce(every, F.array("key"))).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            values, names = group["print"].to_numpy(), group["key"].to_numpy()
            a, b = _forest(len(values), near_pairs(values, names, radius))
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Fingerprints of ``shingle``-word shingles link when at most ``radius`` bits differ. A
    text with fewer words counts as one shingle; null, empty and blank texts have
    fingerprint 0 and link like any other. Repeated rows fall into one group; a row without
    ``doc_id`` is grouped but never names a group. Other columns are ignored; an empty
    table gives no rows. Returns doc_id, fingerprint (hex) and component_id, the smallest
    doc_id of the group.
    """
    prints = stored(fingerprints(docs, shingle), "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    groups = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "print")
    named = groups.join(distinct, "print")
    lowest = named.groupBy("component").agg(F.min("first").alias("lowest"))
    linked = groups.join(lowest, "component").select("print", "lowest")
    named = distinct.join(linked, "print", "left").select("print", F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of near-equal texts among all documents."""
    return near_copies(table(spark, data_dir, "documents"))
