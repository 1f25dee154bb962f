"""Windows of text that occur more than once in a corpus, found without comparing all of them.

Each window of ``length`` units (bytes or words) picks one short gram of its own, the one with
the smallest hash, as its anchor. Equal windows pick equal anchors, so only anchors that repeat
need a closer look. There, neighbouring windows form segments whose shared core is their key;
equal windows always meet under one key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.bit_table import BitTable
from fleetlens.llm.common import keyed, stored, whole_groups

_PIECE = 1 << 18
_SPOT = np.uint64((1 << 20) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE, _PIECE + 4096), _powers(pow(_BASE, -1, 1 << 64), _PIECE + 4096)


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(salt)
    return x ^ x >> np.uint64(29)


class Grams:
    """Hashes of any stretch of units, from running sums."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _UP[:len(units)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray, salt: int = 0xD6E8FEB86659FD93) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start], salt)

    def every(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * _DOWN[:len(self.sums) - size], 0xD6E8FEB86659FD93)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each stretch of ``width``; the first one of equals."""
    n = len(values)
    ranked = np.full(-(-n // width) * width, 0xFFFFFFFFFFFFFFFF, np.uint64)
    ranked[:n] = values & ~_SPOT | np.arange(n, dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[:n - width + 1], before[width - 1:n]) & _SPOT).astype(np.int64)


def _groups(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Neighbouring texts, of ``_PIECE`` bytes in all at most, with the number of the first. A longer text stands alone."""
    first = held = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + size > _PIECE:
            yield first, texts.slice(first, i - first)
            first, held = i, 0
        held += size
    yield first, texts.slice(first)


@dataclass(frozen=True)
class Windows:
    """How texts are cut: units of all texts and how many each has, window length, gram length, and windows per segment at most."""

    units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    part: Callable[[bytes], Callable[[int, int], bytes]]
    length: int
    gram: int
    block: int

    @property
    def core(self) -> int:
        """Length of what all windows of a segment share."""
        return self.length - self.block + 1

    def pieces(self, texts: pa.Array) -> Iterator[tuple]:
        """Short texts together and long ones in pieces, which never changes how a text is cut.

        Yields the number of the first text, where texts begin and end, the offset of the piece, its
        gram hashes, each window's anchor, and at which windows a text begins or has no more whole ones.
        """
        for first, group in _groups(texts):
            units, sizes = self.units(group)
            ends = np.cumsum(sizes)
            begins = ends - sizes
            borders = np.concatenate([begins, np.maximum(begins, ends - self.length + 1)])
            for at in range(0, len(units) - self.length + 1, _PIECE):
                grams = Grams(units[at:at + _PIECE + self.length - 1])
                every = grams.every(self.gram)
                anchor = _lowest(every, self.length - self.gram + 1)
                border = np.zeros(len(anchor), bool)
                border[borders[(borders >= at) & (borders < at + len(anchor))] - at] = True
                border[0] = True
                yield first, begins, ends, at, grams, every, anchor, border

    def anchors(self, texts: pa.Array) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for _, begins, ends, at, _, every, anchor, new in self.pieces(texts):
            new[1:] |= anchor[1:] != anchor[:-1]
            starts = np.flatnonzero(new)
            whole = starts + at + self.length <= ends[np.searchsorted(begins, starts + at, "right") - 1]
            found.append(every[anchor[starts[whole]]])
        return np.concatenate(found)

    def segments(self, texts: pa.Array, known: BitTable) -> list[np.ndarray]:
        """Number of the text, start, count, key, digest and place of the shared core of the segments whose anchor is in ``known``."""
        found = [[np.zeros(0, np.int64)] * 6]
        for first, begins, ends, at, grams, every, anchor, new in self.pieces(texts):
            turn = (anchor - np.arange(len(anchor))) // self.block
            new[1:] |= (anchor[1:] != anchor[:-1]) | (turn[1:] != turn[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(starts, append=len(new))
            owner = np.searchsorted(begins, starts + at, "right") - 1
            keep = (starts + at + self.length <= ends[owner]) & known.has(every[anchor[starts]])
            starts, counts, owner = starts[keep], counts[keep], owner[keep]
            core = anchor[starts] - turn[starts] * self.block
            key = grams.hashes(core, core + self.core)
            digest = grams.hashes(starts, starts + counts + self.length - 1, 0xA0761D6478BD642F)
            found.append([owner + first, starts + at - begins[owner], counts, key.view(np.int64), digest.view(np.int64), core - starts])
        return [np.concatenate(column) for column in zip(*found, strict=True)]


def _repeated_anchors(texts: DataFrame, windows: Windows) -> DataFrame:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(windows.anchors(batch.column(0)).view(np.int64))], ["anchor"])

    return texts.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().filter("count > 1").select("anchor")


def _places(doc: pa.StructArray) -> np.ndarray:
    """Numbers that order documents by id, null first, and hash; equal for rows that repeat both."""
    ids = pc.rank(doc.field("doc_id"), null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
    hashes = doc.field("hash").to_numpy()
    order = np.lexsort((hashes, ids))
    new = np.zeros(len(order), np.int64)
    new[1:] = (ids[order][1:] != ids[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _settled(place: np.ndarray, count: np.ndarray, key: np.ndarray, digest: np.ndarray, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which segments surely stand elsewhere (with ``keep_first``: earlier), as others of the same batch show, and
    which of those have an equal segment in the batch that stands for them."""
    order = np.argsort(digest)
    sorted_place, new = place[order], np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([column[order][1:] != column[order][:-1] for column in (digest, key, count)])
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(order))
    later, again = np.empty(len(order), bool), np.empty(len(order), bool)
    later[order] = sorted_place > np.repeat(np.minimum.reduceat(sorted_place, starts), sizes) if len(order) else False
    again[order] = np.repeat(sizes > 1, sizes)
    return (later if keep_first else again), later


def _judged(segments: DataFrame, keep_first: bool) -> DataFrame:
    """``segments`` with ``again``, whether they stand elsewhere too (with ``keep_first``: earlier), ``lead``, true for
    one of each content, and ``kinds``, how many contents share the key.

    Segments travel once, by their key. Rows that repeat a document and start are one place for ``keep_first``.
    ``again`` may already be true of some.
    """
    key, same = Window.partitionBy("key"), Window.partitionBy("key", "digest", "count")
    ordered = same.orderBy("doc.doc_id", "doc.hash", "start")
    again = F.rank().over(ordered) > 1 if keep_first else F.count("*").over(same) > 1
    return segments.repartition("key").withColumns({"again": F.col("again") | again, "lead": F.row_number().over(ordered) == 1}) \
        .withColumn("kinds", F.count_if("lead").over(key))


def repeated_windows(docs: DataFrame, windows: Windows, decide: Callable[[list[bytes], list[tuple], list[int], list[int]], list[list[tuple[int, int]]]],
                     keep_first: bool, bits: int = 28, crowd: int = 1000) -> DataFrame:
    """Runs of windows (doc, start, count) that occur elsewhere; with ``keep_first``, that start earlier elsewhere.

    Equal segments decide that for all their windows at once. Where different segments share a
    key, ``decide`` gets one of each content, with its place, where the part that
    all contents of the key share begins in it, and the key. It gets whole keys, many at a time, and
    returns the runs of windows to report. A key with more than ``crowd`` contents (a frequent passage in
    many surroundings) goes no such way: its windows are grouped one by one instead, spread over
    all tasks.

    Every task gets a table of the repeated anchors that grows with their number up to 2 ** ``bits`` bits.
    A fuller table lets more segments through to the exact grouping, and never loses one. A second such
    table picks the contested segments in another pass over the texts, so that no text travels.
    """
    texts = keyed(docs)
    doc = f"doc {texts.schema['doc'].dataType.simpleString()}"
    known = docs.sparkSession.sparkContext.broadcast(BitTable.of(stored(_repeated_anchors(texts, windows), "anchors"), bits))

    def rows(batch: pa.RecordBatch, owner: list[int] | np.ndarray, columns: list, names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(owner, pa.int64())), *columns], ["doc", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, start, count, key, digest, _ = windows.segments(batch.column("text"), known.value)
            place = (_places(batch.column("doc"))[owner] << 40) + start
            again, spoken_for = _settled(place, count, key, digest, keep_first)
            # Nobody needs to meet these any more, so they are dealt evenly instead of to the task of a frequent key.
            key = np.where(spoken_for, _mixed((digest + place).view(np.uint64), _BASE).view(np.int64), key)
            yield rows(batch, owner, [pa.array(column) for column in (start, count, key, digest, again)], ["start", "count", "key", "digest", "again"])

    def read(batches: Iterator[pa.RecordBatch], asked) -> Iterator[pa.RecordBatch]:
        """The content of segments whose spot is in ``asked``."""
        for batch in batches:
            texts, out = batch.column("text"), []
            owner, start, count, key, digest, core = windows.segments(texts, known.value)
            hashes = batch.column("doc").field("hash").to_numpy()
            hit = asked.value.has((key ^ digest ^ start ^ hashes[owner]).view(np.uint64))
            owner, start, count, core = owner[hit], start[hit], count[hit], core[hit]
            last = -1
            for i, a, n in zip(owner.tolist(), start.tolist(), count.tolist(), strict=True):
                if i != last:
                    part, last = windows.part(texts[i].as_py()), i
                out.append(part(a, a + n + windows.length - 1))
            yield rows(batch, owner, [pa.array(start), pa.array(core), pa.array(out, pa.binary())], ["start", "core", "content"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments cut into single windows, with a digest of each."""
        for batch in batches:
            owner, out = [], []
            for i, (start, count, content) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("start", "count", "content")), strict=True)):
                part = windows.part(content)
                for at in range(count):
                    digest = xxhash.xxh3_128_digest(part(at, at + windows.length))
                    owner.append(i)
                    out.append((start + at, 1, int.from_bytes(digest[:8], signed=True), int.from_bytes(digest[8:], signed=True)))
            yield rows(batch, owner, [pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [()] * 4)], ["start", "count", "key", "digest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            group = group.combine_chunks()
            ids, hashes = (pc.struct_field(group["doc"], name).to_pylist() for name in ("doc_id", "hash"))
            places = [(i is not None, i, h, s) for i, h, s in zip(ids, hashes, group["start"].to_pylist(), strict=True)]
            found = decide(group["content"].to_pylist(), places, group["core"].to_pylist(), group["key"].to_pylist())
            owner = [i for i, runs in enumerate(found) for _ in runs]
            starts = [places[i][3] + a for i, runs in enumerate(found) for a, _ in runs]
            yield pa.RecordBatch.from_arrays([group["doc"].combine_chunks().take(pa.array(owner, pa.int64())), pa.array(starts, pa.int64()),
                                              pa.array([n for runs in found for _, n in runs], pa.int64())], ["doc", "start", "count"])

    run = f"{doc}, start long, count long"
    segments = _judged(texts.mapInArrow(cut, f"{run}, key long, digest long, again boolean"), keep_first)
    compared = F.col("lead") & (F.col("kinds") > 1)
    spot = F.col("key").bitwiseXOR(F.col("digest")).bitwiseXOR(F.col("start")).bitwiseXOR(F.col("doc.hash"))
    judged = stored(segments.select("doc", "start", "count", "again", F.when(compared, F.struct("key", "kinds", spot.alias("spot"))).alias("compared"))
                    .filter("again or compared is not null"), "judged")
    whole = judged.filter("again").select("doc", "start", "count")
    contested = judged.filter("compared is not null").select("doc", "start", "count", "compared.*")
    asked = docs.sparkSession.sparkContext.broadcast(BitTable.of(judged.filter("compared is not null").select("compared.spot"), bits))
    contents = texts.mapInArrow(lambda batches: read(batches, asked), f"{doc}, start long, core long, content binary")
    contents = stored(contents.join(contested.drop("spot"), ["doc", "start"]), "contents")
    few = contents.filter(F.col("kinds") <= crowd).repartition("key").sortWithinPartitions("key").mapInArrow(compare, run)
    alone = contents.filter(F.col("kinds") > crowd).mapInArrow(single, f"{run}, key long, digest long")
    many = _judged(alone.withColumn("again", F.lit(False)), keep_first).filter("again").select("doc", "start", "count")
    return whole.union(few).union(many)


def covered(runs: pa.ListArray, length: int) -> list[list[tuple[int, int]]]:
    """For each text, the stretches (start, end) that its runs of windows cover, joined where they touch."""
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(runs))]
    found = runs.flatten()
    if len(found):
        text = pc.list_parent_indices(runs).to_numpy().astype(np.int64) << 40
        start = text + found.field("start").to_numpy()
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + found.field("count").to_numpy() + length - 1)[order])
        first = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
        start, end = start[first], end[np.append(first[1:], len(end)) - 1]
        place = (1 << 40) - 1
        for i, a, b in zip((start >> 40).tolist(), (start & place).tolist(), (end & place).tolist(), strict=True):
            out[i].append((a, b))
    return out


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Every document with the list of its runs."""
    listed = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return keyed(docs).join(listed, "doc", "left")
