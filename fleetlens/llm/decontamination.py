"""Finding passages of test items in training texts: BM25 over the items, then the overlap of question and answer."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import table

_SENTENCE = re.compile(rb"[.?!:]\s+(?=\S)")


def _shingles(words: Sequence[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """The words of an item up to its last sentence, and those of its last sentence.

    A single sentence, or a last one of under five words, is cut in the middle of the item instead.
    """
    cuts = [m.end() for m in _SENTENCE.finditer(text)]
    words, answer = text.lower().split(), text[cuts[-1]:].lower().split() if cuts else []
    cut = len(words) - len(answer) if 5 <= len(answer) <= len(words) - 5 else len(words) // 2
    return words[:cut], words[cut:]


class ItemIndex:
    """An inverted BM25 index of test items, searched with block-max WAND.

    Impacts are divided by what the item scores against itself, so a score is the share of
    an item's weight that a passage holds, and one threshold serves all items. ``heavy`` has
    the heaviest words of each item; the others together weigh at most ``light``, so a passage
    whose heavy words fall short of the rest of the threshold cannot reach it.
    """

    def __init__(self, items: Sequence[tuple[object, bytes]], threshold: float, light: float = 0.35, block: int = 64, k1: float = 1.2, b: float = 0.75):
        self.ids = [item for item, _ in items]
        self.parts = [question_and_answer(text) for _, text in items]
        self.threshold, self.block = threshold, block
        words = [question + answer for question, answer in self.parts]
        self.longest = max(map(len, words), default=1)
        usual = sum(map(len, words)) / max(1, len(words))
        spread = Counter(word for item in words for word in set(item))
        self.postings: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.heavy: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.open = threshold - min(light, threshold / 2) - 1e-9
        self.shingles: dict[int, set[tuple[bytes, ...]]] = {}
        for at, item in enumerate(words):
            weigh = lambda word, n: math.log(1 + (len(words) - spread[word] + 0.5) / (spread[word] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * len(item) / usual))
            impacts = {word: weigh(word, n) for word, n in Counter(item).items()}
            whole, passed = sum(impacts.values()), 0.0
            for word in sorted(impacts, key=lambda w: (round(impacts[w], 9), len(w), w)):
                self.postings[word].append((at, impacts[word] / whole))
                passed += impacts[word] / whole
                if passed > min(light, threshold / 2):
                    self.heavy[word].append(self.postings[word][-1])
        self.tops = {word: max(s for _, s in found) for word, found in self.postings.items()}
        self.blocks = {word: [max(s for _, s in found[i:i + block]) for i in range(0, len(found), block)] for word, found in self.postings.items()}

    def search(self, words: set[bytes]) -> list[tuple[int, float]]:
        """All items that score at least the threshold against a passage with these words."""
        least = self.threshold - 1e-9
        lists = [[self.postings[w][0][0], 0, w] for w in words if w in self.postings]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, None
            for k, (_, _, word) in enumerate(lists):
                bound += self.tops[word]
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            for x in lists[:pivot + 1]:
                postings = self.postings[x[2]]
                while x[1] < len(postings) and postings[x[1]][0] < item:
                    x[1] += self.block if x[1] + self.block < len(postings) and postings[x[1] + self.block][0] < item else 1
                x[0] = postings[x[1]][0] if x[1] < len(postings) else math.inf
            here = [x for x in lists[:pivot + 1] if x[0] == item]
            if sum(self.blocks[x[2]][x[1] // self.block] for x in here) >= least:
                score = sum(self.postings[x[2]][x[1]][1] for x in here)
                if score >= least:
                    found.append((item, score))
            for x in here:
                x[1] += 1
                x[0] = self.postings[x[2]][x[1]][0] if x[1] < len(self.postings[x[2]]) else math.inf
            lists = [x for x in lists if x[0] != math.inf]
        return found

    def leaks(self, text: bytes, size: int, overlap: float, part_overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items that passages of ``text`` hold: their best score and overlap of question and answer.

        A passage is twice as long as the longest item and starts every so many words, so each
        stretch as long as an item lies whole in one passage.
        """
        words, step, best = text.lower().split(), self.longest, {}
        held: dict[tuple[int, int], float] = defaultdict(float)
        heavy = self.heavy
        for at, word in enumerate(words):
            if word in heavy:
                for item, impact in heavy[word]:
                    held[at // step, item] += impact
        starts = {at - back for (at, item), impact in held.items() for back in (0, 1)
                  if at >= back and impact + held.get((at + 1 - 2 * back, item), 0.0) >= self.open}
        for start in sorted(starts):
            passage = words[start * step:(start + 2) * step]
            known = set(passage)
            for item, score in self.search(known):
                question, answer = self.parts[item]
                if item not in self.shingles:
                    self.shingles[item] = _shingles(question + answer, size)
                whole = self.shingles[item]
                there = _shingles(passage, min(size, len(question + answer)))
                shares = [len(known.intersection(part)) / len(set(part)) if part else 1.0 for part in (question, answer)]
                if len(whole & there) >= overlap * len(whole) and min(shares) >= part_overlap and (score, *shares) > best.get(item, (0,)):
                    best[item] = (score, *shares)
        return best


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, size: int = 5, overlap: float = 0.8, part_overlap: float = 0.6, shard: int = 20_000) -> DataFrame:
    """Documents that hold a test item: doc_id, item_id, score, question_overlap, answer_overlap.

    Every passage of every text queries an index of the items (item_id, text). Items at or
    above ``threshold`` are then verified: ``overlap`` of the item's ``size``-word shingles must
    stand in the passage, and ``part_overlap`` of the words of its question and of its answer each. The index
    goes to every task, so at most ``shard`` items are indexed at a time; more items mean more
    passes over the texts, never a smaller search.

    Words are compared with A-Z lower-cased. Null and blank texts hold nothing, and null or
    blank items are found nowhere. Repeated rows are reported each; other columns are ignored.
    """
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double"
    usable = items.select("item_id", F.col("text").cast("binary").alias("text")).filter(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"))
    passes = max(1, math.ceil(usable.count() / shard))
    out = None
    for i in range(passes):
        part = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        index = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in part])

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            ready = ItemIndex(index.value, threshold)
            for batch in batches:
                rows = [(doc, ready.ids[item], *found) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                        for item, found in ready.leaks(text.as_py() or b"", size, overlap, part_overlap).items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 5, fields, strict=True)], names)

        fields = [pa.int64() if k == "bigint" else pa.int32() if k == "int" else pa.string() for k in (kind, item_kind)] + [pa.float64()] * 3
        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(search, schema)
        out = found if out is None else out.union(found)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold items of the benchmark."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
