"""Stretches of text that repeat themselves at once, word by word, such as looping generated text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.suffix_tree import CommonStarts

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _next_lower(values: Sequence[int]) -> np.ndarray:
    """For each place, the next one with a lower value; the length of ``values`` if there is none."""
    size = len(values)
    found = [size] * size
    for i in range(size - 2, -1, -1):
        value, j = values[i], i + 1
        while j < size and values[j] > value:
            j = found[j]
        found[i] = j
    return np.array(found, np.int64)


def runs_of(values: Sequence[int], exponent: int, shortest: int) -> np.ndarray:
    """All runs (start, length, period) of numbers above 0 with ``length >= max(shortest, exponent * period)``.

    Every run holds a whole period that is the longest Lyndon word at its start, in the order of
    the values or in the reverse one; it ends where the next lower suffix begins. From each such
    candidate the period is followed forwards and backwards as far as it goes.
    """
    size = len(values)
    after, before = CommonStarts(values), CommonStarts(values[::-1])
    rank = after.rank
    found = []
    for order in (rank, -rank):
        start = np.arange(size)
        again = _next_lower(order.tolist())[:-1]
        start, again = start[again < size], again[again < size]
        period = again - start
        first = start - before.lengths(size - start, size - again)
        length = again + after.lengths(start, again) - first
        long = length >= np.maximum(shortest, exponent * period)
        found.append(np.stack([first[long], length[long], period[long]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _dense_parts(words: list[bytes], times: int, shortest: int, passes: int = 8) -> Iterator[tuple[int, int]]:
    """Stretches that can hold runs: a run has each of its words ``times`` times, so it never contains a rarer one.

    Cutting at rare words makes others rare, so it is repeated, up to ``passes`` times.
    """
    parts = [(0, len(words), 0)]
    while parts:
        start, end, done = parts.pop()
        part = words[start:end]
        count = Counter(part)
        cuts = [i for i, word in enumerate(part, start) if count[word] < times] if done < passes else []
        if not cuts:
            if end - start >= shortest:
                yield start, end
            continue
        parts += [(a + 1, b, done + 1) for a, b in zip([start - 1, *cuts], [*cuts, end], strict=True) if b - a > shortest]


def word_runs(words: list[bytes], exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    """The runs of a text's words as (start, length, period), by start and period."""
    found = []
    for start, end in _dense_parts(words, exponent, shortest):
        number: dict[bytes, int] = {}
        values = [number.setdefault(word, len(number) + 1) for word in words[start:end]]
        found += [(start + first, length, period) for first, length, period in runs_of(values, exponent, shortest).tolist()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` less those that stand in a run after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:max(at, start)]
            at = end
    return kept + words[at:]


def collapse_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Find the runs in each text and keep one period of each.

    A run is a stretch of words that repeats with a smallest period, at least ``exponent`` times
    (2 or more) and over ``shortest`` words or more, as far as it goes on both sides. Each text is worked on by itself,
    in steps and memory that are linear in its length but for a logarithm.

    A null or blank text has no words and no runs. Repeated rows and null ids are kept; other
    columns are ignored; an empty table gives no rows.
    Returns doc_id, runs (start, length, period in words, by start and period) and text, whose words are joined by single spaces.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                found = word_runs(words, exponent, shortest)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(b" ".join(without_repeats(words, found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, pa.list_(_RUN)), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")) \
        .mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """One row per document of ``collapse_runs`` with its most repeated run and digests of its runs and of the text left.

    The most repeated run has the greatest length for its period; of equals the first, then the
    one with the smallest period. Without runs its columns are null.
    """
    def better(one, other):
        """Whether ``one`` repeats more often; runs come by start and period, so of equals the earlier one stays."""
        return one["length"] * other["period"] > other["length"] * one["period"]

    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(better(run, best), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return collapse_runs(docs, exponent, shortest).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
