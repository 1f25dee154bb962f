"""Removing long word sequences that stand at several places of a corpus, by suffix trees."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import table
from fleetlens.llm.repeats import Windows, covered, repeated_windows, with_runs


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and how many words each text has."""
    split = [text.split() for text in texts.to_pylist()]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, sizes.sum()), sizes


def _phrases(text: bytes):
    words = text.split()
    return lambda start, end: b" ".join(words[start:end])


def deep_nodes(texts: list[list[bytes]], depth: int, most: int = 100_000) -> Iterator[list[tuple[int, int]]]:
    """The suffixes (text, start) below each internal node of the suffix tree at ``depth`` words or deeper.

    Suffixes shorter than that are left out. They are first split by prefixes, one word longer as
    long as a part has more than ``most`` suffixes; each part's subtree is then built by itself, so
    only one is held at a time. A node's children differ in their next word; a lone suffix is a leaf.
    """
    parts = [(0, [(i, at) for i, words in enumerate(texts) for at in range(len(words) - depth + 1)])]
    while parts:
        known, suffixes = parts.pop()
        if len(suffixes) < 2:
            continue
        if known == depth:
            yield suffixes
            continue
        if len(suffixes) <= most:
            # Within a subtree, words that all suffixes share form one edge.
            i, at = suffixes[0]
            while known < depth and all(texts[j][b + known] == texts[i][at + known] for j, b in suffixes):
                known += 1
            if known == depth:
                yield suffixes
                continue
        children: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, at in suffixes:
            children[texts[i][at + known]].append((i, at))
        parts += [(known + 1, child) for child in children.values()]


def repeated_phrases(contents: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each content, the windows of ``length`` words that stand elsewhere too."""
    found: list[list[tuple[int, int]]] = [[] for _ in contents]
    for suffixes in deep_nodes([content.split() for content in contents], length):
        for i, at in suffixes:
            found[i].append((at, 1))
    return found


def drop_repeated_phrases(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that stands anywhere else too.

    All occurrences go, in other documents and in the same one; windows may overlap, never cross
    documents, and are judged on the input, not on what is left. Words are compared unchanged.

    Null texts have no words; texts with fewer than ``length`` lose nothing. Rows that repeat id and
    text count as two places. Other columns are ignored; an empty table gives no rows.
    Returns doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by single spaces).
    """
    windows = Windows(_hashed, _phrases, length, max(1, length * 12 // 35), max(1, length * 6 // 35))
    runs = repeated_windows(docs, windows, lambda contents, *_: repeated_phrases(contents, length), keep_first=False)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), covered(batch.column("runs"), length), strict=True):
                words, kept, at = text.as_py().split(), [], 0
                for start, end in spans:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            columns = zip(*out, strict=True) if out else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.string()], strict=True))],
                                             ["doc", "n_words", "n_removed", "kept_sha256"])

    joined = with_runs(docs, runs)
    schema = f"doc {joined.schema['doc'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string"
    return joined.mapInArrow(drop, schema).select("doc.doc_id", "n_words", "n_removed", "kept_sha256")


def unique_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the sequences of 35 words that stand at several places."""
    return drop_repeated_phrases(table(spark, data_dir, "documents"))
