"""Removing runs of lines that repeat across a corpus, whatever stands before or after them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import keyed, stored, table

_WORD = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15


def line_chunks(lines: Sequence[bytes], window: int, mean: int) -> list[tuple[int, int]]:
    """Cut lines into chunks (start, end) at boundaries that follow from the lines alone.

    A rolling hash runs over the hashes of the last ``window`` lines; a chunk ends where it is
    divisible by ``mean``. An inserted line therefore moves boundaries only near itself.
    """
    out, start, rolling, drop = [], 0, 0, pow(_BASE, window, 1 << 64)
    hashes = [xxhash.xxh64_intdigest(line) for line in lines]
    for i, value in enumerate(hashes):
        rolling = rolling * _BASE + value - (hashes[i - window] * drop if i >= window else 0) & _WORD
        if (rolling >> 32) % mean == 0:
            out.append((start, i + 1))
            start = i + 1
    return out + [(start, len(lines))] * (start < len(lines))


def _repeatable(text: bytes, window: int, mean: int) -> Iterator[tuple[int, bytes]]:
    """The chunks of a text that may be removed: of two or more lines that are not all blank."""
    lines = text.split(b"\n")
    for start, end in line_chunks(lines, window, mean):
        chunk = b"\n".join(lines[start:end])
        if end - start > 1 and chunk.strip():
            yield start, chunk


def drop_repeated_chunks(docs: DataFrame, window: int = 2, mean: int = 4) -> DataFrame:
    """Remove each multi-line chunk that an earlier document, or an earlier place of its own, has too.

    The first occurrence, by doc_id and line, stays. Chunks are counted by digest over the whole
    corpus, with partial counts before the shuffle; only chunks whose digest repeats send their
    bytes, and grouping by the bytes themselves compares them, so no digest collision removes text.

    Lines end at line feeds. Null and empty texts have one empty line and lose nothing; blank
    chunks stay. Rows that repeat id and text share their decisions; a null doc_id sorts first.
    Other columns are ignored; an empty table gives no rows. Returns doc_id, n_lines, n_removed
    and text (the lines left, joined by line feeds).
    """
    texts = keyed(docs)
    doc = f"doc {texts.schema['doc'].dataType.simpleString()}"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, start, xxhash.xxh3_128_digest(chunk)) for i, text in enumerate(batch.column(1)) for start, chunk in _repeatable(text.as_py(), window, mean)]
            rows, starts, digests = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), pa.array(digests, pa.binary())], ["doc", "start", "digest"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, start, chunk) for i, (text, starts) in enumerate(zip(batch.column(1), batch.column(2).to_pylist(), strict=True))
                     for wanted in [set(starts)] for start, chunk in _repeatable(text.as_py(), window, mean) if start in wanted]
            rows, starts, chunks = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), pa.array(chunks, pa.binary())], ["doc", "start", "chunk"])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, left = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                lines, gone = text.as_py().split(b"\n"), set(starts or ())
                kept = [line for a, b in line_chunks(lines, window, mean) if a not in gone for line in lines[a:b]] if gone else lines
                sizes.append(len(lines))
                removed.append(len(lines) - len(kept))
                left.append(b"\n".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed)), pa.array(left, pa.string())], ["doc", "n_lines", "n_removed", "text"])

    digests = stored(texts.mapInArrow(digest, f"{doc}, start int, digest binary"), "chunk-digests")
    repeated = digests.groupBy("digest").count().filter("count > 1").select("digest")
    asked = digests.join(repeated, "digest", "left_semi").groupBy("doc").agg(F.collect_set("start").alias("starts"))
    chunks = stored(texts.join(asked, "doc").mapInArrow(cut, f"{doc}, start int, chunk binary"), "repeated-chunks")
    first = chunks.groupBy("chunk").agg(F.min(F.struct("doc", "start")).alias("first")).select("first.*")
    later = chunks.select("doc", "start").join(first, ["doc", "start"], "left_anti").groupBy("doc").agg(F.collect_set("start").alias("starts"))
    return texts.join(later, "doc", "left").mapInArrow(drop, f"{doc}, n_lines long, n_removed long, text string") \
        .select("doc.doc_id", "n_lines", "n_removed", "text")


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one has."""
    return drop_repeated_chunks(table(spark, data_dir, "documents"))
