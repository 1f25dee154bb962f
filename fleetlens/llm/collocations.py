"""Phrases whose words stand together more often than their parts suggest, counted exactly over a whole corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import quotient_filter as Q
from fleetlens.llm.bit_table import BitTable
from fleetlens.llm.common import stored, table
from fleetlens.operators.policy import bounded_broadcast

#: Characters that end a piece of text; no phrase reaches across one.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAK = bytes.maketrans(_ENDS, b"\n" * len(_ENDS))
#: Stands between pieces; no UTF-8 text holds it.
_BREAK = b"\xff"
#: Word occurrences, or different words, that a task gathers before it passes their counts on.
_HELD = 1 << 21


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with a break after each piece."""
    return text.lower().translate(_TO_BREAK).replace(b"\n", b" \xff ").split()


def _seed(lang: str, attempt: int) -> int:
    return xxhash.xxh64_intdigest(lang.encode(), attempt)


def word_ids(text: bytes, seed: int) -> np.ndarray:
    """The ids of a text's words, with a 0 after each piece."""
    digest = xxhash.xxh64_digest
    ids = np.frombuffer(b"".join([digest(word, seed) for word in split_words(text)] + [bytes(8)]), ">u8").astype(np.uint64)
    ids[ids == xxhash.xxh64_intdigest(_BREAK, seed)] = 0
    return ids


def _vocabulary(texts: DataFrame, attempt: int) -> DataFrame:
    """How often each word occurs in each language, with its id."""
    def rows(found: dict[str, Counter]) -> pa.RecordBatch:
        out = [(lang, word, xxhash.xxh64_intdigest(word, _seed(lang, attempt)), n) for lang, words in found.items() for word, n in words.items()]
        langs, words, ids, counts = zip(*out, strict=True) if out else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(counts, pa.int64())],
                                          ["lang", "word", "id", "n"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                found.setdefault(lang, Counter()).update(split_words(text.as_py()))
                if sum(map(len, found.values())) > _HELD:
                    yield rows(found)
                    found = {}
        yield rows(found)

    return texts.mapInArrow(count_words, "lang string, word binary, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _numbered_words(texts: DataFrame, least: int) -> tuple[DataFrame, int]:
    """The vocabulary, and the attempt at numbering it by hashes in which no word of ``least`` occurrences shares its id."""
    for attempt in count():
        words = stored(_vocabulary(texts, attempt), "vocabulary")
        if words.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("most")).filter(((F.col("words") > 1) | (F.col("id") == 0)) & (F.col("most") >= least)).isEmpty():
            return words, attempt
    raise AssertionError


def _frequent_grams(texts: DataFrame, sizes: tuple[int, ...], attempt: int, known: BitTable, known_size: int, bits: int, least: int) -> DataFrame:
    """Word sequences of the given sizes with ``least`` occurrences or more, as (ids, key, n).

    Only sequences are counted whose parts of ``known_size`` words are all in ``known``, since no
    phrase is more frequent than its parts. Each task packs its counts into filters, which are dealt by
    their part of the numbers and merged there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def filters(ids: np.ndarray) -> Iterator[tuple]:
        """Counts of the sequences in ``ids``, in which 0 stands between pieces."""
        parts = sliding_window_view(ids, known_size)
        good = shared.value.has(Q.scramble(parts)[:, 0]) & parts.all(axis=1)
        for size in sizes:
            at = np.flatnonzero(sliding_window_view(good, size - known_size + 1).all(axis=1))
            keys = Q.scramble(ids[at[:, None] + np.arange(size)])
            yield from Q.pack(*Q.merged(keys, np.ones(len(keys), np.int64)), bits)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*filters(np.concatenate([*held, np.zeros(max(sizes), np.uint64)])), strict=True)) or [()] * len(Q.ROW)
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, Q.ROW, strict=True)], schema=Q.ROW)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                ids = word_ids(text.as_py(), _seed(lang, attempt))
                held.append(ids)
                words += len(ids)
                if words > _HELD:
                    yield flush()
                    held, words = [], 0
        yield flush()

    def merge(rows: pa.Table) -> pa.Table:
        found = [Q.unpack(row, bits) for row in zip(*(rows[name].to_pylist() for name in Q.ROW.names), strict=True)]
        keys, counts = Q.merged(np.concatenate([keys for keys, _ in found]), np.concatenate([n for _, n in found]))
        keys, counts = keys[counts >= least], counts[counts >= least]
        ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
        return pa.table({"ids": pa.ListArray.from_arrays(ends, Q.restore(keys).view(np.int64).ravel()), "key": keys[:, 0].view(np.int64), "n": counts})

    return texts.mapInArrow(count_grams, Q.SCHEMA).groupBy("length", "part").applyInArrow(merge, "ids array<long>, key long, n long")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest score over all cuts in two, and how often the two parts occur."""
    cut = phrases.select("lang", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size(words))"))
    for name, part in (("l", "first"), ("r", "rest")):
        cut = cut.join(counts.select("lang", F.col("words").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    return cut.groupBy("lang", "words", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "words", "n", "cut.score", "cut.l", "cut.r")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """Every shorter phrase of two words or more inside ``phrases``, with the most frequent one that holds it."""
    parts = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    return phrases.filter(F.size("words") > 2).select("lang", F.explode(parts).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The phrases of 2 to 4 words that most belong together, per language.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends, which phrases never cross. A
    phrase with ``least`` occurrences or more scores 2,000,000 times them, divided by those of
    its two parts together, at the cut that gives least. It is dropped if a longer phrase holds it
    and occurs at least ``covered`` percent as often. All counts are exact and cover all documents.

    First words are counted, then pairs of frequent words, then longer phrases of frequent pairs.

    A null language counts as ``und``; null and blank texts have no words. Repeated rows count each
    time; a null doc_id changes nothing; other columns are ignored; an empty table gives no rows.
    Returns each language's first ``top`` phrases: lang, rank, phrase, a (its occurrences), l and r
    (those of its parts), n (words of the language) and score. Ties go by a, then by phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    vocabulary, attempt = _numbered_words(texts, least)
    vocabulary = vocabulary.filter(F.col("word") != F.lit(_BREAK))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    words = stored(vocabulary.filter(F.col("n") >= least).withColumn("word", F.col("word").cast("string")), "frequent-words")
    # As many parts as keep the counters of one within the memory of a task.
    bits = max(0, (totals.agg(F.sum("total")).first()[0] or 0) // _HELD).bit_length()
    pairs = stored(_frequent_grams(texts, (2,), attempt, BitTable.of(words.select("id")), 1, bits, least), "pairs")
    longer = _frequent_grams(texts, (3, 4), attempt, BitTable.of(pairs.select("key")), 2, bits, least)
    grams = stored(pairs.union(longer).withColumn("gram", F.monotonically_increasing_id()), "grams")
    spelled = grams.select("gram", "n", F.posexplode("ids").alias("at", "id")).join(bounded_broadcast(words.select("id", "lang", "word"), 1_000_000), "id") \
        .groupBy("gram", "n").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    phrases = stored(spelled.select("lang", F.col("words.word").alias("words"), "n"), "phrases")
    counts = phrases.union(words.select("lang", F.array("word"), "n"))
    kept = _scored(phrases, counts).join(_inner_phrases(phrases), ["lang", "words"], "left") \
        .filter(F.col("longer").isNull() | (F.col("longer").cast("decimal(19, 0)") * 100 < F.col("n").cast("decimal(19, 0)") * covered))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "l", "r", "score") \
        .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), F.col("score").cast("long").alias("score"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language in all documents."""
    return collocations(table(spark, data_dir, "documents"))
