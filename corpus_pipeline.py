"""Cleaning and mixing a text corpus: each stage works on all documents that the one before it kept.

Documents are rows with ``doc_id``, ``text`` and ``source``; further columns pass through. All
stages tell rows apart by id and text, so an id may be null or shared by different texts. An empty table stays empty. The folder ``data_dir`` holds the tables ``labels`` and
``benchmark`` beside ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.decontamination import find_leaks
from fleetlens.llm.exact_dedup import exact_copies
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_dedup import near_copies
from fleetlens.llm.toxicity import drop_toxic, fit_toxicity, held_out


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _named(docs: DataFrame, rank: Column) -> DataFrame:
    """``docs`` with an id that is never null and tells texts of one id apart; it orders by ``rank``, then by the old id."""
    return docs.select(F.struct(rank.alias("rank"), "doc_id", _text_hash().alias("hash")).alias("doc_id"), "text")


def _matching(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``names``, a table of ids, text hashes and whatever else belongs to them."""
    return docs.join(names.toDF("named_id", "named_hash", *names.columns[2:]), F.col("doc_id").eqNullSafe(F.col("named_id")) & (_text_hash() == F.col("named_hash")), how)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows that ``dropped`` names in its column ``doc_id``."""
    return _matching(docs, dropped.select("doc_id.doc_id", "doc_id.hash"), "left_anti")


def _unrepeated(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of those that repeat both id and text; only such rows are shuffled whole."""
    repeats = stored(docs.groupBy("doc_id", _text_hash().alias("hash")).count().filter("count > 1").select("doc_id", "hash"), "repeats")
    if repeats.isEmpty():
        return docs
    first = _matching(docs, repeats, "left_semi").withColumn("_text_hash", _text_hash()).dropDuplicates(["doc_id", "_text_hash"])
    return _matching(docs, repeats, "left_anti").union(first.drop("_text_hash"))


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, as a model learned from the labels that are not held out judges them."""
    return drop_toxic(docs, fit_toxicity(docs, held_out(table(spark, data_dir, "labels")).filter("not held_out")))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest id of those with equal texts."""
    docs = _unrepeated(docs)
    return _without(docs, exact_copies(_named(docs, F.col("doc_id").isNotNull())).filter("not kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of linked SimHash fingerprints."""
    docs = _unrepeated(docs)
    copies = near_copies(_named(docs, F.col("doc_id").isNull()), shingle=3, radius=3)
    return _without(docs, copies.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    name = F.concat_ws(":", F.col("doc_id").cast("string"), _text_hash().cast("string"))
    leaks = find_leaks(docs.select(name.alias("doc_id"), "text"), table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, name == F.col("leak"), "left_anti")


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the mix uses, with how often it does in ``mix_copies``; of repeated rows one stands for all."""
    uses = F.sum(F.col("taken") / F.col("size")).cast("int")
    mixed = mix_sources(docs.select(F.struct("doc_id", _text_hash().alias("hash")).alias("doc_id"), "text", "source")) \
        .filter("taken > 0").groupBy("doc_id").agg(uses.alias("named_uses")).select("doc_id.doc_id", "doc_id.hash", "named_uses")
    kept = _unrepeated(docs.drop("mix_copies"))
    return _matching(kept, mixed, "inner").select(*(kept[c] for c in kept.columns), F.col("named_uses").alias("mix_copies"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
