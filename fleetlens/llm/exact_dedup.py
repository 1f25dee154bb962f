"""Exact duplicates of texts, with very frequent texts split off before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.llm.common import ascii_lower, stored, table


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Candidates for the most frequent values of ``column``, by Misra-Gries summaries.

    Each task keeps at most ``counters`` counters. A summed counter is short of the true
    count by at most rows / (counters + 1), so every value that occurs more than twice
    that often is returned, and never more than ``counters`` values are.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, int] = {}
        for batch in batches:
            for pair in pc.value_counts(batch.column(0)).to_pylist():
                kept[pair["values"]] = kept.get(pair["values"], 0) + pair["counts"]
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {value: n - cut for value, n in kept.items() if n > cut}
        yield pa.RecordBatch.from_pydict({"value": pa.array(kept.keys(), pa.binary()), "n": pa.array(kept.values(), pa.int64())})

    rows = df.count()
    return df.select(column).mapInArrow(summarise, "value binary, n long").groupBy("value").agg(F.sum("n").alias("n")) \
        .filter(F.col("n") > rows / (counters + 1)).select(F.col("value").alias(column))


def exact_copies(docs: DataFrame, counters: int = 10_000) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z, and choose which one stays.

    The row with the largest ``doc_id`` of a group stays. Digests that Misra-Gries finds
    frequent are counted exactly, and those at most ``counters`` winners are broadcast, so
    their rows never travel; all other digests are shuffled, in groups that cannot exceed
    2 / ``counters`` of the rows.

    A null text counts as empty, and empty texts are copies of each other. Rows that repeat
    a ``doc_id`` of equal text share its decision. A row without ``doc_id`` stays only if no
    copy has one. Other columns of ``docs`` are ignored; an empty table gives no rows.
    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    digest = F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
    digests = stored(docs.select("doc_id", digest.alias("digest")), "digests")
    found = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    frequent = frequent_values(digests, "digest", counters)
    winners = stored(digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(*found), "frequent")
    split = digests.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    rare = split.filter("group_size is null").select(
        "doc_id", "digest", F.max("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size"))
    out = split.filter("group_size is not null").select(rare.columns).union(rare)
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                      F.lower(F.hex("digest")).alias("text_sha256"))


def text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copies among all documents, with the row that stays of each group."""
    return exact_copies(table(spark, data_dir, "documents"))
