"""Shared pieces of the corpus jobs: words, stored intermediates, groups from sorted batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import shared_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``doc``, which orders by doc_id and tells texts of one id apart, and ``text``, UTF-8, never null.

    Rows that repeat both id and text have one key and so count as one document.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct("doc_id", F.xxhash64(text).alias("hash")).alias("doc"), text.cast("binary").alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the folder shared by the cluster and continue from the files.

    The work runs once, and a lost executor costs a reread instead of a recomputation.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut in two by a batch's end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.argmax(keys == keys[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
