"""Mixing the sources of a corpus to target weights, to the exact number of words where sizes allow."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.ordering import global_position
from fleetlens.llm.common import WORD, stored, table


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Share all words among the sources by weight, none getting more than ``most`` times its own.

    ``sizes`` has ``source_key`` and ``source_size``. What a full source cannot take is shared
    among the others by weight, again and again until none is above its limit.
    """
    ranked = stored(global_position(sizes, [F.col("source_key")], "place"), "sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        is_full = F.col("limit") <= F.col("weight") * share
        limited, free, now = ranked.agg(F.sum(F.when(is_full, F.col("limit"))), F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)).first()
        if now == full or not free:
            break
        share, full = (total - (limited or 0)) / free, now
    return ranked.select("source_key", "source_size", F.least(F.col("weight") * F.lit(share), F.col("limit").cast("double")).alias("target"))


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int, window: int = 1 << 16) -> list[int]:
    """How many documents of each length to take so that their words come as near ``budget`` as possible from below.

    First every length gives its even share, the rounding carried on to the next length, so
    less than one of the longest documents stays open. That rest, widened to ``window`` words
    by returning short documents, is fitted by dynamic programming over the bounded counts
    that are left; the reachable sums are the bits of one integer.
    """
    whole = sum(length * count for length, count in zip(lengths, counts, strict=True))
    if budget >= whole:
        return list(counts)
    taken, words, passed = [0] * len(lengths), 0, 0
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        passed += lengths[i] * counts[i]
        if lengths[i]:
            taken[i] = max(0, min(counts[i], (budget * passed // whole - words) // lengths[i]))
            words += taken[i] * lengths[i]
    for i in [i for i in reversed(order) if lengths[i]]:
        back = min(taken[i], max(0, -(-(window - budget + words) // lengths[i])))
        taken[i] -= back
        words -= back * lengths[i]
    rest = budget - words
    mask, reached, steps = (1 << rest + 1) - 1, [1], []
    for i in reversed(order):
        left, part = counts[i] - taken[i], 1
        while lengths[i] and left and part * lengths[i] <= rest and not reached[-1] >> rest & 1:
            part = min(part, left)
            reached.append((reached[-1] | reached[-1] << part * lengths[i]) & mask)
            steps.append((i, part))
            left, part = left - part, part * 2
    at = reached[-1].bit_length() - 1
    for (i, part), before in zip(reversed(steps), reversed(reached[:-1]), strict=True):
        if not before >> at & 1:
            taken[i] += part
            at -= part * lengths[i]
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 42, slices: int = 4096) -> DataFrame:
    """Choose how often each document is used so that the sources reach their target weights.

    A document's size is its number of words. Sources, in code-point order with null last,
    weigh ``weights`` in turn and share as many words as there are; none gets more than
    ``most`` times its own. A source takes all its documents as often as the target holds
    it whole; for the rest of the budget the documents are counted by exact length, the
    numbers per length are fitted to the budget, and the documents of a length are chosen
    in the order of a seeded hash, so reruns agree. Ranks are taken within ``slices`` hash
    ranges after a count, so a length shared by very many documents is no single group.

    Null and empty texts have size 0 and take nothing. Repeated rows are chosen row by row;
    a null ``doc_id`` counts like any other. Other columns are ignored; an empty table gives
    no rows. Returns doc_id, size, source_size, target, taken (words, repeats counted).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.when(F.col("source").isNull(), "~").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(docs.select("doc_id", key.alias("source_key"), size.alias("size"), order.alias("order")), "sizes")
    sized = sized.withColumn("slice", F.pmod(F.shiftright("order", 20), F.lit(slices)))
    targets = stored(source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    counted = stored(sized.groupBy("source_key", "size", "slice").count(), "lengths")

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        target, whole = batch["target"].iloc[0], int(batch["source_size"].iloc[0])
        times = min(most, int(target // whole)) if whole else 0
        chosen = fit_budget(batch["size"].tolist(), batch["count"].tolist(), round(target - times * whole)) if times < most else 0
        return batch[["source_key", "size"]].assign(times=times, chosen=chosen)

    lengths = counted.groupBy("source_key", "size").agg(F.sum("count").alias("count")).join(targets, "source_key")
    fitted = lengths.groupBy("source_key").applyInPandas(fit, "source_key string, size long, times long, chosen long")
    before = Window.partitionBy("source_key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).join(fitted, ["source_key", "size"]) \
        .join(targets, "source_key").drop("count")
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "slice").orderBy("order", "doc_id"))
    picked = sized.withColumn("rank", rank).join(starts, ["source_key", "size", "slice"])
    times = F.col("times") + (F.col("before") + F.col("rank") <= F.col("chosen")).cast("long")
    return picked.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, sources weighing 1, 2 and 3 in turn."""
    return mix_sources(table(spark, data_dir, "documents"))
