"""Positions in an order, per key or global, without putting a hot key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_position(df: DataFrame, keys: list[str], order: list[Column], name: str = "seq",
                   partitions: int | None = None, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add the 1-based position of each row in ``order`` within its ``keys`` group.

    Rows are range-partitioned on ``(keys, order)``, so a key holding a large share of
    the rows is split over many tasks. Each (partition, key) run is counted; a running
    sum over those counts (a table with one row per run, at most partitions + keys
    rows) gives each run's start, and a row's position is that start plus its index
    in the run. ``order`` must be a total order within a key.
    """
    from fleetlens.operators.policy import bounded_broadcast
    from fleetlens.session import materialize

    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sort = [F.col(k) for k in keys] + list(order)
    ranged = materialize(df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    runs = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ranged.join(bounded_broadcast(runs, max_broadcast_rows), ["_pid", *keys]) \
        .withColumn(name, F.col("_start") + (F.col("_mid") - F.col("_first")) + F.lit(1))
    return out.drop("_pid", "_mid", "_first", "_start")


def global_position(df: DataFrame, order: list[Column], name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` across the whole frame (see ``keyed_position``)."""
    return keyed_position(df.withColumn("_all", F.lit(0)), ["_all"], order, name, partitions).drop("_all")
