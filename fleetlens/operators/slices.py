"""Questions about the order of events, answered per slice of time first, then across the slices.

A busy router may own a large share of all events. Rather than sort them in one task, each slice
of time is worked on by itself and reduced to a few rows, and only those are put in order per router.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def widest_gaps(events: DataFrame, keys: list[str], at: str, slice_of: Column) -> DataFrame:
    """Per key the number of events, the first, the last and the widest gap between neighbours.

    ``at`` is an integer time and ``slice_of`` a number that grows with it. The gap is null
    for a single event.
    """
    before = F.lag("_at").over(Window.partitionBy(*keys, "_slice").orderBy("_at"))
    gaps = events.select(*keys, F.col(at).alias("_at"), slice_of.alias("_slice")).withColumn("_gap", F.col("_at") - before)
    parts = gaps.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_gap").alias("_gap"))
    border = F.col("_first") - F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    return parts.withColumn("_border", border).groupBy(*keys).agg(
        F.sum("_n").alias("events"), F.min("_first").alias("first"), F.max("_last").alias("last"),
        F.greatest(F.max("_gap"), F.max("_border")).alias("gap"))


def running_sums(rows: DataFrame, keys: list[str], order: list[str], slice_of: Column, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its sum up to and including the row, per key and in ``order``.

    ``slice_of`` must grow with the order, and equal places in the order must share a slice.
    """
    sliced = rows.withColumn("_slice", slice_of)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*keys, "_slice").agg(*[F.sum(c).alias(f"_{c}") for c in columns]) \
        .select(*keys, "_slice", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.select("*", *[F.sum(c).over(within).alias(f"_{c}_within") for c in columns]).join(starts, [*keys, "_slice"])
    others = [c for c in rows.columns if c not in columns]
    return summed.select(*others, *[(F.col(f"_{c}_within") + F.col(f"_{c}")).alias(c) for c in columns])


def equal_runs(events: DataFrame, keys: list[str], order: list[str], value: str, slice_of: Column) -> DataFrame:
    """Maximal runs of events with the same ``value`` (null equal to null), per key and in ``order``.

    Runs are found within slices. A slice's first and last run may go on in its neighbours, so
    those, at most two per slice, are stitched in a second step. Returns the keys, ``value``,
    ``first`` and ``last`` (the order columns of a run's first and last event), ``next`` (those of
    the event after the run, null at the end) and ``events``.
    """
    place = F.struct(*order)
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    starts = F.lag(F.struct(value)).over(within).isNull() | ~F.col(value).eqNullSafe(F.lag(value).over(within))
    runs = events.select(*keys, value, *order, slice_of.alias("_slice")).withColumn("_start", starts) \
        .withColumn("_run", F.sum(F.col("_start").cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy(*keys, "_slice", "_run").agg(
        F.first(value).alias(value), F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("events"))
    runs = runs.withColumn("next", F.lead("first").over(Window.partitionBy(*keys, "_slice").orderBy("_run")))
    inner = (F.col("_run") > 1) & F.col("next").isNotNull()
    along = Window.partitionBy(*keys).orderBy("_slice", "_run")
    border = runs.where(~inner).withColumn("next", F.coalesce("next", F.lead("first").over(along)))
    goes_on = (F.col("_run") == 1) & F.coalesce(F.lag(F.struct(value)).over(along).eqNullSafe(F.struct(value)), F.lit(False))
    stitched = border.withColumn("_new", (~goes_on).cast("int")) \
        .withColumn("_whole", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*keys, "_whole").agg(F.first(value).alias(value), F.min("first").alias("first"), F.max("last").alias("last"),
                                      F.max_by("next", F.struct("_slice", "_run")).alias("next"), F.sum("events").alias("events"))
    columns = [*keys, value, "first", "last", "next", "events"]
    return runs.where(inner).select(*columns).unionByName(stitched.select(*columns))
