"""The snapshot collector's state between micro-batches, kept as tables beside its output.

``events`` holds each batch's entity events; those of periods that late messages can still
change are read again by later batches. ``entities`` holds the last state of each entity at the
end of the last closed period; a batch writes only the entities that changed. ``progress`` says
what the next batch needs. A batch reads only what earlier batches wrote and replaces what an
earlier attempt at itself wrote, so a retry or a restart gives the same result. The fold itself is
the one of the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import time as T
from fleetlens.operators import router_state as R
from fleetlens.session import materialize
from fleetlens.streaming import sinks

EVENT_SCHEMA = ("target string, kind string, key string, field string, period bigint, alive boolean, state string, "
                "count bigint, path string, ts_ns bigint, seq bigint, position int")
PROGRESS_SCHEMA = "newest_ns bigint, open_from bigint, events_from bigint, entities_from bigint"
#: All entities are written again after so many batches, so that a restart reads no more than these.
COMPACT_EVERY = 100


def _written(spark: SparkSession, table: str, schema: str, first: int, last: int) -> DataFrame:
    """The rows that the batches ``first`` to ``last`` wrote; no other folder is looked at."""
    folders = [f"{table}/batch_id={i}" for i in range(first, last + 1)]
    return spark.read.schema(schema + ", batch_id bigint").option("basePath", table).parquet(*folders)


def fold_batch(events: DataFrame, batch_id: int, out: str, every_ns: int, lateness: str) -> DataFrame:
    """Write and return the snapshots that a micro-batch of entity events changes or closes.

    A period is closed once it ends ``lateness`` before the newest event; later messages for it are dropped.
    """
    spark = events.sparkSession
    newest_ns, open_from, events_from, entities_from = None, None, 0, 0
    if batch_id > 0:
        newest_ns, open_from, events_from, entities_from = _written(spark, f"{out}/progress", PROGRESS_SCHEMA, batch_id - 1, batch_id - 1).first()[:4]
    sinks.write_batch_table(events, f"{out}/events", batch_id)
    recent = _written(spark, f"{out}/events", EVENT_SCHEMA, events_from, batch_id).where(F.col("period") >= F.lit(open_from) if open_from is not None else F.lit(True))
    known = None
    if batch_id > entities_from and open_from is not None:
        latest = F.max_by(F.struct(*R.VALUES, "path", *R.ORDER), F.col("batch_id"))
        known = _written(spark, f"{out}/entities", EVENT_SCHEMA, entities_from, batch_id - 1).groupBy(*R.ENTITY).agg(latest.alias("_s")) \
            .select(*R.ENTITY, F.lit(open_from - 1).alias("period"), "_s.*").where("alive")
    changes = materialize(R.entity_changes(recent, known))

    new = recent.where(F.col("batch_id") == batch_id)
    late_ns = F.expr(f"unix_micros(timestamp_micros(0) + interval {lateness}) * 1000")
    newest = F.greatest(F.max("ts_ns"), F.lit(newest_ns).cast("bigint"))
    newest_ns, now_open = new.agg(newest, T.floor_div(newest - late_ns, every_ns)).first()
    now_open = max(filter(lambda p: p is not None, (now_open, open_from)), default=None)
    closed = F.col("period") < F.lit(now_open) if now_open is not None else F.lit(False)

    changed = new.groupBy("target").agg(F.min("period").alias("_changed"))
    marks = recent.select("target", "period").distinct().join(changed, "target", "left").where(closed | (F.col("period") >= F.col("_changed")))
    snapshots = R.with_time(R.fold_snapshots(changes, marks).withColumn("closed", closed), every_ns)
    sinks.write_batch_table(snapshots, f"{out}/snapshots", batch_id)

    compact = batch_id - entities_from >= COMPACT_EVERY
    kept = changes.where(closed) if compact or open_from is None else changes.where(closed & (F.col("period") >= open_from))
    entities = kept.groupBy(*R.ENTITY).agg(F.max_by(F.struct("period", *R.VALUES, "path", *R.ORDER), F.col("period")).alias("_s")).select(*R.ENTITY, "_s.*")
    sinks.write_batch_table(entities, f"{out}/entities", batch_id)
    still_open = recent.where(~closed).agg(F.min("batch_id")).first()[0]
    progress = (newest_ns, now_open, batch_id + 1 if still_open is None else still_open, batch_id if compact else entities_from)
    sinks.write_batch_table(spark.createDataFrame([progress], PROGRESS_SCHEMA), f"{out}/progress", batch_id)
    return spark.read.schema(snapshots.schema).parquet(f"{out}/snapshots/batch_id={batch_id}")
