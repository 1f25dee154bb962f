"""Topic records: reading and publishing message topics.

Records have the Kafka source shape ``topic, partition, offset, timestamp, key, value``
(key and value as text). A topic lives either in Kafka (``kafka_options`` given) or in
a folder of Parquet files of that shape, which is how archives and tests carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import path_exists
from fleetlens.sources.tables import spread

RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                 "key string, value string")


def _from_kafka(reader, topic: str, partitions, starting: str, kafka_options: dict):
    reader = reader.format("kafka").options(**kafka_options)
    if partitions is not None:
        assign = '{"%s":[%s]}' % (topic, ",".join(str(p) for p in partitions))
        reader = reader.option("assign", assign)
    else:
        reader = reader.option("subscribe", topic)
    df = reader.option("startingOffsets", starting).load()
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def _after_current_end(spark: SparkSession, stream: DataFrame, source: str, topic: str,
                       file_pattern: str | None) -> DataFrame:
    """Keep only records appended after now: offsets above each partition's current end.

    The current ends (one row per partition, so bounded by the partition count) are read
    once when the stream is defined and frozen, so later files do not move them.
    """
    reader = spark.read.schema(RECORD_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    ends = reader.parquet(source).where(F.col("topic") == topic).groupBy("partition") \
        .agg(F.max("offset").alias("_end")).collect()
    frozen = spark.createDataFrame([(r["partition"], r["_end"]) for r in ends], "partition int, _end bigint")
    return stream.join(F.broadcast(frozen), "partition", "left") \
        .where(F.col("_end").isNull() | (F.col("offset") > F.col("_end"))).drop("_end")


def read_topic(spark: SparkSession, source: str | None, topic: str, partitions=None,
               starting: str = "earliest", stream: bool = False,
               file_pattern: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Read one topic whole or by chosen partitions, keeping partition, offset and broker time.

    ``source`` is a folder (or file) of records; ``file_pattern`` narrows the files of a
    folder. From ``latest`` a batch read is empty and a stream sees only new records.
    """
    reader = spark.readStream if stream else spark.read
    if kafka_options:
        return _from_kafka(reader, topic, partitions, starting, kafka_options)
    reader = reader.schema(RECORD_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    df = reader.parquet(source)
    df = df.where(F.col("topic") == topic).select("topic", "partition", "offset", "timestamp", "key", "value")
    if partitions is not None:
        df = df.where(F.col("partition").isin(list(partitions)))
    if starting == "latest" and not stream:
        df = df.where(F.lit(False))
    if starting == "latest" and stream:
        df = _after_current_end(spark, df, source, topic, file_pattern)
    return df if stream else spread(df)


def tail_messages(records: DataFrame, n: int) -> DataFrame:
    """The last ``n`` records by arrival ``(timestamp, partition, offset)``, ascending.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only ``n`` rows.
    """
    order = [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]
    return records.orderBy(*order).limit(n).orderBy("timestamp", "partition", "offset")


def to_messages(df: DataFrame, key_col: str | None = None, columns: list[str] | None = None,
                order: list[str] | None = None) -> DataFrame:
    """Rows to ``key, value`` messages: the value is JSON of the columns, nulls kept.

    ``order`` names columns whose order the messages shall keep; they travel in ``position``.
    """
    cols = columns or [c for c in df.columns]
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    position = [F.struct(*order).alias("position")] if order else []
    return df.select(key.alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("value"),
                     *position)


def _next_offset(spark: SparkSession, target: str, batch_id: int | None) -> int:
    """The offset from which a topic folder goes on.

    A stream's batch goes on from the newest batch before it that has records; nothing older is
    read. Other writes go on from everything written.
    """
    if not path_exists(spark, target):
        return 0
    earlier = [target] if batch_id is None or batch_id < 0 else (f"{target}/batch_id={i}" for i in range(batch_id - 1, -1, -1))
    for folder in earlier:
        if path_exists(spark, folder):
            written = spark.read.schema(RECORD_SCHEMA + ", batch_id bigint").parquet(folder)
            last = written.where(~F.col("batch_id").eqNullSafe(F.lit(batch_id)) | (F.lit(folder) != target)).agg(F.max("offset")).first()[0]
            if last is not None:
                return last + 1
    return 0


def write_topic(messages: DataFrame, target: str, topic: str, partitions: int = 1,
                kafka_options: dict | None = None, batch_id: int | None = None) -> None:
    """Publish ``key, value`` messages to a topic (Kafka, or a Parquet topic folder).

    In the folder form records of one key land in one partition (hash of the key), in the
    order of ``position`` where the messages have it, and offsets go on from those written
    before. A stream passes its ``batch_id``: writing that batch again replaces it.
    """
    if kafka_options:
        messages.select("key", "value").write.format("kafka").options(**kafka_options) \
            .option("topic", topic).save()
        return
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.hash(F.col("key")), F.lit(partitions))).cast("int")
    placed = messages.withColumn("partition", part)
    if "position" in messages.columns:
        placed = placed.repartitionByRange("partition", "position").sortWithinPartitions("partition", "position")
    offset = F.monotonically_increasing_id() + _next_offset(messages.sparkSession, target, batch_id)
    out = placed.select(F.lit(topic).alias("topic"), "partition", offset.alias("offset"),
                        F.current_timestamp().alias("timestamp"), "key", "value")
    if batch_id is None:
        out.write.mode("append").parquet(target)
    else:
        out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
