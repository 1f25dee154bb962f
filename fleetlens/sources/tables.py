"""Reading the telemetry tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that only the table matches: a stream takes a folder as it is, but a single file only by a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A large table arrives in many splits and is left alone; a small file with a single
    row group would otherwise run all of its row-local parsing in one task. Filters and
    column pruning still reach the scan below the repartition.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_small: bool = False) -> DataFrame:
    """Read one Parquet table of a data folder; scans prune columns and push filters.

    ``spread_small`` spreads a single-split table before CPU-heavy row-local parsing.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_small else df
