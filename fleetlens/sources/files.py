"""File readers and writers: JSON records, CSV tables, state logs and saved captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import json as J

from fleetlens.operators.sessions import parse_state_log


def decode_json_records(records: DataFrame, schema: str, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """Decode JSON values with a declared schema: (decoded rows, records that do not parse).

    Missing members become null; a value that is not a JSON object goes to the second
    output with its record identity and raw text.
    """
    parsed = records.withColumn("_d", F.from_json(F.col(column), schema,
                                                  {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}))
    ok = J.parse_strict(F.col(column)).isNotNull() & F.regexp_like(F.col(column), F.lit(r"^\s*\{"))
    keep = [c for c in records.columns if c != column]
    good = parsed.where(ok).select(*keep, "_d.*")
    bad = parsed.where(~F.coalesce(ok, F.lit(False))).select(*keep, F.col(column).alias("raw_value"))
    return good, bad


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV folder or file with a header, read with a declared schema (no inference)."""
    return spark.read.option("header", True).schema(schema).csv(path)


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows under a header, replacing or appending to the folder."""
    df.write.mode(mode).option("header", True).csv(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files to ``file, line_no, line`` (1-based line numbers within each file).

    Each file is read whole and split into numbered lines in its own task, so files
    are processed in parallel; a single file must fit in a task's memory.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), "value")
    lines = files.select("file", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("_i", "line"))
    return lines.select("file", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")


def read_state_log(spark: SparkSession, path: str) -> DataFrame:
    """Bar-delimited BGP state log files to ``file, line_no, ts, neighbor, state``."""
    return parse_state_log(read_log_lines(spark, path))


def read_capture_files(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Saved get responses, one JSON document per file (a text banner before the JSON is
    skipped), shaped like ``device_responses`` rows for ``read_captures``."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), "value")
    body = F.regexp_extract(F.col("value"), r"(?s)(\{.*\}|\[.*\])", 1)
    return files.select(
        F.xxhash64("file").alias("response_id"), F.coalesce(F.lit(target), F.col("file")).alias("target"),
        F.lit("get").alias("rpc"), F.lit(None).cast("string").alias("datatype"), F.lit(1).alias("version"),
        F.current_timestamp().alias("captured_at"), body.alias("body"))
