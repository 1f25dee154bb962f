"""Switch inventory jobs: read, validate, check structure, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import validation as V
from fleetlens.session import run_dir, write_output
from fleetlens.sources.switch_inventory import read_switch_inventory
from fleetlens.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = read_switch_inventory(read_table(spark, data_dir, "switch_documents"))
    return rows


def switch_inventory_read(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All interface entries; documents that do not parse go to the output ``unparsed_documents``."""
    rows, bad = read_switch_inventory(read_table(spark, data_dir, "switch_documents"))
    write_output(bad, "unparsed_documents", target)
    return rows


def interface_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_interfaces(_rows(spark, data_dir))


def inventory_structure_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.structure_violations(_rows(spark, data_dir))


def vlan_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vlan_reach(_rows(spark, data_dir))


def switch_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validation_summary(V.validate_interfaces(_rows(spark, data_dir)))


def switch_inventory_validation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate every document; write the error, structure and unparsed tables; return the summary."""
    base = target or run_dir(spark, "switch-validation")
    rows, bad = read_switch_inventory(read_table(spark, data_dir, "switch_documents"))
    rows = rows.persist()
    validated = V.validate_interfaces(rows)
    validated.write.mode("overwrite").parquet(f"{base}/interface_errors")
    V.structure_violations(rows).write.mode("overwrite").parquet(f"{base}/structure_violations")
    rows.unpersist()
    write_output(bad, "unparsed_documents", base)
    return V.validation_summary(spark.read.parquet(f"{base}/interface_errors"))
