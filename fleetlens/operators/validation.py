"""Switch inventory validation: per-interface rule errors, structure checks, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.switch_inventory import vlan_ok

_INTEGER = r"^[+-]?[0-9]+\z"


def validate_interfaces(rows: DataFrame) -> DataFrame:
    """All rule errors of each interface, in rule order; ``valid`` when there are none."""
    name, desc, mode, speed = F.col("name"), F.coalesce(F.col("description"), F.lit("")), F.col("mode"), \
        F.col("speed")
    speed_int = F.regexp_like(speed, F.lit(_INTEGER))
    access, trunk = mode == "access", mode == "trunk"
    checks = [
        F.when(name.isNull() | ~F.regexp_like(name, F.lit(r"Ethernet0/[0-9]+\z")), "invalid_name"),
        F.when(~F.length(desc).between(4, 50), "invalid_description"),
        F.when(~F.coalesce(mode.isin("access", "trunk"), F.lit(False)), "invalid_mode"),
        F.when(speed.isNull(), "missing_speed").when(~speed_int, "speed_not_integer")
        .when(speed.try_cast("decimal(38,0)") < 0, "invalid_speed"),
        F.when(F.coalesce(access, F.lit(False)),
               F.when(F.col("access_vlan").isNull(), "missing_access_vlan")
               .when(~vlan_ok(F.col("access_vlan")), "invalid_access_vlan")),
        F.when(F.coalesce(trunk, F.lit(False)),
               F.when(F.col("trunked_vlan").isNull(), "missing_trunked_vlan")
               .when(~F.forall(F.col("trunked_vlan"), vlan_ok), "invalid_trunked_vlan")),
    ]
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return rows.select("doc_id", "hostname", "position", "name", errors.alias("errors")) \
        .withColumn("valid", F.size("errors") == 0)


def structure_violations(rows: DataFrame) -> DataFrame:
    """Repeated names, repeated trunk VLANs and VLAN fields under the wrong mode."""
    w = Window.partitionBy("doc_id", "name").orderBy("position")
    dup_name = rows.where(F.col("name").isNotNull()).withColumn("_r", F.row_number().over(w)) \
        .where(F.col("_r") > 1).select("doc_id", "hostname", "position", "name",
                                        F.lit("duplicate_name").alias("violation"),
                                        F.lit(None).cast("string").alias("detail"), F.lit(0).alias("occurrence"))
    vl = F.coalesce(F.col("trunked_vlan"), F.array().cast("array<string>"))
    dup_vlan = rows.select("doc_id", "hostname", "position", "name", F.posexplode(vl).alias("_i", "_v"), vl.alias("_l")) \
        .where(F.array_contains(F.slice(F.col("_l"), 1, F.col("_i")), F.col("_v")) & (F.col("_i") > 0)) \
        .select("doc_id", "hostname", "position", "name", F.lit("duplicate_trunk_vlan").alias("violation"),
                F.col("_v").alias("detail"), F.col("_i").cast("int").alias("occurrence"))
    wrong_access = rows.where(F.col("has_access_vlan") & ~F.coalesce(F.col("mode") == "access", F.lit(False))) \
        .select("doc_id", "hostname", "position", "name", F.lit("access_vlan_outside_access").alias("violation"),
                F.lit(None).cast("string").alias("detail"), F.lit(0).alias("occurrence"))
    wrong_trunk = rows.where(F.col("has_trunked_vlan") & ~F.coalesce(F.col("mode") == "trunk", F.lit(False))) \
        .select("doc_id", "hostname", "position", "name", F.lit("trunked_vlan_outside_trunk").alias("violation"),
                F.lit(None).cast("string").alias("detail"), F.lit(0).alias("occurrence"))
    return dup_name.unionByName(dup_vlan).unionByName(wrong_access).unionByName(wrong_trunk)


def validation_summary(validated: DataFrame) -> DataFrame:
    """Interface count and pass/fail per document."""
    return validated.groupBy("doc_id").agg(F.first("hostname").alias("hostname"),
                                           F.count(F.lit(1)).alias("interfaces"),
                                           F.bool_and("valid").alias("all_valid"))


def vlan_reach(rows: DataFrame) -> DataFrame:
    """Per document and VLAN its access ports and trunks, how many other switches trunk it, and whether its ports are cut off.

    VLANs count as numbers from 1 to 4094, other entries not at all. Other captures of the same
    switch (by hostname) do not count as other switches.
    """
    numbers = F.array_distinct(F.transform(F.filter("trunked_vlan", vlan_ok), lambda v: v.cast("int")))
    ports = rows.where((F.col("mode") == "access") & vlan_ok(F.col("access_vlan"))).select("doc_id", "hostname", F.col("access_vlan").cast("int").alias("vlan"), F.lit(1).alias("port"), F.lit(0).alias("trunk"))
    trunks = rows.where("mode = 'trunk'").select("doc_id", "hostname", F.explode(numbers).alias("vlan"), F.lit(0).alias("port"), F.lit(1).alias("trunk"))
    own = ports.unionByName(trunks).groupBy("doc_id", "hostname", "vlan").agg(F.sum("port").alias("access_ports"), F.sum("trunk").alias("trunks"))
    carriers = trunks.where(F.col("hostname").isNotNull()).select("hostname", "vlan").distinct()
    # At most 4,094 rows.
    spread = F.broadcast(carriers.groupBy("vlan").agg(F.count(F.lit(1)).alias("_switches")))
    found = own.join(spread, "vlan", "left").join(carriers.withColumn("_own", F.lit(1)), ["hostname", "vlan"], "left") \
        .withColumn("elsewhere", F.coalesce("_switches", F.lit(0)) - F.coalesce("_own", F.lit(0)))
    cut_off = (F.col("access_ports") > 0) & ((F.col("trunks") == 0) | (F.col("elsewhere") == 0))
    return found.select("doc_id", "hostname", "vlan", "access_ports", "trunks", F.col("elsewhere").cast("bigint").alias("elsewhere"), cut_off.alias("cut_off"))
