"""The alert measures as SQL functions over typed router snapshots.

``register_sql_functions(spark)`` defines session functions usable from ``spark.sql``:

- ``total_in_packets(interfaces)``: exact sum of input counters; a null list, item or
  counter counts as 0.
- ``neighbor_down(bgp_neighbors)``: true when a neighbour's state, stripped of white
  space and upper-cased, is not ESTABLISHED (a missing state is down); false for an
  empty or null list.
- ``make_detail(ts, router, interfaces, bgp_neighbors)``: JSON of the four values, null
  lists as ``[]``, null scalars kept.

They are SQL-bodied functions, so Catalyst inlines them like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

INTERFACES_TYPE = "ARRAY<STRUCT<name: STRING, in_packets: BIGINT, out_packets: BIGINT>>"
NEIGHBORS_TYPE = "ARRAY<STRUCT<neighbor_ip: STRING, state: STRING>>"

FUNCTIONS = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION total_in_packets(interfaces {INTERFACES_TYPE})
        RETURNS BIGINT
        RETURN coalesce(aggregate(interfaces, 0L, (acc, x) -> acc + coalesce(x.in_packets, 0L)), 0L)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION neighbor_down(bgp_neighbors {NEIGHBORS_TYPE})
        RETURNS BOOLEAN
        RETURN coalesce(exists(bgp_neighbors, n -> coalesce(
            upper(regexp_replace(n.state, '^\\\\s+|\\\\s+$', '')) != 'ESTABLISHED', true)), false)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION make_detail(ts STRING, router STRING,
            interfaces {INTERFACES_TYPE}, bgp_neighbors {NEIGHBORS_TYPE})
        RETURNS STRING
        RETURN to_json(named_struct('ts', ts, 'router', router,
                                    'interfaces', coalesce(interfaces, array()),
                                    'bgp_neighbors', coalesce(bgp_neighbors, array())),
                       map('ignoreNullFields', 'false'))""",
]


def register_sql_functions(spark: SparkSession) -> None:
    for statement in FUNCTIONS:
        spark.sql(statement)
