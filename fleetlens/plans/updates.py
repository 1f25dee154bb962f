"""Jobs over device notifications: the update log and the views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import events as E
from fleetlens.operators import router_state as R
from fleetlens.operators import updates as U
from fleetlens.session import materialize, run_dir, write_output
from fleetlens.sources import topics
from fleetlens.sources.tables import read_table, table_path

#: Subtrees of the counter and session-state subscriptions.
SUBSCRIBED_PATHS = [
    "interfaces/interface/state/counters",
    "network-instances/network-instance[name=default]/protocols/protocol/bgp/neighbors/neighbor/state/session-state",
]
GET_PREFIX = "network-instances/network-instance[name=default]/protocols/protocol[name=BGP]/bgp"
GET_PATHS = ["neighbors/neighbor/state", "neighbors/neighbor[neighbor-address=10.0.0.1]"]
AS_OF = "2026-03-05T12:00:00Z"
HISTORY_START = "2026-03-03T00:00:00Z"
HISTORY_END_NS = 1772517600000000000
SAMPLE_FROM = "2026-03-02T00:00:00Z"
SAMPLE_TO = "2026-03-09T00:00:00Z"
HOUR_NS = 3600 * 1_000_000_000


def notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gnmi_notifications")


def full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log, _ = U.flatten_notifications(notifications(spark, data_dir))
    return log


def update_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The update log; values that are not one-member JSON objects go to the output ``bad_values``."""
    log, bad = U.flatten_notifications(notifications(spark, data_dir))
    write_output(bad, "bad_values", target)
    return U.log_rows(log)


def update_log_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the update log table and its bad-value output (replaced on rerun); return the table."""
    base = target or run_dir(spark, "update-log")
    log, bad = U.flatten_notifications(notifications(spark, data_dir))
    U.log_rows(log).write.mode("overwrite").partitionBy().parquet(f"{base}/update_log")
    bad.write.mode("overwrite").parquet(f"{base}/update_log_bad")
    return spark.read.parquet(f"{base}/update_log")


def path_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.path_elements(notifications(spark, data_dir))


def canonical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.canonical_paths(U.path_elements(notifications(spark, data_dir)))


def path_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.path_keys(full_log(spark, data_dir))


def session_state_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.session_state_updates(full_log(spark, data_dir)).select(
        "msg_id", "position", "target", "ts_ns", "ts", "neighbor", "state")


def neighbor_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.neighbor_fields(full_log(spark, data_dir))


def history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.history_range(full_log(spark, data_dir), HISTORY_START, HISTORY_END_NS)


def path_subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.select_paths(full_log(spark, data_dir), SUBSCRIBED_PATHS, "state")


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.state_as_of(full_log(spark, data_dir), AS_OF)


def get_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the routers' BGP neighbours report now, as a get request with a prefix and two paths would answer."""
    return U.answer_get(U.state_as_of(materialize(full_log(spark, data_dir))), GET_PREFIX, GET_PATHS, "state")


def on_change_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.changes_only(full_log(spark, data_dir))


def sampled_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.sample_updates(full_log(spark, data_dir), HOUR_NS, SAMPLE_FROM, SAMPLE_TO)


def sync_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.coalesce_until_sync(notifications(spark, data_dir), "stream")


def router_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.assemble_snapshots(full_log(spark, data_dir), 5_000_000_000)


def state_event_relay(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Encode session-state updates as events and publish them to the two event topics."""
    base = target or run_dir(spark, "state-events")
    events = E.encode_state_events(U.session_state_updates(full_log(spark, data_dir)))
    events = materialize(events)
    from pyspark.sql import functions as F
    topics.write_topic(events.where(F.col("format") == "structured").select("key", "value"),
                       f"{base}/topic", "bgp-events", 3)
    topics.write_topic(events.where(F.col("format") == "text").select("key", "value"),
                       f"{base}/topic", "bgp-state", 3)
    return events


def structured_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.decode_structured_events(
        topics.read_topic(spark, table_path(data_dir, "topic_records"), "bgp-events"))


def text_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.parse_state_messages(
        topics.read_topic(spark, table_path(data_dir, "topic_records"), "bgp-state"))


def router_snapshot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """BGP and traffic alerts raised on the snapshots folded from device notifications: the
    collector-to-alerts pipeline without a topic in between."""
    from fleetlens.operators.snapshots import typed_snapshot_alerts
    return typed_snapshot_alerts(router_snapshots(spark, data_dir))


# DuckDB statement of the text-event decoding, over the tables registered as views.
TEXT_STATE_EVENTS_SQL = r"""
WITH e AS (
  SELECT topic, "partition", "offset", json_extract_string(value, '$.message') AS msg,
         make_timestamp(json_extract(value, '$.timestamp')::BIGINT // 1000) AS ts
  FROM topic_records
  WHERE topic = 'bgp-state' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.message') = 'VARCHAR'
    AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT'))
SELECT topic, "partition", "offset", 'anchored' AS mode, ts,
       regexp_extract(msg, '^BGP_NEIGHBOR:(\S+) STATE:([A-Za-z_]+)$', 1) AS neighbor,
       upper(regexp_extract(msg, '^BGP_NEIGHBOR:(\S+) STATE:([A-Za-z_]+)$', 2)) AS state
FROM e WHERE regexp_matches(msg, '^BGP_NEIGHBOR:(\S+) STATE:([A-Za-z_]+)$')
UNION ALL
SELECT topic, "partition", "offset", 'search' AS mode, ts,
       regexp_extract(msg, 'BGP_NEIGHBOR:(\S+)\s+STATE:([A-Za-z_]+)', 1) AS neighbor,
       upper(regexp_extract(msg, 'BGP_NEIGHBOR:(\S+)\s+STATE:([A-Za-z_]+)', 2)) AS state
FROM e WHERE regexp_matches(msg, 'BGP_NEIGHBOR:(\S+)\s+STATE:([A-Za-z_]+)')
"""

STRUCTURED_STATE_EVENTS_SQL = r"""
WITH e AS (
  SELECT topic, "partition", "offset", value FROM topic_records
  WHERE topic = 'bgp-events' AND json_valid(value) AND json_type(value) = 'OBJECT'),
x AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(value, '$.timestamp')::BIGINT END AS ts_ns,
         json_extract_string(value, '$.path.target') AS target,
         CASE WHEN json_type(value, '$.path.elem') = 'ARRAY'
              THEN list_filter(CAST(json_extract(value, '$.path.elem') AS JSON[]),
                               lambda el: json_extract_string(el, '$.name') = 'neighbor') END AS nbs,
         json_extract_string(value, '$.value') AS inner_text
  FROM e),
y AS (
  SELECT topic, "partition", "offset", ts_ns, target,
         json_extract_string(nbs[-1], '$.key."neighbor-address"') AS neighbor,
         CASE WHEN json_valid(inner_text) THEN json_extract_string(inner_text, '$.Value.StringVal') END AS state
  FROM x)
SELECT topic, "partition", "offset", ts_ns, make_timestamp(ts_ns // 1000) AS ts, target, neighbor, state
FROM y WHERE ts_ns IS NOT NULL AND neighbor IS NOT NULL AND state IS NOT NULL
"""

CANONICAL_PATHS_SQL = r"""
WITH entries AS (
  SELECT prefix, unnest(list_concat(COALESCE(list_transform("update", lambda u: u.path), []),
                                    COALESCE("delete", []))) AS p
  FROM (SELECT DISTINCT ON (msg_id) * FROM gnmi_notifications)
  WHERE NOT COALESCE(sync_response, false)),
texts AS (
  SELECT DISTINCT CASE WHEN prefix IS NULL OR prefix = '' THEN regexp_replace(p, '^/+', '')
                       ELSE regexp_replace(prefix, '/+$', '') || '/' || regexp_replace(p, '^/+', '') END AS path_text
  FROM entries),
elems AS (
  SELECT path_text,
         regexp_extract_all(regexp_replace(path_text, '^/+', ''), '[^/\[\]]+(?:\[[^\]]*\])*') AS raw
  FROM texts),
parsed AS (
  SELECT path_text, list_transform(raw, lambda e, i: {
           'name': CASE WHEN i = 1 AND instr(regexp_extract(e, '^[^\[]*'), ':') > 0
                        THEN substr(regexp_extract(e, '^[^\[]*'), instr(regexp_extract(e, '^[^\[]*'), ':') + 1)
                        ELSE regexp_extract(e, '^[^\[]*') END,
           'keys': list_sort(list_transform(regexp_extract_all(e, '\[([^\]]*)\]', 1), lambda s: {
               'k': CASE WHEN instr(s, '=') > 0 THEN substr(s, 1, instr(s, '=') - 1) ELSE s END,
               'v': CASE WHEN instr(s, '=') > 0 THEN substr(s, instr(s, '=') + 1) ELSE '' END}))}) AS el
  FROM elems)
SELECT path_text,
       CASE WHEN len(el) > 0 THEN array_to_string(list_transform(el, lambda x: x.name || array_to_string(
           list_transform(x.keys, lambda kv: '[' || kv.k || '=' || kv.v || ']'), '')), '/') END AS path,
       array_to_string(list_transform(el, lambda x: x.name), '/') AS path_nokeys
FROM parsed
"""

_UPDATE_LOG_CTE = r"""
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM gnmi_notifications),
e AS (
  SELECT msg_id, target, seq, "timestamp" AS ts_ns, prefix, unnest(x) AS x FROM (
    SELECT *, CASE WHEN COALESCE(sync_response, false) THEN NULL ELSE list_concat(
        list_transform(COALESCE("update", []), lambda u, i: {'position': i - 1, 'op': 'update',
                                                               'path': u.path, 'val': u.val}),
        list_transform(COALESCE("delete", []), lambda d, i: {'position': i - 1 + len(COALESCE("update", [])),
                                                               'op': 'delete', 'path': d, 'val': NULL::VARCHAR}))
      END AS x FROM m)),
f AS (
  SELECT msg_id, x.position AS position, target, seq, ts_ns, x.op AS op, x.val AS val,
         CASE WHEN prefix IS NULL OR prefix = '' THEN regexp_replace(x.path, '^/+', '')
              ELSE regexp_replace(prefix, '/+$', '') || '/' || regexp_replace(x.path, '^/+', '') END AS path_text
  FROM e),
g AS (
  SELECT *, regexp_extract_all(regexp_replace(path_text, '^/+', ''), '[^/\[\]]+(?:\[[^\]]*\])*') AS raw,
         CASE WHEN op = 'update' AND json_valid(val) AND json_type(val) = 'OBJECT' AND len(json_keys(val)) = 1
              THEN json_keys(val)[1] END AS vt
  FROM f),
h AS (
  SELECT *,
    CASE WHEN instr(regexp_extract(raw[1], '^[^\[]*'), ':') > 0
         THEN substr(regexp_extract(raw[1], '^[^\[]*'), 1, instr(regexp_extract(raw[1], '^[^\[]*'), ':') - 1) END
      AS origin,
    list_transform(raw, lambda e, i: (CASE WHEN i = 1 AND instr(regexp_extract(e, '^[^\[]*'), ':') > 0
                        THEN substr(regexp_extract(e, '^[^\[]*'), instr(regexp_extract(e, '^[^\[]*'), ':') + 1)
                        ELSE regexp_extract(e, '^[^\[]*') END) || array_to_string(list_transform(
        list_sort(list_transform(regexp_extract_all(e, '\[([^\]]*)\]', 1), lambda s: {
           'k': CASE WHEN instr(s, '=') > 0 THEN substr(s, 1, instr(s, '=') - 1) ELSE s END,
           'v': CASE WHEN instr(s, '=') > 0 THEN substr(s, instr(s, '=') + 1) ELSE '' END})),
        lambda kv: '[' || kv.k || '=' || kv.v || ']'), '')) AS rendered,
    json_extract(val, '$."' || vt || '"') AS member
  FROM g WHERE op = 'delete' OR vt IS NOT NULL),
update_log AS (
  SELECT msg_id, position::INTEGER AS position, target, seq, ts_ns, make_timestamp(ts_ns // 1000) AS ts, op, origin,
         CASE WHEN len(rendered) > 0 THEN array_to_string(rendered, '/') END AS path,
         vt AS value_type,
         CASE WHEN op = 'delete' THEN NULL
              WHEN json_type(member) = 'VARCHAR' THEN NULLIF(json_extract_string(member, '$'), '')
              WHEN json_type(member) = 'NULL' THEN NULL
              ELSE member::VARCHAR END AS value,
         rendered
  FROM h)
"""

UPDATE_LOG_SQL = _UPDATE_LOG_CTE + """
SELECT msg_id, position, target, seq, ts_ns, ts, op, origin, path, value_type, value FROM update_log
"""

HISTORY_RANGE_SQL = _UPDATE_LOG_CTE + """
SELECT msg_id, position, target, ts_ns, op, path, value FROM update_log
WHERE ts_ns >= 1772496000000000000 AND ts_ns < 1772517600000000000
"""

ON_CHANGE_UPDATES_SQL = _UPDATE_LOG_CTE + """,
w AS (
  SELECT *,
    lag(op) OVER o AS prev_op,
    count(*) FILTER (WHERE op = 'update') OVER b AS prior_updates,
    last_value(CASE WHEN op = 'update' THEN {'v': value} END IGNORE NULLS) OVER b AS prev_update
  FROM update_log
  WINDOW o AS (PARTITION BY target, path ORDER BY ts_ns, seq, position),
         b AS (PARTITION BY target, path ORDER BY ts_ns, seq, position
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT msg_id, position, target, ts_ns, op, path, value FROM w
WHERE op = 'delete' OR prior_updates = 0 OR prev_op = 'delete' OR value IS DISTINCT FROM prev_update.v
"""

STATE_AS_OF_SQL = _UPDATE_LOG_CTE + """,
upto AS (SELECT * FROM update_log WHERE ts_ns <= 1772712000000000000),
latest AS (
  SELECT target, path, arg_max({'value_type': value_type, 'value': value, 'ts_ns': ts_ns, 'seq': seq,
                                'position': position}, {'a': ts_ns, 'b': seq, 'c': position}) AS l
  FROM upto WHERE op = 'update' GROUP BY target, path)
SELECT target, path, l.value_type AS value_type, l.value AS value, l.ts_ns AS ts_ns FROM latest u
WHERE NOT EXISTS (
  SELECT 1 FROM upto d
  WHERE d.op = 'delete' AND d.target = u.target
    AND (u.path = d.path OR starts_with(u.path, d.path || '/'))
    AND {'a': d.ts_ns, 'b': d.seq, 'c': d.position} > {'a': u.l.ts_ns, 'b': u.l.seq, 'c': u.l.position})
"""

SYNC_COALESCE_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM gnmi_notifications),
marks AS (SELECT target, min(seq) AS first_marker FROM m WHERE sync_response GROUP BY target),
t AS (
  SELECT m.target, m.seq, m."timestamp", COALESCE(m."update", []) AS upd, COALESCE(m."delete", []) AS del,
         marks.first_marker
  FROM m LEFT JOIN marks ON m.target = marks.target
  WHERE NOT COALESCE(m.sync_response, false))
SELECT target, 0::BIGINT AS batch, arg_max("timestamp", seq) AS "timestamp",
       flatten(list(upd ORDER BY seq)) AS "update", flatten(list(del ORDER BY seq)) AS "delete"
FROM t WHERE first_marker IS NULL OR seq < first_marker GROUP BY target
UNION ALL
SELECT target, row_number() OVER (PARTITION BY target ORDER BY seq)::BIGINT AS batch, "timestamp",
       upd AS "update", del AS "delete"
FROM t WHERE seq > first_marker
"""

SAMPLED_UPDATES_SQL = _UPDATE_LOG_CTE + """,
leaves AS (SELECT target, path, min(ts_ns) AS first_ns FROM update_log WHERE op = 'update' GROUP BY target, path),
events AS (
  SELECT target, path, ts_ns, seq, position, value, true AS alive FROM update_log WHERE op = 'update'
  UNION ALL
  SELECT l.target, l.path, d.ts_ns, d.seq, d.position, NULL AS value, false AS alive
  FROM leaves l JOIN update_log d
    ON d.op = 'delete' AND d.target = l.target AND (l.path = d.path OR starts_with(l.path, d.path || '/'))),
last_per_ns AS (
  SELECT target, path, ts_ns, arg_max({'alive': alive, 'value': value}, {'s': seq, 'p': position}) AS st
  FROM events GROUP BY target, path, ts_ns),
ticks AS (SELECT unnest(range(1772409600000000000, 1773014400000000001, 3600000000000)) AS t),
grid AS (SELECT l.target, l.path, t.t FROM leaves l JOIN ticks t ON t.t >= l.first_ns)
SELECT make_timestamp(g.t // 1000) AS tick, g.target, g.path, e.st.value AS value
FROM grid g ASOF JOIN last_per_ns e ON g.target = e.target AND g.path = e.path AND g.t >= e.ts_ns
WHERE e.st.alive
"""

PATH_SUBSCRIPTION_FILTER_SQL = _UPDATE_LOG_CTE + r""",
named AS (
  SELECT *, list_transform(rendered, lambda e: regexp_extract(e, '^[^\[]*')) AS names FROM update_log)
SELECT msg_id, position, target, ts_ns, op, path, value FROM named
WHERE list_contains(names, 'state') AND (
  (len(names) >= 4 AND names[1] = 'interfaces' AND names[2] = 'interface' AND names[3] = 'state'
   AND names[4] = 'counters')
  OR (len(names) >= 9 AND names[1] = 'network-instances' AND names[2] = 'network-instance'
      AND contains(rendered[2], '[name=default]') AND names[3] = 'protocols' AND names[4] = 'protocol'
      AND names[5] = 'bgp' AND names[6] = 'neighbors' AND names[7] = 'neighbor' AND names[8] = 'state'
      AND names[9] = 'session-state'))
"""

PATH_KEYS_SQL = _UPDATE_LOG_CTE + r""",
named AS (
  SELECT *, list_transform(rendered, lambda e: regexp_extract(e, '^[^\[]*')) AS names FROM update_log),
picked AS (
  SELECT *,
    list_filter(rendered, lambda e: regexp_extract(e, '^[^\[]*') = 'neighbor') AS nbs,
    list_filter(rendered, lambda e: regexp_extract(e, '^[^\[]*') = 'interface') AS ifs
  FROM named)
SELECT msg_id, position, target,
       COALESCE(NULLIF(regexp_extract(nbs[-1], '\[neighbor-address=([^\]]*)\]', 1), ''), 'unknown') AS neighbor,
       COALESCE(NULLIF(regexp_extract(ifs[-1], '\[name=([^\]]*)\]', 1), ''), 'unknown') AS interface,
       names[-1] AS leaf
FROM picked
"""

SESSION_STATE_UPDATES_SQL = _UPDATE_LOG_CTE + r""",
named AS (
  SELECT *, list_transform(rendered, lambda e: regexp_extract(e, '^[^\[]*')) AS names,
         list_filter(rendered, lambda e: regexp_extract(e, '^[^\[]*') = 'neighbor') AS nbs
  FROM update_log WHERE op = 'update'),
keyed AS (
  SELECT *, COALESCE(NULLIF(regexp_extract(nbs[-1], '\[neighbor-address=([^\]]*)\]', 1), ''), 'unknown') AS neighbor,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              THEN list_filter(json_keys(value), lambda k: regexp_full_match(k, '([^:]+:)?session-state'))[1] END
           AS member
  FROM named),
stated AS (
  SELECT msg_id, position, target, ts_ns, ts, neighbor,
         upper(CASE WHEN names[-1] = 'session-state' THEN value
                    WHEN member IS NOT NULL THEN json_extract_string(value, '$."' || member || '"') END) AS state
  FROM keyed WHERE neighbor <> 'unknown')
SELECT * FROM stated WHERE state IS NOT NULL
"""

NEIGHBOR_FIELDS_SQL = _UPDATE_LOG_CTE + r""",
named AS (
  SELECT *, list_transform(rendered, lambda e: regexp_extract(e, '^[^\[]*')) AS names,
         list_transform(rendered, lambda e: regexp_extract(e, '^[^\[]*') = 'neighbor'
                                            AND contains(e, '[neighbor-address=')) AS flags
  FROM update_log WHERE op = 'update'),
based AS (
  SELECT msg_id, position, target, ts, value, names, rendered,
         len(names) - list_position(list_reverse(flags), true) + 1 AS idx
  FROM named WHERE list_contains(flags, true)),
fielded AS (
  SELECT msg_id, position, target, ts, value,
         regexp_extract(rendered[idx], '\[neighbor-address=([^\]]*)\]', 1) AS neighbor,
         array_to_string(list_slice(names, idx + 1, len(names)), '/') AS base,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_keys(value) END AS ks
  FROM based),
plain AS (
  SELECT msg_id, position, target, ts, neighbor, base AS field, value FROM fielded WHERE ks IS NULL),
members AS (
  SELECT msg_id, position, target, ts, neighbor, base, value, unnest(ks) AS k FROM fielded WHERE ks IS NOT NULL),
expanded AS (
  SELECT msg_id, position, target, ts, neighbor,
         CASE WHEN base = '' THEN regexp_replace(k, '^[^:]*:', '')
              ELSE base || '/' || regexp_replace(k, '^[^:]*:', '') END AS field,
         CASE WHEN json_type(value, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(value, '$."' || k || '"')
              WHEN json_type(value, '$."' || k || '"') = 'NULL' THEN NULL
              ELSE json_extract(value, '$."' || k || '"')::VARCHAR END AS value
  FROM members)
SELECT * FROM (SELECT * FROM plain UNION ALL SELECT * FROM expanded)
WHERE value IS NOT NULL AND value <> '' AND field <> ''
"""
