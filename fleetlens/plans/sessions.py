"""Session-history jobs: poll counts, bands, durations, latest states and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import sessions as X
from fleetlens.operators import snapshots as S
from fleetlens.plans import updates
from fleetlens.plans.snapshots import REPORT_NOW, decoded_snapshots, telemetry_records
from fleetlens.session import run_dir
from fleetlens.sources import topics
from fleetlens.sources.tables import read_table

HUB_ROUTER = "rtr-hub-01"


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_polls")


def poll_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.poll_state_counts(_polls(spark, data_dir))


def recent_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.recent_state_counts(_polls(spark, data_dir), 100)


def coded_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.code_states(S.neighbor_series(decoded_snapshots(spark, data_dir)))


def state_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.state_bands(coded_series(spark, data_dir))


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.state_durations(state_bands(spark, data_dir))


def latest_neighbor_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.latest_neighbor_states(S.neighbor_series(decoded_snapshots(spark, data_dir)))


def last_n_points(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return X.last_n_per_key(S.neighbor_series(decoded_snapshots(spark, data_dir)), n)


def counter_series(spark: SparkSession, data_dir: str, router: str = HUB_ROUTER,
                   interface: str | None = None) -> DataFrame:
    return X.counter_series(S.interface_series(decoded_snapshots(spark, data_dir)), router, interface)


def interface_traffic_matrix(spark: SparkSession, data_dir: str, last: int = 10) -> DataFrame:
    tail = topics.tail_messages(telemetry_records(spark, data_dir), last)
    good, _ = S.decode_snapshots(tail, REPORT_NOW)
    return X.traffic_matrix(S.interface_series(good))


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_snapshots(spark, data_dir)
    return X.entity_catalog(d, S.neighbor_series(d), S.interface_series(d))


def session_history_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed session history, also written as a header CSV folder (replaced on each run)."""
    history = X.session_history(_polls(spark, data_dir))
    X.write_state_csv(history, target or f"{run_dir(spark, 'session-history')}/csv")
    return history


def state_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.parse_state_log(read_table(spark, data_dir, "state_log_lines"))


def session_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session states that snapshots, device updates, both event topics, pollers and state logs report, in one history."""
    snapshots = decoded_snapshots(spark, data_dir).where("parsed_ts is not null")
    return X.merge_histories({
        "snapshot": S.neighbor_series(snapshots), "update": updates.session_state_updates(spark, data_dir),
        "event": updates.structured_state_events(spark, data_dir), "message": updates.text_state_events(spark, data_dir).where("mode = 'search'"),
        "poll": X.session_history(_polls(spark, data_dir)), "log": state_log_load(spark, data_dir)})


def neighbor_flap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.flap_report(session_history_merge(spark, data_dir))


def neighbor_dashboard(spark: SparkSession, data_dir: str, router: str = HUB_ROUTER,
                       newest: int | None = None) -> DataFrame:
    """Dashboard view of one router from all its stored events, or its ``newest`` ones if a number
    is given: the latest state of each neighbour and how many bands of equal state it went
    through, one row per neighbour."""
    from pyspark.sql import functions as F

    from fleetlens.operators import stored as St
    own = St.stored_events(telemetry_records(spark, data_dir)).where(F.col("router") == router)
    decoded = St.stored_as_snapshots(own if newest is None else St.latest_events(own, newest))
    series = S.neighbor_series(decoded)
    latest = X.latest_neighbor_states(series)
    bands = X.state_bands(S.code_states(series)).groupBy("router", "neighbor").agg(
        F.count(F.lit(1)).alias("bands"))
    return latest.join(bands, ["router", "neighbor"], "left") \
        .select("router", "neighbor", "state", "ts", F.coalesce("bands", F.lit(0)).alias("bands"))


# DuckDB statements of the same results, over the tables registered as views.
POLL_STATE_COUNTS_SQL = r"""
WITH p AS (
  SELECT router, try_cast(trim("timestamp") AS TIMESTAMPTZ) AS ts,
         regexp_replace(session_state, '^\s+|\s+$', '', 'g') AS s
  FROM session_polls
  WHERE regexp_matches(trim("timestamp"), '(?i)(z|[+-]\d{2}:?\d{2})$')),
c AS (
  SELECT router, ts, upper(substr(s, 1, 1)) || lower(substr(s, 2)) AS st
  FROM p WHERE ts IS NOT NULL AND s IS NOT NULL AND s <> '')
SELECT router, ts,
       count(*) FILTER (WHERE st = 'Established') AS established,
       count(*) FILTER (WHERE st = 'Active') AS active,
       count(*) FILTER (WHERE st = 'Connect') AS connect,
       count(*) FILTER (WHERE st = 'Idle') AS idle,
       count(*) FILTER (WHERE st = 'Opensent') AS opensent,
       count(*) FILTER (WHERE st = 'Openconfirm') AS openconfirm,
       count(*) FILTER (WHERE st NOT IN ('Established', 'Active', 'Connect', 'Idle', 'Opensent', 'Openconfirm'))
         AS other
FROM c GROUP BY router, ts
"""

STATE_LOG_LOAD_SQL = r"""
WITH s AS (
  SELECT file, line_no, string_split(line, '|') AS parts FROM state_log_lines),
t AS (
  SELECT file, line_no,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS t0,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS nb,
         upper(regexp_replace(parts[3], '^\s+|\s+$', '', 'g')) AS st
  FROM s WHERE len(parts) = 3)
SELECT file, line_no, try_cast(t0 || 'Z' AS TIMESTAMPTZ) AS ts, nb AS neighbor, st AS state
FROM t
WHERE regexp_matches(t0, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
  AND try_cast(t0 || 'Z' AS TIMESTAMPTZ) IS NOT NULL AND nb <> '' AND st <> ''
"""

_ZONED_POLLS_CTE = r"""
WITH p AS (
  SELECT router, source, try_cast(trim("timestamp") AS TIMESTAMPTZ) AS ts, neighbor_address, session_state
  FROM session_polls
  WHERE regexp_matches(trim("timestamp"), '(?i)(z|[+-]\d{2}:?\d{2})$')
    AND try_cast(trim("timestamp") AS TIMESTAMPTZ) IS NOT NULL)
"""

SESSION_HISTORY_LOAD_SQL = _ZONED_POLLS_CTE + r"""
SELECT router, source, ts, regexp_replace(neighbor_address, '^\s+|\s+$', '', 'g') AS neighbor,
       NULLIF(upper(regexp_replace(session_state, '\s+', '', 'g')), '') AS state
FROM p
"""

RECENT_STATE_COUNTS_SQL = _ZONED_POLLS_CTE + r""",
polls AS (
  SELECT router, ts, row_number() OVER (PARTITION BY router ORDER BY ts DESC) AS r
  FROM (SELECT DISTINCT router, ts FROM p)),
states AS (
  SELECT unnest(['established', 'active', 'connect', 'init', 'idle', 'openconfirm', 'opensent']) AS state),
cnt AS (
  SELECT router, ts, lower(regexp_replace(session_state, '^\s+|\s+$', '', 'g')) AS s, count(*) AS n
  FROM p GROUP BY ALL)
SELECT pl.router, (1 - pl.r)::INTEGER AS step, st.state, COALESCE(c.n, 0)::BIGINT AS n
FROM polls pl CROSS JOIN states st
LEFT JOIN cnt c ON c.router = pl.router AND c.ts = pl.ts AND c.s = st.state
WHERE pl.r <= 100
"""
