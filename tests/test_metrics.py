"""Metric jobs against their DuckDB statements, and sketch bounds for the approximate quantile."""

import os
import sys

sys.path.insert(0, os.path.dirname(__file__))

import pytest

from fleetlens.plans import metrics as P

from oracle import assert_same

CASES = [
    (P.metrics_extent, P.METRICS_EXTENT_SQL),
    (P.hot_devices, P.HOT_DEVICES_SQL),
    (P.latency_p95, P.LATENCY_P95_SQL),
    (P.latency_outliers, P.LATENCY_OUTLIERS_SQL),
    (P.hot_samples_window, P.HOT_SAMPLES_WINDOW_SQL),
    (P.top_cpu_samples, P.TOP_CPU_SAMPLES_SQL),
    (P.metrics_replay, P.METRICS_REPLAY_SQL),
    (P.device_hotspot_overview, P.DEVICE_HOTSPOT_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


def test_approx_quantile_within_rank_bounds(spark, data_root):
    import pandas as pd
    d = os.path.join(data_root, "sf0.01")
    m = pd.read_parquet(f"{d}/device_metrics.parquet")
    m = m[m.latency_ms.notna()]
    for r in P.latency_p95_approx(spark, d).collect():
        vals = m[m.device_id == r["device_id"]].latency_ms
        n = len(vals)
        assert r["p95_lat"] in set(vals)
        assert (vals < r["p95_lat"]).sum() <= 0.96 * n
        assert (vals <= r["p95_lat"]).sum() >= 0.94 * n


def test_sorted_load_doubles(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    table = str(tmp_path / "m")
    first = P.metrics_sorted_load(spark, d, table).collect()[0]
    second = P.metrics_sorted_load(spark, d, table).collect()[0]
    assert second["rows"] == 2 * first["rows"]
    assert (second["min_ts"], second["max_ts"]) == (first["min_ts"], first["max_ts"])
