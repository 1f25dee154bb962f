"""Update log and its views against DuckDB statements."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from fleetlens.plans import updates as P

from oracle import assert_same

CASES = [(P.update_log, P.UPDATE_LOG_SQL), (P.history_range, P.HISTORY_RANGE_SQL),
         (P.on_change_updates, P.ON_CHANGE_UPDATES_SQL), (P.state_as_of, P.STATE_AS_OF_SQL),
         (P.sync_coalesce, P.SYNC_COALESCE_SQL), (P.sampled_updates, P.SAMPLED_UPDATES_SQL),
         (P.path_subscription_filter, P.PATH_SUBSCRIPTION_FILTER_SQL), (P.path_keys, P.PATH_KEYS_SQL),
         (P.session_state_updates, P.SESSION_STATE_UPDATES_SQL), (P.neighbor_fields, P.NEIGHBOR_FIELDS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)
