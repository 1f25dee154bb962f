"""Policy jobs against their DuckDB statements."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from fleetlens.plans import policy as P

from oracle import assert_same

CASES = [(P.intent_compliance, P.INTENT_COMPLIANCE_SQL), (P.flow_policy_summary, P.FLOW_POLICY_SUMMARY_SQL),
         (P.acl_rule_derivation, P.ACL_RULE_DERIVATION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)
