"""What a job cannot read or apply is written beside its result, and read back here."""

import json

import pandas as pd

from fleetlens.plans import policy


def test_rules_are_deployed_once(spark, small_dir, tmp_path):
    assert policy.intent_self_healing(spark, small_dir, str(tmp_path)).count() > 0
    assert policy.intent_self_healing(spark, small_dir, str(tmp_path)).count() == 0
