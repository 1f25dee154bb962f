"""Text state events against their DuckDB statement."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from fleetlens.plans import updates as P

from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_events(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(P.text_state_events(spark, d), d, P.TEXT_STATE_EVENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_structured_events(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(P.structured_state_events(spark, d), d, P.STRUCTURED_STATE_EVENTS_SQL)
