"""Topic reads against their DuckDB statements."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from fleetlens.plans import snapshots as P

from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_read_and_tail(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(P.topic_read(spark, d), d, P.TOPIC_READ_SQL)
    assert_same(P.tail_messages(spark, d), d, P.TAIL_MESSAGES_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_times(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(P.event_time_parse(spark, d), d, P.EVENT_TIME_PARSE_SQL)
