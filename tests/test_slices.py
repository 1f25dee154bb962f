"""Order operators that work in slices of time, against plain Python on made-up events."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import time as T
from fleetlens.operators.slices import equal_runs, running_sums, widest_gaps
from fleetlens.operators.updates import coalesce_until_sync


@pytest.fixture(scope="module")
def events():
    pick = random.Random(3)
    rows = [(k, pick.randint(0, 300), i, pick.choice(["a", "a", "b", None])) for i in range(400) for k in [pick.choice("xxxyz")]]
    return sorted([*rows, ("lone", 5, 999, None)])


@pytest.fixture
def table(spark, events):
    return spark.createDataFrame(events, "k string, t long, n int, v string").repartition(3)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_runs_gaps_and_sums_do_not_depend_on_the_slices(table, events, width):
    slice_of = T.floor_div(F.col("t"), width)
    want = []
    for k, own in groupby(events, key=lambda e: e[0]):
        runs = [list(run) for _, run in groupby(own, key=lambda e: e[3])]
        want += [(k, run[0][3], run[0][1:3], run[-1][1:3], after[0][1:3] if after else None, len(run)) for run, after in zip(runs, [*runs[1:], None])]
    got = [(r.k, r.v, tuple(r.first), tuple(r.last), r.next and tuple(r.next), r.events) for r in equal_runs(table, ["k"], ["t", "n"], "v", slice_of).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    times = {k: [e[1] for e in own] for k, own in groupby(events, key=lambda e: e[0])}
    gaps = {r[0]: tuple(r[1:]) for r in widest_gaps(table, ["k"], "t", slice_of).collect()}
    assert gaps == {k: (len(t), t[0], t[-1], max((b - a for a, b in zip(t, t[1:])), default=None)) for k, t in times.items()}

    sums = {(r.k, r.t, r.n): r.s for r in running_sums(table.select("k", "t", "n", F.col("n").alias("s")), ["k"], ["t", "n"], slice_of, ["s"]).collect()}
    for k, own in groupby(events, key=lambda e: e[0]):
        total = 0
        for _, t, n, _ in own:
            total += n
            assert sums[k, t, n] == total


def test_polls_start_a_new_batch_at_every_marker(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice("ab"), i * 37, i, [(f"p{i}", "1")] if i % 5 else None, [f"d{i}"], i % 11 == 0) for i in range(3000)]
    notes = spark.createDataFrame(rows + rows[:50], "msg_id long, target string, seq long, timestamp long, `update` array<struct<path:string,val:string>>, `delete` array<string>, sync_response boolean")
    want, batch = {}, {"a": 0, "b": 0}
    for _, target, _, ts, ups, dels, marker in rows:
        if marker:
            batch[target] += 1
        else:
            old = want.get((target, batch[target]), (0, [], []))
            want[target, batch[target]] = (ts, old[1] + (ups or []), old[2] + dels)
    got = {(r.target, r.batch): (r.timestamp, [tuple(u) for u in r["update"]], r["delete"]) for r in coalesce_until_sync(notes, "poll").collect()}
    assert got == want
