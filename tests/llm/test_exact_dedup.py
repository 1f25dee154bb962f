import hashlib
from collections import defaultdict

from fleetlens.llm.exact_dedup import exact_copies, frequent_values

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_copies_equal_a_plain_grouping(docs, odd_rows):
    rows = odd_rows + [(100 + i, "frequent text", "s") for i in range(50)]
    for counters in (3, 10_000):
        got = exact_copies(docs(rows), counters).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)


def test_empty_table(docs):
    assert exact_copies(docs([])).count() == 0


def test_frequent_values_misses_none_above_the_bound(spark):
    values = [b"a"] * 40 + [b"b"] * 30 + [bytes([i]) for i in range(60)]
    df = spark.createDataFrame([(bytearray(v),) for v in values], "digest binary").repartition(4)
    found = {bytes(r[0]) for r in frequent_values(df, "digest", 9).collect()}
    assert {b"a", b"b"} <= found and len(found) <= 9
