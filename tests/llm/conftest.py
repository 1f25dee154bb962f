"""Small made-up rows with the odd cases every corpus job must take: nulls, blanks, repeats, long texts."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size int, print string, key string, target string"


def documents(spark, rows):
    """rows of (doc_id, text) or (doc_id, text, source); the extra columns clash with names the jobs use inside."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", None, "x", 1, "y", "z", None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture
def docs(spark):
    return lambda rows: documents(spark, rows)


def sentence(seed, n):
    """n invented words that differ by seed."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 99991}" for i in range(n))


@pytest.fixture
def odd_rows():
    base = [sentence(k, 60) for k in range(8)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(20, base[0]), (21, base[0].upper()), (22, base[1] + " tail"), (23, base[2].replace("w", "W", 3))]
    rows += [(30, None), (31, ""), (32, " \t\n"), (33, "one"), (34, "one two"), (35, "é ü ñ   x"), (35, "é ü ñ   x")]
    rows += [(None, base[3]), (40, "again " * 3000), (41, "again " * 3000), (42, sentence(50, 5000))]
    return [(*r, f"s{i % 4}" if i % 5 else None) for i, r in enumerate(rows)]
