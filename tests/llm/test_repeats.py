"""Removal of repeated lines, strings and phrases against plain versions that compare everything."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import repeats
from fleetlens.llm.bit_table import BitTable
from fleetlens.llm.line_dedup import drop_repeated_chunks, line_chunks
from fleetlens.llm.phrase_dedup import _hashed, deep_nodes, drop_repeated_phrases
from fleetlens.llm.repeats import Windows
from fleetlens.llm.suffix_dedup import _bytes, drop_earlier_strings, suffix_array
from tests.llm.conftest import sentence


@pytest.fixture
def rows(odd_rows):
    """Copies, shared passages in many surroundings, edits, and periodic texts."""
    rng = random.Random(5)
    passage, line = sentence(77, 60), sentence(78, 40)
    out = [r[:2] for r in odd_rows if r[0] not in (None, 40, 41, 42, 35)] + [(None, sentence(3, 60)), (36, "é ü ñ   x")]
    for i in range(30):
        words = [f"q{rng.randrange(10**6)}" for _ in range(50)]
        at = rng.randrange(50)
        out.append((100 + i, " ".join(words[:at] + [line if i % 3 else passage[rng.randrange(40):]] + words[at:])))
    out += [(200, "ab " * 90), (201, "ab " * 60 + "x"), (202, "abc" * 70), (203, passage + " " + passage), (204, passage[:100]), (205, passage[:99])]
    return out


def order(row):
    return (row[0] is not None, row[0] or 0)


def plain_strings(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=order):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if text[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(text[at:at + length])
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((doc_id, len(text), sum(gone), sum(1 for part in bytes(gone).split(b"\0") if part), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def plain_phrases(rows, length):
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    seen = Counter(tuple(w[at:at + length]) for _, w in split for at in range(len(w) - length + 1))
    out = []
    for doc_id, words in split:
        gone = {at + k for at in range(len(words) - length + 1) if seen[tuple(words[at:at + length])] > 1 for k in range(length)}
        out.append((doc_id, len(words), len(gone), hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowd", [1000, 3])
def test_strings_equal_a_plain_search(docs, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats.repeated_windows, "__defaults__", (26, crowd))
    monkeypatch.setattr(repeats, "_PIECE", 1 << 18)
    assert sorted(map(tuple, drop_earlier_strings(docs(rows)).collect()), key=str) == plain_strings(rows, 100)


def test_texts_that_differ_in_single_places(docs):
    """Made-up copies with one to three changed letters, so that equal surroundings hold different middles."""
    rng = random.Random(7)
    base = [sentence(i, 120) for i in range(4)]
    edited = []
    for i in range(120):
        text = list(rng.choice(base)[rng.randrange(200):])
        for _ in range(rng.randint(1, 3)):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        edited.append((i, "".join(text)))
    assert sorted(map(tuple, drop_earlier_strings(docs(edited)).collect()), key=str) == plain_strings(edited, 100)


@pytest.mark.parametrize("crowd", [1000, 3])
def test_phrases_equal_a_plain_search(docs, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats.repeated_windows, "__defaults__", (26, crowd))
    assert sorted(map(tuple, drop_repeated_phrases(docs(rows)).collect()), key=str) == plain_phrases(rows, 35)


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_split_trees_find_the_same_nodes():
    rng = random.Random(2)
    texts = [[rng.choice([b"a", b"b"]) for _ in range(40)] for _ in range(5)]
    want = Counter(tuple(t[at:at + 4]) for t in texts for at in range(37))
    for most in (1, 10, 10**6):
        got = {tuple(texts[i][at:at + 4]): len(node) for node in deep_nodes(texts, 4, most) for i, at in node[:1]}
        assert got == {k: n for k, n in want.items() if n > 1}


def plain_lines(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=order):
        lines, left = (text or "").encode().split(b"\n"), []
        for a, b in line_chunks(lines, 2, 4):
            chunk = b"\n".join(lines[a:b])
            if b - a < 2 or not chunk.strip() or chunk not in seen:
                left += lines[a:b]
            if b - a > 1:
                seen.add(chunk)
        out.append((doc_id, len(lines), len(lines) - len(left), b"\n".join(left).decode()))
    return sorted(out, key=str)


def test_lines_equal_a_plain_search(docs):
    shared = [sentence(i, 4) for i in range(40)]
    rows = [(i, "\n".join([sentence(1000 + i, 3), *shared[i % 7:], "", "", sentence(2000 + i, 3)])) for i in range(20)]
    rows += [(50, None), (51, ""), (52, "\n\n\n\n\n\n\n\n"), (53, "\n".join(shared * 3)), (None, "\n".join(shared)), (54, "one line")]
    got = sorted(map(tuple, drop_repeated_chunks(docs(rows)).collect()), key=str)
    assert got == plain_lines(rows) and sum(r[2] for r in got) > 300


def test_boundaries_resist_shifts():
    lines = [sentence(i, 4).encode() for i in range(200)]
    chunks = lambda ls: {tuple(ls[a:b]) for a, b in line_chunks(ls, 2, 4)}
    assert len(chunks(lines) - chunks([b"new", *lines])) <= 1


def test_empty_tables_and_repeated_rows(docs):
    twice = docs([(1, sentence(1, 60))] * 2)
    assert [r.n_removed for r in drop_earlier_strings(twice).collect()] == [0, 0]
    assert [r.n_removed for r in drop_repeated_phrases(twice).collect()] == [60, 60]
    assert [r.n_removed for r in drop_repeated_chunks(twice).collect()] == [0, 0]
    for job in (drop_earlier_strings, drop_repeated_phrases, drop_repeated_chunks):
        assert job(docs([])).count() == 0


def test_texts_are_cut_alike_in_any_company():
    """Copies must be cut alike whatever stands before them; blank, short and long texts are mixed in."""
    texts = [sentence(i, 20 + 15 * (i % 9)).encode() for i in range(60)] + [b"", b"short", b" \t\x0b ", sentence(99, 60_000).encode(), b""]
    for windows in (Windows(_bytes, None, 100, 32, 34), Windows(_hashed, None, 35, 12, 6)):
        everything = BitTable(np.full(16, 0xFFFFFFFFFFFFFFFF, np.uint64))
        alone = [windows.segments(pa.array([text], pa.binary()), everything) for text in texts]
        for i, found in enumerate(alone):
            found[0] = found[0] + i
        together = windows.segments(pa.array(texts, pa.binary()), everything)
        assert len(together[0]) > 1000
        assert all((a == np.concatenate(b)).all() for a, b in zip(together, zip(*alone, strict=True), strict=True))


def test_segments_travel_once(spark):
    """Whether a segment stands elsewhere is decided with one shuffle, as more would fill the disks."""
    segments = spark.createDataFrame([((i % 3, i), i, 1, i % 4, i % 2, False) for i in range(12)],
                                     "doc struct<doc_id:long,hash:long>, start long, count long, key long, digest long, again boolean")
    for keep_first, again in ((True, 8), (False, 12)):
        judged = repeats._judged(segments, keep_first)
        assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert judged.where("again").count() == again and judged.where("lead").count() == 4


def test_copies_in_one_batch_leave_one_for_all():
    """A frequent passage must not send all its copies to the task of one key."""
    columns = np.ones(6, np.int64), np.array([5, 5, 5, 6, 5, 5]), np.array([9, 9, 9, 7, 8, 9])
    again, spoken_for = repeats._settled(np.array([4, 2, 7, 1, 3, 2]), *columns, True)
    assert again.tolist() == spoken_for.tolist() == [True, False, True, False, False, False]
    again, spoken_for = repeats._settled(np.array([4, 2, 7, 1, 3, 2]), *columns, False)
    assert again.tolist() == [True, True, True, False, False, True] and spoken_for.tolist() == [True, False, True, False, False, False]
