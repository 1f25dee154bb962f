"""Periodic runs against a search of every period; the texts are made up of few words so that runs are many."""

import hashlib
import random

import numpy as np

from fleetlens.llm.periodic_runs import collapse_runs, run_report, word_runs
from fleetlens.llm.suffix_tree import CommonStarts


def plain_runs(words, exponent, shortest):
    found = []
    for period in range(1, len(words) // exponent + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
                if length >= max(shortest, exponent * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts(count, seed):
    pick = random.Random(seed)
    for _ in range(count):
        words = [pick.choice("abcd"[:pick.randint(1, 4)]) for _ in range(pick.randint(0, 40))]
        yield words[:pick.randint(0, 9)] + words[3:3 + pick.randint(1, 6)] * pick.randint(0, 7) + words[9:]


def test_runs_equal_a_search_of_every_period():
    for words in made_up_texts(1500, 1):
        for exponent, shortest in ((4, 6), (3, 1), (2, 2)):
            assert word_runs([w.encode() for w in words], exponent, shortest) == plain_runs(words, exponent, shortest), words


def test_common_starts_equal_comparing_value_by_value():
    values = [1, 2, 1, 2, 1, 3, 1, 2, 1, 2, 1, 2, 3, 3, 3]
    starts = CommonStarts(values)
    pairs = [(i, j) for i in range(len(values) + 1) for j in range(len(values) + 1) if i != j]
    want = [next((n for n, (a, b) in enumerate(zip(values[i:], values[j:])) if a != b), len(values) - max(i, j)) for i, j in pairs]
    assert starts.lengths(*np.array(pairs).T).tolist() == want


def test_report_of_whole_texts(docs):
    texts = [" ".join(words) for words in made_up_texts(60, 2)] + [None, "", " \n", "so so so so so so\x0bwell é é é é é é é", "la " * 20_000, "x y " * 5 + "z"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0])]
    got = run_report(docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r.doc_id or 0] or "").split()
        runs = [(0, 20_000, 1)] if len(words) == 20_000 else plain_runs(words, 4, 6)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()


def test_kept_text_and_empty_table(docs):
    assert [r.text for r in collapse_runs(docs([(1, "we go on and on and on and on and on  now")])).collect()] == ["we go on and now"]
    assert collapse_runs(docs([])).count() == 0 == run_report(docs([])).count()
