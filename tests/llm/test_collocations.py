"""Phrases counted by filters against plain counting; the texts are made up of few words so that phrases repeat."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from fleetlens.llm import quotient_filter as Q
from fleetlens.llm.bit_table import BitTable
from fleetlens.llm.collocations import collocations


def plain(rows, least, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        found = []
        for phrase, a in candidates.items():
            score, _, left, right = min((int(Fraction(2_000_000 * a, f[phrase[:k]] + f[phrase[k:]])), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            longer = [n for p, n in candidates.items() if len(p) > len(phrase) and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if all(100 * n < 80 * a for n in longer):
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(3, 1000), (6, 5)])
def test_phrases_equal_plain_counting(spark, least, top):
    pick = random.Random(least)
    words = ["the", "The", "of", "é", "État", "x", "new", "york", "\x00", "a-b", "🙂"]
    rows = [("".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\x0b"]) for _ in range(pick.randint(0, 60))), pick.choice(["en", "fr", "", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("  ", "de"), ("!", "it"), ("on and " * 3000, "en"), ("New York City", "en")] + [("New York City hall", "en")] * 9
    docs = spark.createDataFrame([(t, lang, None, 1, "k", 5) for t, lang in rows], "text string, lang string, doc_id long, n long, key string, words int")
    got = [tuple(r) for r in collocations(docs, least, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()]
    assert sorted(got) == plain(rows, least, top)


def test_filters_give_back_every_sequence_and_count():
    random_ids = np.random.default_rng(0)
    for length in (1, 2, 4):
        grams = random_ids.integers(0, 1 << 64, (3000, length), np.uint64, endpoint=False)
        grams[:50] = grams[50:100]
        keys, counts = Q.merged(Q.scramble(grams), random_ids.integers(1, 600, 3000))
        assert len(keys) == 2950 and (np.sort(Q.restore(keys), axis=0) == np.sort(grams[50:], axis=0)).all()
        for bits in (0, 3):
            back = [Q.unpack(row, bits) for row in Q.pack(keys, counts, bits)]
            assert len(back) == 1 << bits
            assert (np.concatenate([k for k, _ in back]) == keys).all() and (np.concatenate([n for _, n in back]) == counts).all()


def test_bit_table_never_misses_a_member(spark):
    members = np.random.default_rng(1).integers(-1 << 63, 1 << 63, 500)
    table = BitTable.of(spark.createDataFrame([(int(m),) for m in members], "id long"))
    assert table.has(members.view(np.uint64)).all() and table.has(np.arange(10_000, dtype=np.uint64) << np.uint64(20)).mean() < 0.2


def test_empty_table(docs):
    assert collocations(docs([])).count() == 0
