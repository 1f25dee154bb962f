from itertools import combinations

import numpy as np
import xxhash

from fleetlens.llm.near_dedup import near_copies, near_links, near_pairs


def plain_print(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    group = {n: {n} for n in nodes}
    for a, b in combinations(nodes, 2):
        if linked(a, b) and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return group


def test_groups_equal_a_plain_comparison(docs, odd_rows):
    rows = odd_rows + [(200 + i, odd_rows[-1][1] + f" extra{i}", "s") for i in range(6)]
    prints = {(r[0], r[1]): plain_print(r[1]) for r in rows}
    group = plain_groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    want = []
    for doc_id, text, *_ in rows:
        own = prints[doc_id, text]
        want.append((doc_id, f"{own:016x}", min(i for (i, _), p in prints.items() if p in group[own] and i is not None)))
    assert sorted(map(tuple, near_copies(docs(rows)).collect()), key=str) == sorted(want, key=str)


def test_empty_table(docs):
    assert near_copies(docs([])).count() == 0


def test_bit_sliced_distances():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 63, 12, np.int64)
    prints = np.concatenate([base[rng.integers(0, 12, 300)] ^ (np.int64(1) << rng.integers(0, 63, 300)) ^ (np.int64(1) << rng.integers(0, 63, 300))])
    groups = np.sort(rng.integers(0, 3, 300))
    for radius in (0, 1, 3, 4):
        got = {(int(i), int(j)) for a, b in near_pairs(prints, groups, radius) for i, j in zip(a, b, strict=True)}
        want = {(i, j) for i, j in combinations(range(300), 2)
                if groups[i] == groups[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
        assert got == want


def test_a_split_bucket_loses_no_link(spark):
    values = [(1 << 40) + (1 << i) for i in range(30)] + [(1 << 50) + i for i in range(8)]
    df = spark.createDataFrame([(v,) for v in values], "print long")
    linked = plain_groups(values, lambda a, b: (a ^ b).bit_count() <= 3)
    for bucket in (4, 4096):
        pairs = {tuple(r) for r in near_links(df, 3, bucket=bucket).collect()}
        assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
        got = plain_groups(values, lambda a, b: (a, b) in pairs or (b, a) in pairs)
        assert got == linked
