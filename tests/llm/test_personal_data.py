"""All addresses, numbers and secrets here are made up for the test."""

import hashlib
import re

from fleetlens.llm.personal_data import boosted_trees, calibrated_codes, find_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)]


TEXTS = ["mail a@b.c_x@d.e now", "a.b+c%d@x-y.example.com.", "x@y and @z.com a@@b.c", "é🙂 jo@example.org 10.0.0.1", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255",
         "4111 1111 1111 1111", "4111-1111-1111-1111-1", "x4111111111111111y 1 2", "+1 (202) 555-0123, +49.30.1234567 +12", "+1 202 555 0123 4111111111111111 9",
         "4111  1111 1111 1111", None, "", "1 " * 3000, "9" * 50_000, "a" * 50_000, "u@h.io " * 700, "1.1.1.1" * 40, 'token = "9f8a7b6c5d4e3f2a1b0c9d8e"', "jo (at) example (dot) org"]


def test_strict_spans_equal_plain_expressions(docs):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0]), (0, TEXTS[0])]
    got = find_personal_data(docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = plain(TEXTS[r.doc_id or 0])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), r
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k + ":") for w in want) for k in PATTERNS]
        assert set(want) <= set(filter(None, r.spans.split(",")))


def test_trees_learn_what_confirms_candidates(docs):
    scores = boosted_trees([(0b00, 1, 99), (0b01, 5, 95), (0b10, 4, 96), (0b11, 97, 3)], 2)
    assert scores[0b11] > 0.8 > 0.3 > max(scores[0b00], scores[0b01], scores[0b10])
    assert calibrated_codes([(c, h, y, 100) for h in (True, False) for c, y in ((0, 2), (1, 95), (3, 60))], 2, 0.9) == [1]
    rows = [(i, f'token = "{hashlib.md5(str(i).encode()).hexdigest()}"' if i % 2 else f"see {hashlib.md5(str(i).encode()).hexdigest()} and {'word' * 7}") for i in range(200)]
    rows += [(300 + i, f'key: "{hashlib.md5(str(-i).encode()).hexdigest()}"') for i in range(2000)]
    got = {r.doc_id: r.spans for r in find_personal_data(docs(rows)).collect()}
    assert all(got[i] == ("secret:9:41" if i % 2 else "secret:4:36") for i in range(200))


def test_evidence_confirms_what_no_strict_format_matches(docs):
    found = ["jo (at) example (dot) org", "Jo.B[at]mail.example[dot]org", "jo @ example.org", "(202) 555-0123", "202-555-0123", "0049 30 1234567", "4111.1111.1111.1111"]
    rows = [(i, f"Ask {value}. then wait") for i, value in enumerate(found)] + [(20, "phone: 030 1234567"), (21, "Tel. no. 5550123456 now")]
    rows += [(30, "meet (at) noon. Then go"), (31, "on 2024-05-06 12 of 1234567890123456 came"), (32, "recall 20240506")]
    got = {r.doc_id: r.spans for r in find_personal_data(docs(rows)).collect()}
    assert [got[i].split(":", 1)[1] for i in range(len(found))] == [f"4:{4 + len(value)}" for value in found]
    assert [got[i] for i in (20, 21)] == ["number:7:18", "number:9:19"]
    assert [got[i] for i in (30, 31, 32)] == ["", "", ""]


def test_many_spelled_addresses_stay_found(docs):
    got = find_personal_data(docs([(i, f"jo{i} (at) example (dot) org" if i % 2 else f"jo{i}@example.org") for i in range(400)])).collect()
    assert all(r.spans.startswith("contact:0:" if r.doc_id % 2 else "email:0:") for r in got)


def test_a_secret_may_be_long(docs):
    got = find_personal_data(docs([(i, f'key = "{hashlib.md5(str(i).encode()).hexdigest() * 20}"') for i in range(200)])).collect()
    assert {r.spans for r in got} == {"secret:7:647"}


def test_empty_table(docs):
    assert find_personal_data(docs([])).count() == 0
