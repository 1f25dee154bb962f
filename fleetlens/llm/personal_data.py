"""Personal data in texts: strict formats, and further candidates chosen by boosted trees."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.spans import find_all

_LOCAL = "[A-Za-z0-9._%+-]"
#: The strict kinds in their order. Matches start at the first letter or digit that can begin one, which
#: look-behind and possessive repeats find without trying every later letter of a long run again.
STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generous formats that propose further spans.
LOOSE = {
    "contact": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[a-z0-9-]++\x20?(?:\.|\(dot\)|\[dot\])\x20?[a-z0-9-]++(?:(?:\x20?\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\])\x20?)[a-z0-9-]++)*+",
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){7,}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?![A-Za-z0-9+/_-])",
}
KINDS = [*STRICT, *LOOSE]
_LINK = r"(?:\W{1,3}(?:no|nr|number|me|us|at|on|is)){0,2}\W{0,4}$"
_CUES = {
    "contact": r"(?i)(?<![a-z])(?:e-?mail|mail|contact|write|address)" + _LINK,
    "number": r"(?i)(?<![a-z])(?:(?:tele|cell)?phone|tel|call|fax|mobile|cell|contact|card|visa|account|ssn|passport)s?" + _LINK,
}
_ASSIGNED = r"(?i)(?:token|key|secret|password|passwd|pwd|credential)s?\W{0,5}$"


#: A plain piece of text that every match holds, which spares most texts the search.
_HINTS = {"email": ("@",), "contact": ("@", "(at)", "[at]"), "phone": ("+",)}


def matches(text: Column, kind: str) -> Column:
    """All matches of a format from left to right."""
    return find_all(text, STRICT.get(kind) or LOOSE[kind], _HINTS.get(kind, ()))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    def part(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + part(place)) % 10 == 0


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"),
    "card": lambda value: _luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _address(value: Column) -> Column:
    """Whether a contact is an e-mail address once its spelled or spaced signs are the plain ones."""
    signs = F.regexp_replace(value, r"(?i)\x20?[(\[]at[)\]]\x20?|\x20@\x20", "@")
    return F.regexp_replace(signs, r"(?i)\x20?[(\[]dot[)\]]\x20?", ".").rlike(rf"^{_LOCAL}+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}}\z")


def _known_number(value: Column) -> Column:
    """Whether a number is written like a national or international phone number, or is a card number in groups."""
    national = value.rlike(r"^(?:\+?1[\x20.-]?)?\(?[2-9][0-9]{2}\)?[\x20./-]{1,2}[2-9][0-9]{2}[\x20.-][0-9]{4}\z")
    abroad = value.rlike(r"^(?:\+|00)[1-9][0-9]{0,2}[\x20()./-]") & F.length(_digits(value)).between(10, 17)
    card = value.rlike(r"^[0-9]{4}(?:[\x20./-]{1,2}[0-9]{4}){3}\z") & _luhn(_digits(value))
    return national | abroad | card


#: What confirms a candidate that no strict format matches.
_EVIDENCE = {
    "contact": lambda m: _address(m["value"]) | m["before"].rlike(_CUES["contact"]),
    "number": lambda m: _known_number(m["value"]) | m["before"].rlike(_CUES["number"]),
    "secret": lambda m: m["before"].rlike(_ASSIGNED),
}


def _features(kind: str, m: Column) -> list[Column]:
    """Yes-or-no features of a candidate's format; what confirms it is none of them, so that equal forms without a cue are found too."""
    value, digits = m["value"], F.length(_digits(m["value"]))
    return [F.lit(kind == "contact"), F.lit(kind == "number"), digits >= 10, digits >= 14, digits >= 16, value.rlike(r"[\x20()./-]"), value.rlike("^[+(]"),
            value.rlike("[A-Z]") & value.rlike("[a-z]"), value.rlike("^[0-9A-Fa-f]+$"), value.contains("@"), value.rlike(r"^(?:19|20)[0-9]{2}[\x20./-]")]


def _candidates(text: Column, strict: Column) -> Column:
    """Loose matches with the code of their features, whether a strict span covers part of them, and whether there is other evidence for them."""
    def judged(kind: str):
        def judge(m: Column) -> Column:
            code = sum((F.when(feature, 1 << i).otherwise(0) for i, feature in enumerate(_features(kind, m))), F.lit(0))
            known = F.exists(strict, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
            return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), code.alias("code"), known.alias("known"),
                            _EVIDENCE[kind](m).alias("confirmed"))
        return judge

    return F.concat(*(F.coalesce(F.transform(matches(text, kind), judged(kind)), F.array()) for kind in LOOSE))


def _strict_spans(text: Column) -> Column:
    """The valid matches of all strict formats as (start, kind, end), in that order."""
    def spans(i: int, kind: str) -> Column:
        valid = F.filter(matches(text, kind), lambda m: _VALID[kind](m["value"]))
        return F.coalesce(F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end"))), F.array())

    return F.array_sort(F.concat(*(spans(i, kind) for i, kind in enumerate(STRICT))))


def boosted_trees(rows: Sequence[tuple[int, float, float]], bits: int, rounds: int = 40, rate: float = 0.3) -> dict[int, float]:
    """Gradient boosting of two-level trees on yes-or-no features: the probability of each feature code.

    ``rows`` has, for each code, how many candidates were confirmed and how many not; as the
    codes are few, these counts stand for all candidates of the corpus.
    """
    margin = dict.fromkeys((code for code, _, _ in rows), 0.0)

    def leaf(part: list[tuple[int, float, float]]) -> tuple[float, float]:
        """Newton step and gain."""
        slope = sum(g for _, g, _ in part)
        bend = sum(h for _, _, h in part) + 1.0
        return slope / bend, slope * slope / bend

    def split(part: list[tuple[int, float, float]]) -> tuple[float, list, list]:
        options = []
        for bit in range(bits):
            sides = [x for x in part if x[0] >> bit & 1], [x for x in part if not x[0] >> bit & 1]
            options.append((leaf(sides[0])[1] + leaf(sides[1])[1], *sides))
        return max(options, key=lambda o: o[0])

    for _ in range(rounds):
        graded = []
        for code, yes, no in rows:
            p = 1 / (1 + math.exp(-margin[code]))
            graded.append((code, yes - (yes + no) * p, (yes + no) * p * (1 - p)))
        for side in split(graded)[1:]:
            for part in split(side)[1:]:
                step = max(-4.0, min(4.0, leaf(part)[0]))
                for code, _, _ in part:
                    margin[code] += rate * step
    return {code: 1 / (1 + math.exp(-m)) for code, m in margin.items()}


def calibrated_codes(counts: Sequence[tuple[int, bool, int, int]], bits: int, precision: float) -> list[int]:
    """Feature codes to redact, from (code, for calibration, confirmed, all).

    The trees learn from one half of the documents. The threshold is the lowest score from
    which on the other half's candidates are confirmed with at least ``precision``.
    """
    learn = [(code, yes, n - yes) for code, held, yes, n in counts if not held]
    scores = boosted_trees(learn, bits) if learn else {}
    held = sorted(((scores[code], yes, n) for code, other, yes, n in counts if other and code in scores), reverse=True)
    limit, right, seen = 2.0, 0, 0
    for i, (score, yes, n) in enumerate(held):
        right, seen = right + yes, seen + n
        if right >= precision * seen and (i + 1 == len(held) or held[i + 1][0] < score):
            limit = score
    return sorted(code for code, score in scores.items() if score >= max(limit, 0.5))


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """Spans of personal data in whole texts.

    E-mail and IP addresses, card and phone numbers that keep the strict formats are always
    reported. Generous formats propose further, overlapping candidates: contacts, numbers and
    secrets. Evidence confirms some of them: a valid address once "(at)" and "(dot)" are signs, the
    usual form of a phone or card number, a cue word before, or an assignment to a secret's name.
    Confirmed contacts and numbers are added. A candidate's format gives one of at most 2,048
    feature codes; counts per code over all texts, of those that no strict span covers, train
    boosted trees, and a calibrated threshold selects the codes whose candidates are added
    without evidence of their own. An added span never overlaps a strict one.

    Null texts count as empty and have no spans. Repeated rows and null ids are kept; other
    columns are ignored; an empty table gives no rows. Returns doc_id, n_email, n_ip, n_card,
    n_phone, base_sha256 (of the strict spans as kind:start:end) and spans (all of them).
    """
    text = F.coalesce("text", F.lit(""))
    spans = stored(docs.select("doc_id", "text", _strict_spans(text).alias("strict"))
                   .select("doc_id", "strict", _candidates(text, F.col("strict")).alias("loose")), "spans")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    counts = spans.select(held.alias("held"), F.explode("loose").alias("c")).filter("not c.known").groupBy("c.code", "held").agg(F.count_if("c.confirmed").alias("yes"), F.count("*").alias("n"))
    codes = calibrated_codes([(r.code, r.held, r.yes, r.n) for r in counts.collect()], 11, precision)
    sure = lambda c: c["confirmed"] & (c["kind"] != KINDS.index("secret"))
    chosen = F.filter("loose", lambda c: ~c["known"] & (sure(c) | c["code"].isin(codes)))
    added = F.transform(chosen, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long")
    return spans.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(STRICT)), F.sha2(joined(F.col("strict")), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("strict", added))).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in all documents."""
    return find_personal_data(table(spark, data_dir, "documents"))
