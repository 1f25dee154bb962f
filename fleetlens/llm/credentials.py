"""Credentials in texts: strict formats, and further values that belong to few owners rather than being copied everywhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.spans import find_all, once

_ASSIGN = r"[\"']?+\x20*+[:=]\x20*+[\"']?+"
_NAMES = "(?:password|passwd|secret|token|api_?key)"
_MORE_NAMES = "(?:pwd|passphrase|credentials?|private_?key|access_?key|account_?key|connection_?string|bearer|authorization)"
_VALUE = "[A-Za-z0-9+/_.=-]"
#: The strict kinds in their order. Repeats are possessive, since what may follow them never continues them.
STRICT = {
    "assign": rf"(?i){_NAMES}{_ASSIGN}{_VALUE}++",
    "access": "AKIA[A-Z0-9]{16,}+",
    "hex": "(?<![0-9a-f])[0-9a-f]{24,}+",
}
#: Generous formats that propose further values: assignments to other names, and long mixed words.
LOOSE = {
    "named": rf"(?i)(?<![a-z]){_MORE_NAMES}{_ASSIGN}{_VALUE}{{8,}}+",
    "key": r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9.])",
}
KINDS = [*STRICT, *LOOSE]
#: Enough characters for a credential behind the sign of an assignment.
_LONG_ENOUGH = rf"(?i)^{_NAMES}{_ASSIGN}{_VALUE}{{6,}}+\z"
_SPAN = "array<struct<start:int,kind:int,end:int,digest:binary>>"


def _secret(kind: str, value: Column) -> Column:
    """The credential itself: of an assignment what stands behind the sign."""
    return F.regexp_replace(value, rf"(?i)^{_NAMES if kind == 'assign' else _MORE_NAMES}{_ASSIGN}", "") if kind in ("assign", "named") else value


def _looks_random(value: Column) -> Column:
    """Digits among letters and many different characters, as in generated keys but not in words, paths or numbers."""
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(value, ""))) >= 10)


_VALID = {
    "assign": lambda value: value.rlike(_LONG_ENOUGH),
    "access": lambda value: F.lit(True),
    "hex": lambda value: F.lit(True),
    "named": lambda value: F.lit(True),
    "key": _looks_random,
}


def _spans(text: Column, kind: str) -> Column:
    pattern = STRICT.get(kind) or LOOSE[kind]
    valid = F.filter(find_all(text, pattern, ("AKIA",) if kind == "access" else ()), lambda m: _VALID[kind](m["value"]))
    spans = F.transform(valid, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)), m["end"], F.unhex(F.md5(_secret(kind, m["value"])))))
    return F.coalesce(spans.cast(_SPAN), F.array().cast(_SPAN))


def _apart(spans: Column, taken: Column) -> Column:
    """``spans`` that overlap none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def _all_spans(text: Column) -> Column:
    """Every strict span, then the proposed ones beside them; of overlapping proposals the first kind stays."""
    strict = reduce(lambda a, b: F.concat(a, b), (_spans(text, kind) for kind in STRICT))
    return reduce(lambda found, kind: once(found, lambda taken: F.concat(taken, _apart(_spans(text, kind), taken))), LOOSE, strict)


def owned_values(candidates: DataFrame, most_owners: int, most_repositories: int) -> DataFrame:
    """Digests found with at most so many owners and repositories, from rows of (digest, owner, repository).

    Rows are first reduced to distinct repositories, so a value copied a million times is one
    row per repository before it is gathered by digest.
    """
    places = candidates.select("digest", "owner", "repository").distinct()
    by_owner = places.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")) \
        .filter((F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))


def find_credentials(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 2, most_repositories: int = 20) -> DataFrame:
    """Spans of credentials in whole texts.

    Assignments to secret names, access key ids and long hexadecimal words are always reported.
    Generous formats propose assignments to further names and long mixed words. Over the whole
    corpus the distinct repositories and owners of each value are counted: one that stands with
    more than ``most_owners`` owners or in more than ``most_repositories`` repositories is a widely
    copied example, any other looks live. Proposed spans are added only if they look live;
    ``live`` lists all spans that do, strict ones included.

    Columns ``owner`` and ``repository`` name who holds a text and where; null is an owner, or a
    repository, like any other. Null texts count as empty and have no spans. Repeated rows and
    null ids are kept; other columns are ignored; an empty table gives no rows.
    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the strict spans as
    kind:start:end), spans (all of them) and live.
    """
    found = stored(docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                               F.monotonically_increasing_id().alias("row"), _all_spans(F.coalesce("text", F.lit(""))).alias("found")), "credentials")
    each = found.select("row", "owner", "repository", F.explode("found").alias("span")).select("*", F.col("span.digest").alias("digest"))
    owned = stored(owned_values(each, most_owners, most_repositories), "owned")
    # Values of very many spans are set aside before the join. There can be only 10,000 of them.
    total = each.count()
    frequent = each.groupBy("digest").count().filter(F.col("count") > total / 10_000).join(owned, "digest", "left_anti").select("digest")
    live = each.join(F.broadcast(frequent), "digest", "left_anti").join(owned.select("digest"), "digest", "left_semi") \
        .groupBy("row").agg(F.collect_set(F.struct("span.start", "span.kind", "span.end")).alias("live"))
    all_spans = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    judged = found.join(live, "row", "left").select("doc_id", F.array_sort(all_spans).alias("found"), F.array_sort(F.coalesce("live", F.array())).alias("live"))
    strict = F.filter("found", lambda s: s["kind"] < len(STRICT))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    return judged.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(STRICT)), F.sha2(joined(strict), 256).alias("base_sha256"),
                         joined(F.array_sort(F.array_union(strict, "live"))).alias("spans"), joined(F.col("live")).alias("live"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in all documents; a document is a repository of its source."""
    return find_credentials(table(spark, data_dir, "documents"))
