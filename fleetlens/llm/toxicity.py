"""Toxicity of texts: a learned lexicon, found despite misspellings, weighed by its context."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table

EDGES = ".,;:!?\"'()[]{}<>*_-|&%$#~`“”„«»‘’…¡¿"
QUOTES = set("\"“”„«»‘’`'")
#: Words of speech about a word or a speaker, which turn a slur into a report.
REPORTING = {"said", "says", "called", "wrote", "quote", "quoted", "word", "term", "sagte", "nannte", "wort", "dit", "mot", "dijo", "palabra"}
#: Words that turn to the reader.
ADDRESS = {"you", "your", "you're", "du", "dich", "ihr", "tu", "toi", "vous", "tú", "usted", "eres"}
STEMS = range(4, 8)


@dataclass
class _Node:
    next: dict[str, _Node] = field(default_factory=dict)
    word: bool = False
    stem: bool = False


class Lexicon:
    """A trie of words and stems, intersected with the Levenshtein automaton of the text's word.

    A stem, written with a final ``*``, matches every word that it begins. A word of at least
    ``fuzzy`` letters also matches with one letter changed, added, left out, or swapped with
    the next. A state is the set of (trie node, edits) that the letters read so far allow;
    its successors are worked out once and kept, so known words cost a dictionary step a letter.
    """

    def __init__(self, terms: Iterable[str], fuzzy: int = 5):
        self.nodes, long = _Node(), _Node()
        for term in terms:
            for root in [self.nodes] + [long] * (term[-1:] != "*" and len(term) >= fuzzy):
                for letter in term.rstrip("*"):
                    root = root.next.setdefault(letter, _Node())
                root.word, root.stem = root.word or term[-1:] != "*", root.stem or term[-1:] == "*"
        self.sets = [{(id(self.nodes), 0): (self.nodes, 0, ""), (id(long), 1): (long, 1, "")}]
        self.steps: list[dict[str, int]] = [{}]
        self.known = {frozenset(self.sets[0]): 0}

    def _step(self, state: int, letter: str) -> int:
        """The state after ``letter``; -1 if nothing can match any more, -2 once a stem has matched.

        Edits: 0 exact, 1 one edit still free, 2 used, 3 used by a swap whose second letter is due.
        """
        after: dict[tuple, tuple] = {}

        def add(node: _Node, edits: int, due: str = "") -> None:
            after[id(node), edits, due] = (node, edits, due)

        for node, edits, due in self.sets[state].values():
            child = node.next.get(letter)
            if edits == 3:
                if due == letter:
                    add(node, 2)
                continue
            if child:
                if child.stem and not edits:
                    return -2
                add(child, edits)
            if edits == 1:
                add(node, 2)
                for other, below in node.next.items():
                    if other != letter:
                        add(below, 2)
                    if letter in below.next:
                        add(below.next[letter], 2)
                        add(below.next[letter], 3, other)
        if not after:
            return -1
        key = frozenset(after)
        if key not in self.known:
            self.known[key] = len(self.sets)
            self.sets.append(after)
            self.steps.append({})
        return self.known[key]

    def match(self, word: str) -> int:
        """0: no term, 1: a term as it is written, 2: a misspelled one."""
        state, steps = 0, self.steps
        for letter in word:
            then = steps[state].get(letter)
            if then is None:
                then = steps[state][letter] = self._step(state, letter)
            if then < 0:
                return 1 if then == -2 else 0
            state = then
        ends = [edits for node, edits, _ in self.sets[state].values()
                if edits != 3 and node.word or edits == 1 and any(below.word for below in node.next.values())]
        return 0 if not ends else 1 if 0 in ends else 2


def context_features(text: str, lexicon: Lexicon, window: int = 5) -> list[float]:
    """What the terms of ``lexicon`` and the ``window`` words around each say about a whole text.

    Exact, misspelled and quoted terms, terms aimed at the reader, different terms (all as
    logarithms), and terms per hundred words. A term counts as quoted if it stands in quotation
    marks or near a reporting word, unless it is aimed at the reader.
    """
    words = text.lower().split()
    found = {word: kind for word in set(words) if (kind := lexicon.match(word.strip(EDGES)))}
    if not found:
        return [0.0] * 6
    counts, total = [0, 0, 0, 0], 0
    for at, word in enumerate(words):
        kind = found.get(word)
        if kind:
            near = {w.strip(EDGES) for w in words[max(0, at - window):at + window + 1]}
            aimed = bool(near & ADDRESS)
            quoted = not aimed and bool(near & REPORTING or QUOTES & {word[0], word[-1]})
            total += 1
            counts[2 if quoted else kind - 1] += 1
            counts[3] += aimed
    return [*map(math.log1p, [*counts, len(found)]), min(5.0, 100 * total / len(words))]


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]


def _forms(text: str) -> set[str]:
    words = {word.strip(EDGES) for word in text.lower().split()}
    return {word for word in words if 2 < len(word) < 40} | {word[:k] + "*" for word in words for k in STEMS if len(word) > k}


def _count_forms(texts: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each word and stem occurs; only those of ``wanted``, if given."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                counts: Counter[str] = Counter()
                for text in batch.column(0).slice(at, 200):
                    forms = _forms(text.as_py() or "")
                    counts.update(forms & wanted if wanted is not None else forms)
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["form", "n"])

    return texts.select("text").mapInArrow(count, "form string, n long").groupBy("form").agg(F.sum("n").alias("n"))


def learn_terms(sample: DataFrame, least: int = 4, doubt: float = 0.01) -> tuple[str, ...]:
    """Words and stems that mark the toxic texts of ``sample`` (text, toxic).

    A form is taken if its share of toxic texts is so far above the usual one that fewer
    than ``doubt`` such forms would be expected by chance among all that were tried. Of forms
    that begin each other, the strongest stays, and the longest of equally strong ones.
    """
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ()
    marked = dict(_count_forms(sample.filter("toxic = 1")).filter(F.col("n") >= least).collect())
    others = dict(_count_forms(sample.filter("toxic = 0"), frozenset(marked)).collect())
    usual, gains = toxic / (toxic + clean), {}
    for form, hits in marked.items():
        misses = others.get(form, 0)
        share = hits / (hits + misses)
        if share >= 0.8:
            gains[form] = hits * math.log(share / usual) + (misses * math.log((1 - share) / (1 - usual)) if misses else 0)
    enough, chosen, starts = math.log(max(1, len(marked)) / doubt), [], set()
    for form in sorted(gains, key=lambda f: (-round(gains[f], 6), -len(f.rstrip("*")), f)):
        bare = form.rstrip("*")
        if gains[form] >= enough and bare not in starts and not any(bare[:k] + "*" in chosen for k in STEMS):
            chosen.append(form)
            starts |= {bare[:k] for k in range(1, len(bare) + 1)}
    return tuple(chosen)


def _fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (labels - p) - ridge * w)
    return tuple(map(float, w))


def _signature(text: str) -> int:
    """A number that near copies of a text mostly share."""
    words = text.lower().split()
    return min((xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) >> 1 for i in range(max(1, len(words) - 2))), default=0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> ToxicityModel:
    """Learn terms and weights from at most ``sample`` of the texts in ``labels`` (doc_id, toxic), drawn by hash.

    Near copies count once, so that the words of an often repeated text do not pass for
    terms. Of different labels for one doc_id the toxic one counts. Rows with a null label are left out; without labels of both kinds every text
    gets the same score.
    """
    chosen = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("signature", pa.array([_signature(t.as_py() or "") for t in batch.column(0)], pa.int64()))

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    signed = stored(texts.mapInArrow(sign, "text string, toxic int, signature long"), "labelled")
    rows = stored(signed.dropDuplicates(["signature", "toxic"]), "sample")
    terms = learn_terms(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            found = [context_features(t.as_py() or "", lexicon) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["features", "toxic"])

    seen = rows.select("text", "toxic").mapInArrow(features, "features array<double>, toxic int").collect()
    return ToxicityModel(terms, _fit_weights(np.array([r[0] for r in seen]).reshape(-1, 6), np.array([r[1] for r in seen], float)))


def _scores(texts: pa.Array, lexicon: Lexicon, model: ToxicityModel) -> np.ndarray:
    weights = np.array(model.weights)
    found = np.array([context_features(t.as_py() or "", lexicon) for t in texts]).reshape(-1, len(weights) - 1)
    return 1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold``) of each row's whole text.

    Null, empty and blank texts have no terms and get the score of such texts. Repeated rows
    score alike, a null doc_id is kept, other columns are ignored, an empty table gives no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), lexicon, model))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double") \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``; nothing is shuffled."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), lexicon, model) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(labels: DataFrame) -> DataFrame:
    """``labels`` with ``held_out``: a third of the rows, by checksum of the id, that no model may learn from."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return labels.withColumn("held_out", F.coalesce(third, F.lit(False)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, held_out(table(spark, data_dir, "labels")).filter("not held_out"))
    return held_out(score_toxicity(docs, model)).select("doc_id", "held_out", "score", "predicted")
