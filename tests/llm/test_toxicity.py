"""The terms and sentences here are made up for the test."""

import pytest

from fleetlens.llm.toxicity import Lexicon, context_features, drop_toxic, fit_toxicity, learn_terms, score_toxicity


def near(a, b):
    """Equal, or one letter changed, added, left out or swapped with the next."""
    if a == b:
        return True
    cut = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    letters = sorted(set(b))
    return b in {x + y[1:] for x, y in cut if y} | {x + c + y for x, y in cut for c in letters} \
        | {x + c + y[1:] for x, y in cut if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cut if len(y) > 1}


def test_lexicon_equals_plain_edit_distance():
    terms = ["grumbo", "grumpy", "zorky", "zap", "blorf*"]
    lexicon = Lexicon(terms)
    words = ["grumbo", "grmbo", "grumbbo", "grubmo", "rgumbo", "grumb", "grumboo", "gumbo", "gramba", "zorky", "z0rky", "zokry", "zap", "zip", "za",
             "blorf", "blorfing", "blorging", "", "zorkyx", "xzorky", "ozrky", "grumbyo", "grupmy"]
    for word in words:
        exact = word in terms or word.startswith("blorf")
        want = 1 if exact else 2 if any(near(t, word) for t in terms if len(t) >= 5 and "*" not in t) else 0
        assert lexicon.match(word) == want, word


def test_context_tells_quotation_from_abuse():
    lexicon = Lexicon(["grumbo"])
    abuse, quoted = context_features("you are a grumbo and I mean it", lexicon), context_features('the word "grumbo" was used', lexicon)
    assert abuse[0] and abuse[3] and not abuse[2]
    assert quoted[2] and not quoted[0] and not quoted[3]


@pytest.fixture
def labelled(docs):
    rows = []
    for i in range(240):
        words = [f"w{(i * 37 + k * k) % 700}" for k in range(30)]
        if i % 4 == 0:
            words[i % 30] = ("grumbo", "blorf" + "abcdefgh"[i // 4 % 8], "zorky")[i // 12 % 3]
        rows.append((i, " ".join(words)))
    return docs(rows), {i: int(i % 4 == 0) for i in range(240)}


def test_learned_model_on_held_out_rows(spark, docs, labelled):
    texts, labels = labelled
    train = spark.createDataFrame([(i, v) for i, v in labels.items() if i % 3] + [(None, 1), (5, None), (999, 0)], "doc_id long, toxic int")
    model = fit_toxicity(texts, train)
    assert {"grumbo", "zorky", "blorf*"} <= set(model.terms) and len(model.terms) < 6
    got = {r.doc_id: r for r in score_toxicity(texts, model).collect()}
    assert all(got[i].predicted == v for i, v in labels.items() if i % 3 == 0)
    odd = docs([(1, None), (2, ""), (3, " \n"), (None, "grumbo"), (4, "fine " * 50_000 + "grumbo zorky"), (4, "x")])
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, model).collect())
    assert {r.doc_id for r in drop_toxic(odd, model).collect()} >= {1, 2, 3} and drop_toxic(odd, model).columns == odd.columns


def test_no_labels_and_no_rows(spark, docs):
    model = fit_toxicity(docs([(1, "x")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.terms == () and score_toxicity(docs([]), model).count() == 0
    assert learn_terms(spark.createDataFrame([("x", 1)], "text string, toxic int")) == ()
