"""Rows without an id, with a shared id, or repeated whole, in the stages that drop documents."""

import corpus_pipeline
from tests.llm.conftest import sentence


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def rows(*found):
    return sorted(found, key=str)


A, B, C = sentence(1, 60), sentence(2, 60), sentence(3, 60)


def test_copies_are_told_apart_by_id_and_text(spark, docs):
    given = docs([(1, A), (1, A), (2, A), (1, B), (None, A), (None, C), (None, C), (4, None), (4, "")])
    exact = corpus_pipeline.exact_dedup(spark, given, "")
    assert [(i, t or "") for i, t in kept(exact)] == rows((2, A), (1, B), (None, C), (4, ""))
    near = corpus_pipeline.near_dedup(spark, given, "")
    assert [(i, t or "") for i, t in kept(near)] == rows((1, A), (1, B), (None, C), (4, ""))
    assert exact.columns == near.columns == given.columns


def test_leaks_are_told_apart_by_id_and_text(spark, docs, tmp_path):
    spark.createDataFrame([("t", A)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    given = docs([(1, A), (1, B), (None, A), (None, C)])
    assert kept(corpus_pipeline.decontamination(spark, given, str(tmp_path))) == rows((1, B), (None, C))


def test_each_source_takes_its_share_of_words_whatever_the_ids(spark, docs):
    """Half of the rows share one id or have none, and some repeat whole."""
    given = [(None if i % 4 == 0 else 7 if i % 4 == 1 else i, sentence(i // 2 if i % 8 > 5 else i, 3 + i % 9), "ab"[i % 2]) for i in range(300)]
    mixed = corpus_pipeline.mixing(spark, docs(given), "").collect()
    words = {s: sum(len(t.split()) for _, t, source in given if source == s) for s in "ab"}
    taken = {s: sum(len(r.text.split()) * r.mix_copies for r in mixed if r.source == s) for s in "ab"}
    for source, weight in (("a", 1), ("b", 2)):
        assert abs(taken[source] - sum(words.values()) * weight / 3) <= 12, (taken, words)
    assert len({(r.doc_id, r.text) for r in mixed}) == len(mixed)
    assert corpus_pipeline.mixing(spark, docs([]), "").count() == 0


def test_the_whole_pipeline_on_a_small_corpus(spark, tmp_path):
    """Made-up documents: a toxic one, a copy, a near copy and a leaked test item go; the clean ones stay."""
    clean = [(i, sentence(i, 3000 if i == 1 else 80), "ab"[i % 2]) for i in range(40)]
    toxic = [(100 + i, sentence(200 + i, 40) + " vileterm " * 3, "a") for i in range(20)]
    extra = [(200, clean[0][1], "a"), (201, clean[1][1] + " end", "b"), (202, "so " + sentence(999, 60), "a")]
    spark.createDataFrame(clean + toxic + extra, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i >= 100)) for i, *_ in clean + toxic], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("t", sentence(999, 60))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        left.append({r.doc_id for r in docs.collect()})
    everything = {i for i, *_ in clean + toxic + extra}
    assert left[0] == everything - {i for i, *_ in toxic}
    assert left[1] == left[0] - {0}
    assert left[2] == left[1] - {201}
    assert left[3] == left[2] - {202}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= left[3]
