"""Toxicity scores: both ways to reach the model agree, and held-out documents are told apart."""

import pytest

from eventlens.llm import toxicity
from eventlens.llm.common import read


def test_shared_and_joined_models_agree(spark, odd, monkeypatch):
    docs, labels = read(spark, odd, "documents"), read(spark, odd, "labels")
    few = docs.limit(60).select("doc_id", "text").unionAll(spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 50_000), (-3, "word " * 50_000)], "doc_id long, text string"))
    shared = toxicity.fit_from_labels(docs, labels)
    monkeypatch.setattr(toxicity, "SHARED_KEYS", 0)
    joined = toxicity.fit_from_labels(docs, labels)
    assert shared.shared is not None and joined.shared is None
    a, b = (sorted((r.doc.doc_id, r.score) for r in m.score(few, ["doc_id"]).collect()) for m in (shared, joined))
    assert len(a) == few.count()
    for x, y in zip(a, b, strict=True):
        assert x[0] == y[0] and x[1] == pytest.approx(y[1], abs=1e-6)


@pytest.mark.parametrize("words", [toxicity.LABEL_WORDS, 1])
def test_labels_come_to_the_texts(spark, monkeypatch, words):
    """Only documents that share a place with others, or have several labels, are joined by their ids."""
    monkeypatch.setattr(toxicity, "LABEL_WORDS", words)
    docs = spark.createDataFrame([(i % 290, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = [(i, int(i % 7 == 0)) for i in range(0, 320, 2)] + [(4, 0), (6, 1)]
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    known, joined = (part.collect() for part in toxicity.labelled_texts(docs, marked))
    assert sorted(known + joined) == sorted(docs.join(marked, "doc_id").collect())
    if words > 1:
        assert {r.doc_id for r in joined} == {4, 6} and len(known) > 100


def test_held_out_documents(spark, sf0001):
    """A toxic held-out document scores above an ordinary one in most cases."""
    folder = sf0001.replace("sf0.001", "sf0.1")
    labels = read(spark, folder, "labels").where("toxic is not null")
    rows = toxicity.run_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "score").toPandas()
    ranks = rows["score"].rank()
    toxic = rows["toxic"] == 1
    n, m = toxic.sum(), (~toxic).sum()
    area = (ranks[toxic].sum() - n * (n + 1) / 2) / (n * m)
    right = ((rows["score"] >= 0.5) == toxic).mean()
    print("area under the curve", area, "right", right, "rows", n + m, "toxic", n)
    assert area > 0.8 and right > 0.9


def test_empty_table(spark, odd):
    model = toxicity.fit_from_labels(read(spark, odd, "documents"), read(spark, odd, "labels").limit(0))
    assert model.score(read(spark, odd, "documents").limit(0), ["doc_id"]).count() == 0
    assert toxicity.drop_toxic(read(spark, odd, "documents"), model, 1.1).count() == read(spark, odd, "documents").count()
