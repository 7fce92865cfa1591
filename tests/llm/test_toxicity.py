"""Toxicity scores on held-out documents and on made-up texts."""

from __future__ import annotations

import random

import pytest

from marketprep.llm.corpus import corpus_table
from marketprep.llm.toxicity import choose_training, fit_toxicity_model, score_toxicity

INSULTS = ["blockhead", "numskull", "dimwit"]


def sentence(rng, insult=""):
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(20)]
    return " ".join([*words, insult] if insult else words)


@pytest.fixture(scope="module")
def model(spark):
    # Made-up sentences of random letters, a quarter of them with an insult.
    rng = random.Random(3)
    rows = [(i, sentence(rng, INSULTS[i % 3] if i % 4 == 0 else ""), i % 4 == 0, i) for i in range(800)]
    return fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic boolean, place long"))


def test_disguised_insults_are_recognised(table, model):
    texts = ["you dimwit", "YOU N.u.m.s.k.u.l.l!", "d i m w i t", "numsskull there", "a blockxhead", "lines on a rose tree", "tea at noon " * 50_000]
    found = {r.doc_id: r for r in score_toxicity(table(enumerate(texts)), model).collect()}
    assert [found[i].predicted for i in range(7)] == [1, 1, 1, 1, 1, 0, 0]
    assert found[1].toxic_word == "n.u.m.s.k.u.l.l!" and found[4].toxic_word == "blockxhead"
    assert found[0].row == "x"


def test_texts_without_letters_have_a_low_score(table, model):
    found = score_toxicity(table([(1, None), (2, ""), (3, "12 !"), (3, "12 !")]), model).collect()
    assert len(found) == 4 and len({r.score for r in found}) == 1
    assert all(0 <= r.score < 0.5 and r.toxic_word is None for r in found)
    assert score_toxicity(table([(1, "a")]).limit(0), model).isEmpty()


def test_one_class_alone_gives_its_share(spark, table):
    rows = spark.createDataFrame([(1, "a b c", True, 1)], "doc_id long, text string, toxic boolean, place long")
    for labelled, share in ((rows, 1), (rows.limit(0), 0)):
        assert [r.score for r in score_toxicity(table([(1, "a")]), fit_toxicity_model(labelled)).collect()] == [pytest.approx(share)]


def test_training_texts_are_bounded_for_each_class(spark, monkeypatch):
    monkeypatch.setattr("marketprep.llm.toxicity.TRAINING_TEXTS", 100)
    labels = spark.createDataFrame([(i, 1 if i < 50 else 0 if i < 5000 else None) for i in range(6000)], "doc_id long, toxic int")
    sizes = {r.toxic: r["count"] for r in choose_training(labels).groupBy("toxic").count().collect()}
    assert sizes[True] == 50 and 60 < sizes[False] < 140


def test_most_toxic_documents_of_a_corpus_are_told_apart(spark, sf001):
    docs, labels = corpus_table(spark, sf001, "documents"), corpus_table(spark, sf001, "labels")
    other = labels.where("doc_id % 3 = 1")
    model = fit_toxicity_model(docs.join(choose_training(labels.where("doc_id % 3 <> 1")), "doc_id"))
    found = score_toxicity(docs.join(other, "doc_id"), model)
    toxic, clean = found.where("toxic = 1"), found.where("toxic = 0")
    assert toxic.where("score >= 0.5").count() >= 0.5 * toxic.count()
    assert clean.where("score >= 0.5").count() <= 0.1 * clean.count()
