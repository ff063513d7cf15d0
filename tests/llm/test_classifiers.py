"""Classifiers: accuracy on made-up documents that they have not learned from."""

from __future__ import annotations

import random

import pytest

from tests.llm.made_texts import words
from tesoura.llm.quality_ranking import rank_quality, train_ranking
from tesoura.llm.toxicity import score_toxicity, train_toxicity, without_toxic


@pytest.fixture(scope="module")
def made():
    """Made-up documents: poor ones repeat words or shout, toxic ones hold invented insults."""
    rng = random.Random(12)
    rows = []
    for i in range(900):
        text = words(rng, rng.randrange(20, 200), 3000)
        poor, toxic = i % 4 == 0, i % 5 == 0
        if poor:
            text = [w for w in text[:20] for _ in range(6)] if i % 8 else [f"{w.upper()}!!" for w in text]
        if toxic:
            for _ in range(4):
                text[rng.randrange(len(text))] = rng.choice(["blorg", "Snivvel,", "drazzle", "blorgest"])
        rows.append((i, " ".join(text), int(not poor), int(toxic)))
    return rows


def test_quality(spark, made):
    docs = spark.createDataFrame([r[:2] for r in made] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in made if r[0] % 3], "doc_id long, quality int")
    got = {r.doc_id: r for r in rank_quality(docs, train_ranking(docs, labels)).collect()}
    assert len(got) == len(made) + 2
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held_out = [got[r[0]].predicted == r[2] for r in made if r[0] % 3 == 0]
    assert sum(held_out) > 0.97 * len(held_out)


def test_quality_learns_from_every_labelled_document(spark):
    """Made-up texts: all but a few of 24,000 are one plain text, and only the few tell what shouting means."""
    plain, poor = "some plain words in a row", "word word word word word word"
    rows = [(i, plain if i % 2 else poor, i % 2) for i in range(24_000)]
    rare = [(30_000 + i, f"{plain.upper()} {i}!!", 0) for i in range(6)]
    docs = spark.createDataFrame(rows + rare, "doc_id long, text string, quality int")
    ranking = train_ranking(docs, docs)
    assert ranking.knots[-1].max() > 0 and ranking.knots[-1][0] > 0.5
    got = {r.doc_id: r.score for r in rank_quality(docs, ranking).collect()}
    assert all(got[r[0]] < got[1] for r in rare) and got[0] < 0.5 <= got[1]


def test_toxicity(spark, made):
    docs = spark.createDataFrame([(*r[:2], "x") for r in made] + [(None, None, None), (5000, "", None)], "doc_id long, text string, toxic_score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in made if r[0] % 3], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [got[r[0]].predicted == r[3] for r in made if r[0] % 3 == 0]
    assert sum(held_out) > 0.97 * len(held_out)
    assert got[None].score == got[5000].score < 0.5
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.predicted for r in got.values())


def test_nothing_to_learn_from(spark, made):
    docs = spark.createDataFrame([r[:2] for r in made[:9]], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int")
    with pytest.raises(ValueError, match="toxicity"):
        train_toxicity(docs, labels)
    with pytest.raises(ValueError, match="quality"):
        train_ranking(docs, labels)
    trained = spark.createDataFrame([(r[0], r[3], r[2]) for r in made], "doc_id long, toxic int, quality int")
    texts = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    assert score_toxicity(docs.limit(0), train_toxicity(texts, trained)).count() == 0
    assert rank_quality(docs.limit(0), train_ranking(texts, trained)).count() == 0
