"""Held-out accuracy of the document classifiers on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.labelled_sample import held_out
from riskloom.llm.passage_quality import score_quality, train_quality
from riskloom.llm.toxicity_chain import score_toxicity, train_toxicity

#: Invented insults stand in for real ones.
INSULTS = ["zorbhead", "quagling", "frumpnik", "blatherskink"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    syllables = ["ba", "no", "ti", "re", "lu", "ka", "mi", "so", "den", "per"]
    docs, labels = [], []
    for i in range(1200):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 300))]
        junk, toxic = rng.random() < 0.3, rng.random() < 0.25
        if junk:  # one passage of a longer text is enough to spoil it
            at = rng.randrange(len(words))
            words[at:at + 80] = [w.upper() + "!!$$" for w in words[at:at + 80] + words[:40]]
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", ","]))
        docs.append((i, " ".join(words), "x", 1))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(5000, None, "x", 1), (5001, "", "x", 1), (None, "a b", "x", 1), (5002, "word " * 60_000, "x", 1)]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, cues string, label int"),
            spark.createDataFrame(labels + [(7000, None, None)], "doc_id bigint, quality int, toxic int"))


def accuracy(scored, labels, wanted):
    rows = scored.join(labels, "doc_id").where(held_out()).agg(F.avg((F.expr(wanted)).cast("int")), F.count("*")).first()
    assert rows[1] > 150
    return rows[0]


def test_quality(corpus):
    docs, labels = corpus
    scored = score_quality(docs, train_quality(docs, labels))
    assert accuracy(scored, labels, "predicted = quality") > 0.95
    rows = scored.collect()
    assert len(rows) == 1204 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_toxicity(corpus):
    docs, labels = corpus
    names = ["low_quality", "toxic"]
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    scored = score_toxicity(docs, train_toxicity(docs, labels, names), names)
    assert accuracy(scored, labels, "(p_toxic >= 0.5) = (toxic = 1)") > 0.95
    assert accuracy(scored, labels, "(p_low_quality >= 0.5) = (low_quality = 1)") > 0.9
    assert scored.count() == 1204


def test_empty_tables(corpus):
    docs, labels = corpus
    nothing = labels.limit(0)
    assert train_quality(docs, nothing) is None and train_toxicity(docs, nothing, ["toxic"]) is None
    assert score_quality(docs, None).where("score = 0.5").count() == 1204
    assert score_toxicity(docs.limit(0), None, ["toxic"]).collect() == []
