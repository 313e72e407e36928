"""Subword classifiers on held-out texts. All texts and insults are made up."""

import random

import pytest

from quayside.llm.quality import fit_quality
from quayside.llm.subwords import with_score
from quayside.llm.toxicity import fit_toxicity

SYLLABLES = ["ba", "ko", "mi", "ren", "sul", "ta", "vo", "pel", "din", "gar"]


def prose(rng, n):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(n)]


def accuracy(scored, threshold):
    rows = scored.collect()
    return sum((r.score >= threshold) == r.label for r in rows) / len(rows)


def made_up(spark, change, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(700):
        words, label = prose(rng, rng.randrange(20, 120)), i % 2
        rows.append((i, change(rng, words) if label else " ".join(words), label, "x"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int, score string")


def test_toxicity_knows_insults_with_new_endings(spark):
    def insult(rng, words):
        for _ in range(1 + len(words) // 20):
            words.insert(rng.randrange(len(words)), "Zwockel" + rng.choice(SYLLABLES))
        return " ".join(words)

    documents = made_up(spark, insult, 1)
    model = fit_toxicity(documents, documents.where("doc_id % 4 != 2 and doc_id % 4 != 3"), "label")
    held_out = documents.where("doc_id % 4 = 2 or doc_id % 4 = 3").selectExpr(
        "doc_id", "replace(text, 'Zwockel', 'zwocckel') text", "label = 1 label")
    assert accuracy(with_score(held_out, model), 0.3) > 0.95


@pytest.mark.parametrize("change", [
    lambda rng, words: " ".join(words).upper(),
    lambda rng, words: " ".join(w for w in words for _ in range(5)),
    lambda rng, words: " | ".join(words)])
def test_quality_sees_junk(spark, change):
    documents = made_up(spark, change, 2)
    model = fit_quality(documents, documents.where("doc_id % 4 < 2"), "label")
    assert accuracy(with_score(documents.where("doc_id % 4 > 1").withColumn("label", documents.label == 1), model), 0.5) > 0.95


def test_odd_texts_and_missing_labels(spark):
    documents = spark.createDataFrame(
        [(1, None), (1, None), (2, ""), (3, " "), (4, "a"), (None, "é" * 5000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, None), (9, 1), (4, 7)], "doc_id bigint, toxic int")
    model = fit_toxicity(documents, labels)
    assert max(r.score for r in with_score(documents, model).collect()) < 0.01
    labels = spark.createDataFrame([(1, 1), (4, 1), (4, 0), (None, 0)], "doc_id bigint, toxic int")
    scores = [r.score for r in with_score(documents, fit_toxicity(documents, labels)).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert with_score(documents.limit(0), model).count() == 0
