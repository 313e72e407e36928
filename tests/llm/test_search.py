"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from quayside.llm import search


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain(documents, items, best):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    counted = [(doc_id, c, sum(c.values())) for doc_id, c in counted if c]
    n, total = len(counted), sum(size for _, _, size in counted)
    df = Counter(term for _, c, _ in counted for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c, size in counted:
            m = 100 - 50 + (50 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms_of(text)) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


@pytest.mark.parametrize("best,bucket,first,item_block", [(50, 2048, 4096, 2000), (3, 16, 5, 2000), (5, 7, 40, 4)])
def test_equals_scoring_all_documents(spark, monkeypatch, best, bucket, first, item_block):
    monkeypatch.setattr(search, "BUCKET_DOCUMENTS", bucket)
    monkeypatch.setattr(search, "FIRST_BUCKET", first)
    rng = random.Random(best)
    words = [f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(20_000)] + ["É", "x1", "Ñandu"]
    some = lambda n: rng.choice((" ", ", ", "\n", "_")).join(rng.choice(words) for _ in range(n))
    documents = [(i, some(rng.choice((1, 5, 40, 400)))) for i in range(400)]
    documents += [(900, None), (901, ""), (902, " ,"), (903, documents[3][1]), (2, documents[3][1]), (None, documents[5][1]), (904, "éÉ W1 w1")]
    items = [(i, some(rng.randrange(1, 40))) for i in range(10)] + [(20, None), (21, "..."), (22, "unknownword"), (23, documents[3][1].upper()), (24, "w1")]
    got = search.best_documents(spark.createDataFrame(documents, "doc_id bigint, text string").repartition(3),
                                spark.createDataFrame([*items, items[0]], "item_id bigint, text string"), best, item_block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(documents, items, best)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search.best_documents(documents.limit(0), items).count() == 0
    assert search.best_documents(documents, items.limit(0)).count() == 0
