"""Similarity groups against a comparison of all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest

from quayside.llm import overlap
from quayside.llm.jaccard import similar_groups

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def plain(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted(((d, len(s), least.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = some(60), []
    for _ in range(12):
        base = some(rng.choice((3, 12, 60, 150, 400)))
        if rng.random() < 0.5:
            base += passage
        for _ in range(rng.choice((1, 3, 25))):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(some(1) + ["W7"])
            texts.append(" ".join(words) + rng.choice(("", "\n")))
    texts += ["", None, " ", "a", "A", "a b", "É", "é", "a " * 500, "a " * 7, texts[0].upper(), *[texts[-1]] * 5]
    rng.shuffle(texts)
    return [*((i * 7 % 1009, t) for i, t in enumerate(texts)), (None, texts[0]), (None, None), (7, texts[5])]


@pytest.mark.parametrize("size,percent,listed", [(4, 85, 48), (5, 80, 4)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, size, percent, listed):
    monkeypatch.setattr(overlap, "LISTED", listed)
    monkeypatch.setattr(overlap, "BLOCK_SETS", 10)
    rows = made_up_rows(size)
    got = similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), size, percent).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows, size, percent)


def test_no_links_and_empty_table(spark):
    documents = spark.createDataFrame([(2, "a b c", 1), (1, "d", 1)], "doc_id bigint, text string, node int")
    assert sorted(map(tuple, similar_groups(documents).select(*COLUMNS).collect())) == [(1, 1, 1), (2, 1, 2)]
    assert similar_groups(documents.limit(0)).count() == 0


def test_bitmaps_never_overstate_the_difference():
    rng = np.random.default_rng(3)
    for size in (1, 60, 64, 65, 700, 5000):
        left = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for kept in (0, 0.4, 0.9, 1):
            right = np.union1d(left[:int(kept * size)], rng.integers(0, 1 << 63, 1 + size // 20, dtype=np.uint64))
            cells = overlap.difference(overlap.bitmap(left), overlap.bitmap(right))
            assert cells <= len(np.setxor1d(left, right))
        assert overlap.difference(overlap.bitmap(left), overlap.bitmap(left)) == 0


def test_shingles_are_made_once_for_all_lookups(spark, counted):
    texts, seen = counted(spark.createDataFrame([(i, f"one two three four five six seven {i % 3}") for i in range(12)], "doc_id long, text string"))
    assert similar_groups(texts, 3, 80).count() == 12
    # Once to count shingles, once to make them, and at most once more to verify candidates.
    assert seen.value <= 36


def test_texts_that_no_candidate_has_are_left_out_before_the_shuffle(spark):
    texts = spark.range(-5000, 5000).selectExpr("id as doc_id", "xxhash64(id) as row_key", "'a b c' as text")
    wanted = texts.where("doc_id % 100 = 0")
    left = {r.doc_id for r in overlap.possible_rows(texts, wanted.select("row_key")).collect()}
    assert left >= set(range(-5000, 5000, 100))
    assert len(left) < 110
