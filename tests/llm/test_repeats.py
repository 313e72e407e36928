"""Repeat removal against a direct comparison of all windows. All texts are made up."""

import random
import re

import pytest

from quayside.llm.repeats import remove_repeats, repeated_spans

SCHEMA = "doc_id bigint, text string, lang string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(rows, width):
    seen = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            w = words(text)
            for i in range(len(w) - width + 1):
                key = tuple(w[i:i + width])
                seen[key] = min(seen.get(key, doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        w = words(text)
        gone = set()
        if doc_id is not None:
            for i in range(len(w) - width + 1):
                if seen[tuple(w[i:i + width])] < doc_id:
                    gone.update(range(i, i + width))
        out.append((doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return sorted(out, key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)
    some = lambda n, vocabulary=4000: [f"w{rng.randrange(vocabulary)}é" for _ in range(n)]
    shared = [some(n) for n in (14, 20, 24, 60, 90)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            parts += some(rng.randrange(30))
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage)) if rng.random() < 0.3 else 0
            parts += passage[cut:] * rng.choice((1, 1, 2))
        texts.append(rng.choice(("", " ", "\n")) + "".join(p + rng.choice((" ", "\n", " \t ")) for p in parts))
    texts += ["a " * 80, "a " * 40, "a b " * 40, "", None, " \n", texts[3], texts[3], "x" * 5000]
    rows = [(i * 3 % 97, t, "en") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, (None, texts[3], "en"), rows[0], (rows[0][0], texts[5], None)]


@pytest.mark.parametrize("width,seed", [(20, 1), (50, 2)])
def test_equals_direct_comparison(spark, width, seed):
    rows = made_up_rows(seed)
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), width).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in got), key=repr) == plain(rows, width)
    texts = {(d, t) for d, t, _ in rows}
    assert all((r.doc_id, r.text) in texts for r in got if not r.n_removed)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", n_words string, windows int")
    got = remove_repeats(empty)
    assert got.columns == ["doc_id", "text", "lang", "windows", "n_words", "n_removed"]
    assert got.count() == 0


def test_columns_named_like_those_of_the_join(spark):
    text = " ".join(f"w{i}" for i in range(60))
    names = "doc_id bigint, row_key string, text string, spans int, anchor int, source_id int, others int, `a.b` int"
    rows = [(i, "k", text, 1, 2, 3, 4, None) for i in (1, 2)]
    got = remove_repeats(spark.createDataFrame(rows, names)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(*rows[0], 60, 0), (2, "k", "", 1, 2, 3, 4, None, 60, 60)]


def test_phrase_said_over_and_over_is_one_span(spark):
    rows = [(i, "is onhe. " * 300, "en") for i in (1, 2, 3)]
    got = repeated_spans(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.spans, r.source_id) for r in got] == [(2, [(0, 551)], 1), (3, [(0, 551)], 1)]


def test_equal_windows_of_a_text_are_compared_once(spark):
    rows = [(i, "is onhe. " * n, "en") for i, n in ((1, 300), (2, 200))]
    got = repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    places = sorted(sorted(s.start for s in r.spans) for r in got)
    assert places == [list(range(0, 351, 2)), list(range(1, 351, 2))]


def test_repeated_phrases_that_differ_only_in_the_middle(spark):
    rows = []
    for k in range(100):
        phrase = " ".join(f"w{k}.{i}" for i in range(12))
        same = f"{phrase} and " * 4
        rows += [(2 * k + i, f"{same}{phrase} {middle} {same}", "en") for i, middle in enumerate(("one", "two"))]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in got), key=repr) == plain(rows, 50)
