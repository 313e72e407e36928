"""Fingerprints of edited texts, and rows with their followers. All texts are made up."""

import random

import pyarrow as pa

from quayside.llm.fingerprints import fingerprint, likeness
from quayside.llm.neighbours import map_with_next


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioubdfgklmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_edits_stay_near_and_others_far():
    rng = random.Random(8)
    texts = [prose(rng, rng.choice((40, 200, 3000))) for _ in range(60)]
    for text, other in zip(texts, texts[1:]):
        third = len(text) // 3
        edited = likeness(fingerprint(text), fingerprint(text[:-third] + other[:third]))
        moved = likeness(fingerprint(text), fingerprint(text[-third:] + text[:-third]))
        assert min(edited, moved) > 0.3 > likeness(fingerprint(text), fingerprint(other))
        assert likeness(fingerprint(text), fingerprint(str(text))) == 1


def test_odd_texts():
    odd = [None, "", "a", "é", "a" * 16, "a" * 5000, "\0" * 17, "𝄞" * 40]
    for a in odd:
        for b in odd:
            assert 0 <= likeness(fingerprint(a), fingerprint(b)) <= 1
        assert likeness(fingerprint(a), fingerprint(a)) == 1


def test_each_row_meets_the_next(spark):
    schema = pa.schema([("id", pa.int64()), ("text", pa.string()), ("next", pa.string())])
    rng = random.Random(1)
    for ids in ([5], [], [None], [*rng.sample(range(-500, 10**12), 150), 7, 7, None, None]):
        rows = [(i, f"t{k:04}", "x") for k, i in enumerate(ids)]
        got = map_with_next(spark.createDataFrame(rows, "doc_id bigint, text string, part string"),
                            lambda a, b: {"id": a[0], "text": a[1], "next": b[1]}, schema).collect()
        order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
        assert sorted((r.text, r.next) for r in got) == sorted((a[1], b[1]) for a, b in zip(order, order[1:] + order[:1]))
