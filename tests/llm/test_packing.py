"""Packing into several sequence lengths. All documents are made up."""

import random
import re

from pyspark.sql import functions as F

from quayside.llm.packing import CAPACITIES, best_fit, pack


def test_every_token_is_packed_once(spark):
    rng = random.Random(4)
    sizes = [0, 1, 8, 16, 17, 32, 33, 100, *(min(int(rng.paretovariate(0.8) * 3), 500) for _ in range(400))]
    rows = [(i, " ".join("w" * n), "x") for i, n in enumerate(sizes)] + [(None, None, "x"), (7, "a b", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, capacity string").repartition(3)
    got = pack(documents, capacities=(8, 16, 32)).collect()
    tokens = sorted((p.doc_id, p.start + i) for r in got for p in r.pieces for i in range(p.n_tokens))
    assert tokens == sorted([(i, k) for i, n in enumerate(sizes) for k in range(n)] + [(7, 0), (7, 1)])
    assert {d for r in got for d in r.doc_ids} == {None, *range(len(sizes))}
    assert len({r.sequence_id for r in got}) == len(got)
    for r in got:
        assert r.n_tokens == sum(p.n_tokens for p in r.pieces)
        assert r.capacity == min(c for c in (8, 16, 32) if c >= r.n_tokens)
    assert sum(r.n_tokens for r in got) / sum(r.capacity for r in got) > 0.95


def test_sequences_carry_the_text(spark):
    texts = {1: " é b\n\nc  d e\tf\u00a0g h\n", 2: "a b c d", 3: "", 4: " \n", 5: "x", 6: "w " * 50}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    pieces = [p for r in pack(documents, capacities=(2, 4)).collect() for p in r.pieces]
    for doc_id, text in texts.items():
        assert "".join(p.text for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == doc_id) == text
    assert all(len(re.findall(r"[^ \t-\r]+", p.text)) == p.n_tokens for p in pieces)


def test_best_fit_takes_the_tightest_room():
    held = best_fit([(1, 0, 6), (2, 0, 5), (3, 0, 2), (4, 0, 3)], [8])
    assert [[p[0] for p in pieces] for _, pieces in held] == [[1, 3], [2, 4]]


def test_lengths_follow_what_the_pieces_fill():
    def packed(*sizes):
        return [(capacity, [p[2] for p in held]) for capacity, held in best_fit([(i, 0, n) for i, n in enumerate(sizes)], CAPACITIES)]

    assert packed(*[300] * 30) == [(1024, [300] * 3)] * 10
    # The third sequence is opened for all short pieces, which then fit the first two more tightly.
    assert packed(700, 700, 350, 300, 300) == [(1024, [700, 300]), (1024, [700, 300]), (512, [350])]


def test_given_sizes_and_empty_table(spark):
    documents = spark.createDataFrame([(1, 5), (2, None)], "doc_id bigint, n bigint").coalesce(1)
    assert pack(documents, F.col("n")).select("n_tokens", "capacity").collect() == [(5, 512)]
    assert pack(documents.limit(0), F.col("n")).count() == 0
