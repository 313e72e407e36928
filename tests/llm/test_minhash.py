"""Near copies by signatures against a comparison of all pairs. All texts are made up."""

import numpy as np
import pytest

from quayside.llm import overlap
from quayside.llm.minhash import near_copies, signatures
from tests.llm.test_jaccard import COLUMNS, made_up_rows, plain


@pytest.mark.parametrize("listed", [48, 4])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, listed):
    monkeypatch.setattr(overlap, "LISTED", listed)
    monkeypatch.setattr(overlap, "BLOCK_SETS", 10)
    rows = made_up_rows(listed)
    got = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows, 5, 85)


def test_one_row_stands_for_each_group(spark):
    text = " ".join(map(str, range(200)))
    rows = [(5, text), (2, text + " x"), (2, "other"), (None, text), (7, "alone"), (7, None), (2, text + " x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 node", "2 places")
    got = near_copies(documents).where("first").select(*COLUMNS).distinct().collect()
    assert sorted(map(tuple, got)) == [(2, 1, 2), (2, 197, 2), (7, 0, 7), (7, 1, 7)]
    assert near_copies(documents.limit(0)).count() == 0


def test_equal_places_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (8, 300, 70_000):
        tokens = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for shared in (0.5, 0.9):
            left, right = tokens[:int(size * (1 + shared) / 2)], tokens[int(size * (1 - shared) / 2):]
            similarity = len(np.intersect1d(left, right)) / size
            one, two, empty = signatures([left, right, tokens[:0]], 256)
            assert abs(np.mean(one == two) - similarity) < 0.12
            assert np.isinf(empty).all() and np.isfinite(one).all()


def test_each_shingle_claims_every_place_once():
    # A set of one shingle goes through all steps, so its ranks are one from each step.
    ranks, = signatures([np.array([12345], dtype=np.uint64)], 64)
    assert sorted(ranks.astype(int)) == list(range(64))
