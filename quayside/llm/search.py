"""The best documents for each item of a query set, ranked by matching words.

A document is a vector of *impacts*, one for each term, and its score for an item is the inner
product with the item's term weights. Most documents can't be among the best of any item, and are
ruled out without computing the product:

1. Documents are ordered by the length of their vectors and cut into buckets. No score of a
   bucket exceeds the length of its first vector times that of the item (Cauchy-Schwarz).
2. Inside a bucket, the coordinates of the item's rare terms, which few documents have, are added
   up exactly. What the common terms can add is bounded by the lengths that remain.
3. Documents whose bound reaches the item's lowest score so far are scored exactly, in integers.

Weights are shared out evenly to both vectors (each takes their square root), which makes lengths
reflect rare terms more than common ones. Only terms of the items matter, so documents are
reduced to those terms once and never read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.frames import saved
from quayside.llm.words import chunks, find_words, list_column, string_bytes

BEST = 50
#: Items searched for at once; more are searched for in blocks.
ITEM_BLOCK = 2000
BUCKET_DOCUMENTS = 2048
#: About how many documents, those with the most terms, give each item a first score to beat.
FIRST_BUCKET = 4096
#: Share of documents from which on a term is common.
COMMON = 0.05
#: Scale of impacts, and the saturation of repeated terms (times 1000).
SCALE, HALF = 1_000_000_000, 20
#: Room for rounding in the bounds.
SLACK = 1 + 1e-9


def _separates(data: np.ndarray) -> np.ndarray:
    """ASCII characters other than letters and digits."""
    return ~((data - np.uint8(0x30) < 10) | ((data | np.uint8(0x20)) - np.uint8(0x61) < 26) | (data >= 0x80))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, in order, and where each text begins."""
    words = find_words(*string_bytes(texts), _separates)
    return words.hashes(fold_case=True), words.first


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document, and how often it has those of ``vocabulary``."""
    for batch in batches:
        for part in chunks(batch, "text"):
            hashes, first = _terms(part.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            owner = np.repeat(np.arange(part.num_rows), np.diff(first))
            known = vocabulary[place] == hashes
            keys, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
            ends = np.searchsorted(keys, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (keys % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), *lists], names=["doc_id", "n_terms", "terms", "counts"])


@dataclass
class Items:
    """A query set: ``terms[i]`` are the distinct terms of item ``i``, the rarest first."""

    terms: list[np.ndarray]
    weights: np.ndarray        # of each term of the vocabulary
    common: np.ndarray         # whether a term is common
    documents: int             # that have a term
    all_terms: int             # of all documents, with repeats

    def impacts(self, n_terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of each count, for documents of ``n_terms`` terms."""
        norm = 50 + 50 * n_terms * self.documents // self.all_terms
        return SCALE * counts // (1000 * counts + HALF * norm)


class Search:
    """Best documents so far for each item, with the score that a document must reach."""

    def __init__(self, items: Items, least: np.ndarray, best: int):
        self.items, self.least, self.best = items, least.copy(), best
        self.roots = np.sqrt(items.weights.astype(np.float64))
        self.lengths = np.array([np.sqrt(items.weights[terms].sum(dtype=np.float64)) for terms in items.terms])
        self.rare = [terms[~items.common[terms]] for terms in items.terms]
        self.rest = np.array([np.sqrt(items.weights[terms[items.common[terms]]].sum(dtype=np.float64)) for terms in items.terms])
        self.found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in items.terms]
        self.used = np.zeros(len(items.weights), dtype=np.int64)

    def add(self, ids: np.ndarray, n_terms: np.ndarray, terms: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> None:
        sizes = np.diff(bounds)
        impacts = self.items.impacts(np.repeat(n_terms, sizes), counts.astype(np.int64))
        squares = (self.roots[terms] * impacts) ** 2
        lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(ids)), sizes), squares, len(ids)))
        order = np.argsort(-lengths, kind="stable")
        for start in range(0, len(ids), BUCKET_DOCUMENTS):
            rows = order[start:start + BUCKET_DOCUMENTS]
            alive = np.flatnonzero(self.lengths * lengths[rows[0]] * SLACK >= self.least)
            if lengths[rows[0]] > 0 and len(alive):
                at = _ranges(bounds[rows], sizes[rows])
                self._search_bucket(alive, ids[rows], lengths[rows], sizes[rows], terms[at], impacts[at], squares[at])

    def _search_bucket(self, alive, ids, lengths, sizes, terms, impacts, squares) -> None:
        starts = np.cumsum(sizes) - sizes
        by_term = np.argsort(terms, kind="stable")
        listed, owner = terms[by_term], np.repeat(np.arange(len(ids)), sizes)[by_term]
        for item in alive.tolist():
            rare = self.rare[item]
            first, last = np.searchsorted(listed, rare), np.searchsorted(listed, rare, side="right")
            at = _ranges(first, last - first)
            who, entries = owner[at], by_term[at]
            exact = np.bincount(who, self.items.weights[terms[entries]] * impacts[entries].astype(np.float64), len(ids))
            left = np.maximum(lengths ** 2 * SLACK - np.bincount(who, squares[entries], len(ids)), 0)
            chosen = np.flatnonzero((exact + self.rest[item] * np.sqrt(left)) * SLACK >= self.least[item])
            chosen = chosen[sizes[chosen] > 0]
            if len(chosen):
                wanted = self.items.terms[item]
                self.used[wanted] = self.items.weights[wanted]
                at = _ranges(starts[chosen], sizes[chosen])
                scores = np.add.reduceat(self.used[terms[at]] * impacts[at], np.cumsum(sizes[chosen]) - sizes[chosen])
                self.used[wanted] = 0
                good = scores >= max(self.least[item], 1)
                self._keep(item, ids[chosen[good]], scores[good])

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(pair) for pair in zip(self.found[item], (ids, scores)))
        order = np.lexsort((ids, -scores))[:self.best]
        self.found[item] = ids[order], scores[order]
        if len(order) == self.best:
            self.least[item] = max(self.least[item], scores[order[-1]])


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _search(batches: Iterator[pa.RecordBatch], items: Items, least: np.ndarray, best: int) -> Iterator[pa.RecordBatch]:
    search = Search(items, least, best)
    for batch in batches:
        terms, bounds = list_column(batch.column("terms"))
        search.add(batch.column("doc_id").to_numpy(), batch.column("n_terms").to_numpy(), terms, list_column(batch.column("counts"))[0], bounds)
    for item, (ids, scores) in enumerate(search.found):
        if len(ids):
            yield pa.RecordBatch.from_pydict({"item": np.full(len(ids), item, dtype=np.int32), "doc_id": ids, "score": scores})


def _search_block(documents: DataFrame, rows: list, best: int) -> DataFrame:
    spark = documents.sparkSession
    hashes, first = _terms(pa.array([row.text for row in rows], type=pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    vectors = saved(documents.select("doc_id", "text").mapInArrow(
        lambda batches: _count_terms(batches, vocabulary), "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"))

    size = vectors.where("n_terms > 0").agg(F.count("*").alias("n"), F.sum("n_terms").alias("terms")).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size.n + 2) / (2 * df + 1))) if df else 0 for df in holding.tolist()], dtype=np.int64)
    terms = [np.unique(np.searchsorted(vocabulary, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
    items = Items(terms, weights, holding > COMMON * size.n, size.n, size.terms or 1)

    output, candidates = "item int, doc_id bigint, score bigint", vectors.where("doc_id is not null and size(terms) > 0")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    least = np.zeros(len(rows), dtype=np.int64)
    nothing = least.copy()
    most = candidates.agg(F.percentile_approx(F.size("terms"), max(1 - FIRST_BUCKET / max(size.n, 1), 0.0), 10_000)).first()[0] or 0
    first = candidates.where(F.size("terms") >= most).mapInArrow(lambda batches: _search(batches, items, nothing, best), output)
    for row in first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).where(F.col("rank") == best).collect():
        least[row.item] = row.score

    found = candidates.mapInArrow(lambda batches: _search(batches, items, least, best), output)
    names = F.broadcast(spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "item int, item_id bigint"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(names, "item").select(
        "item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST, item_block: int = ITEM_BLOCK) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each item's ``best`` documents with a score above 0.

    Terms are runs of letters, digits and characters beyond ASCII, without regard to the case of
    ``A-Z``. Equal scores rank by ``doc_id``. Equal rows of ``items`` count once. Documents that repeat
    are ranked one by one; those without an id count in the statistics, but aren't ranked. All
    documents are searched for one block of items after the other.
    """
    items = saved(items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct())
    blocks = max(-(-items.count() // item_block), 1)
    results = [_search_block(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy(
        "item_id", "text").collect(), best) for block in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
