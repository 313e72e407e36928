"""Groups of documents whose sets of word n-grams overlap.

Two documents link when the Jaccard similarity of their shingle sets reaches a percentage.
Finding all links takes these steps:

1. A table of counters, filled from all documents, tells common shingles from rare ones. All
   sets are ordered by it, the rare ones first.
2. A set of ``n`` shingles shares at least ``a``, the given percentage of ``n``, with every
   partner. So its first ``n - a + k`` shingles and the partner's have ``k`` or more in common.
   Each document takes the ``k`` that promises the least work: a longer prefix is more to look
   up, but leaves fewer candidates to verify. A pair must share the smaller of its two ``k``.
3. Documents that share enough of their prefixes are candidates. Bitmaps of both sets give the
   least number of shingles in which they differ, which rules out most pairs that only quote the
   same passage.
4. The candidates left are verified on full sets, in blocks.

Documents with equal sets count as one throughout, so copies cost nothing after the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import row_key, saved
from quayside.llm.overlap import (
    KIND, bitmap, can_link, candidate_ties, distinct_sets, named_groups, set_key, shingle_sets, verified_ties)
from quayside.llm.words import chunks

SHINGLE_WORDS = 5
PERCENT = 80
COUNTERS = 1 << 20
MOST_MATCHES = 8
#: Work to verify a candidate, in looked-up list entries.
VERIFY_COST = 8


def _common(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Counters that stand out among those of this task."""
    total = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for part in chunks(batch, "text"):
            cells = np.concatenate([*shingle_sets(part, size), np.zeros(0, dtype=np.uint64)]) % np.uint64(COUNTERS)
            total += np.bincount(cells.astype(np.int64), minlength=COUNTERS)
    cells = np.flatnonzero(total > 2 * total.mean() + 8)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])


def _prefix(tokens: np.ndarray, percent: int, common: np.ndarray) -> tuple[int, np.ndarray]:
    """How many shingles a partner must share with the prefix, and the prefix."""
    n = len(tokens)
    if not can_link(n, percent):
        return 1, tokens[:0]
    shared = -(-percent * n // 100)
    seen = common[(tokens % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.argsort(seen, kind="stable")
    k = np.arange(1, max(min(MOST_MATCHES, shared), 1) + 1)
    length = np.minimum(n - shared + k, n)
    lists = np.r_[0, np.cumsum(seen[order])][length]
    best = int(np.argmin(length + lists * (1 + VERIFY_COST / k)))
    return int(k[best]), tokens[order[:length[best]]]


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            rows = []
            for tokens in shingle_sets(part, size):
                matches, prefix = _prefix(tokens, percent, common)
                rows.append((set_key(tokens), len(tokens), bitmap(tokens), matches, len(prefix), bitmap(prefix), prefix.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), *(pa.array(x, type=kind) for x, kind in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()))))],
                names=["doc_id", "row_key", *(x.split()[0] for x in KIND.split(", ")), "prefix"])


def similar_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, row_key, first`` for every row of ``documents``.

    Words are compared without regard to the case of ``A-Z``. ``component_id`` is the smallest
    ``doc_id`` that can be reached by links of at least ``percent`` percent similarity. Texts
    without words have no shingles and link with nothing. Repeated rows and rows that repeat an
    id are documents like others; rows without an id link, but name no group. ``first`` marks the
    row that stands for its group (see ``named_groups``).
    """
    texts = documents.select("doc_id", row_key().alias("row_key"), "text")
    counted = texts.select("text").mapInArrow(lambda batches: _common(batches, shingle_words), "cell bigint, n bigint")
    cells = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, dtype=np.float32)
    common[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    counters = documents.sparkSession.sparkContext.broadcast(common)

    # Saved with their prefixes, so that the shingles of each text are made once for all that follows.
    signed = saved(texts.mapInArrow(
        lambda batches: _prefixes(batches, shingle_words, percent, counters.value),
        f"doc_id bigint, row_key bigint, {KIND}, prefix array<bigint>"))
    members = signed.drop("prefix")
    kinds = distinct_sets(members)
    candidates = candidate_ties(signed.select(F.explode("prefix").alias("key"), "node"), kinds, percent)
    return named_groups(members, verified_ties(texts, kinds, candidates, shingle_words, percent))
