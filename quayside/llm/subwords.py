"""Text classifiers made of learned subword vectors.

A text is a bag of character n-grams, taken inside words together with the white space around
them, and optionally of words and pairs of words. Each n-gram is hashed to one of ``buckets``
vectors. The text's vector is the average of these, and a linear softmax turns it into class
probabilities. Vectors and softmax are learned together by stochastic gradient descent in
numpy. Since a misspelt or inflected word shares most n-grams with the known one, it gets
nearly the same vector.

After training, the softmax of an average is the average of one number for each bucket, so
scoring looks up a single table and keeps up with reading the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import extended
from quayside.llm.words import chunks, find_words, folded, is_separator, rolling, string_bytes


#: Bucket of the word pairs whose second word repeats the first, whichever word it is.
REPEATED_WORD = 0


@dataclass(frozen=True)
class Bag:
    """What a text's features are. Pairs of one word twice have a feature in common as well."""

    sizes: tuple[int, ...] = (3, 4, 5)   # bytes of the character n-grams
    words: int = 0                       # longest run of words that is a feature of its own
    fold_case: bool = True
    buckets: int = 1 << 16


def _spaced(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one space before each and one at the end, and where each begins."""
    out = np.full(len(data) + len(bounds), 0x20, dtype=np.uint8)
    shift = np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    out[np.arange(len(data)) + shift] = data
    return out, bounds + np.arange(len(bounds))


def features(data: np.ndarray, bounds: np.ndarray, bag: Bag) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all features and the text of each, one kind of feature after the other."""
    spaced, begins = _spaced(data, bounds)
    if bag.fold_case:
        spaced = folded(spaced)
    gap = is_separator(spaced)
    spaced = np.where(gap, np.uint8(0x20), spaced)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(begins))
    shift = np.uint32(32 - (bag.buckets - 1).bit_length())
    hashes = np.zeros(len(spaced), dtype=np.uint32)
    whole = np.ones(len(spaced), dtype=bool)
    power = 1
    for size in range(1, max(bag.sizes, default=0) + 1):
        n = len(spaced) - size + 1
        if n <= 0:
            break
        power = power * 0x01000193 % (1 << 32)
        hashes = hashes[:n] + spaced[size - 1:] * np.uint32(power)
        if size > 2:
            whole = whole[:n] & ~gap[size - 2:size - 2 + n]     # only the ends may be white space
        if size in bag.sizes:
            at = np.flatnonzero(whole[:n])
            spread = (hashes[at] ^ (hashes[at] >> np.uint32(15))) * np.uint32(0x9E3779B1)
            at = np.minimum(at, len(text) - 1)
            yield (spread >> shift).astype(np.int32), text[at]
    if bag.words:
        words = find_words(data, bounds)
        hashed, owner = words.hashes(bag.fold_case), words.text_of_word()
        for size in range(1, bag.words + 1):
            runs = rolling(hashed, size)
            same = owner[:len(runs)] == owner[size - 1:]
            yield (runs[same] >> np.uint64(64 - (bag.buckets - 1).bit_length())).astype(np.int32), owner[:len(runs)][same]
        if bag.words > 1:
            again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1]))
            yield np.full(len(again), REPEATED_WORD, dtype=np.int32), owner[again]


def bags(batches: Iterator[pa.RecordBatch], bag: Bag) -> Iterator[pa.RecordBatch]:
    """The ``buckets`` of each text and their ``shares`` of its features, as packed numbers."""
    kind = np.min_scalar_type(bag.buckets - 1)
    for batch in batches:
        for part in chunks(batch, "text"):
            keys = [text.astype(np.int64) * bag.buckets + bucket
                    for bucket, text in features(*string_bytes(part.column("text")), bag)]
            keys, n = np.unique(np.concatenate(keys), return_counts=True)
            ends = np.searchsorted(keys, np.arange(part.num_rows + 1) * bag.buckets)
            packed = [((keys[a:b] % bag.buckets).astype(kind).tobytes(), (n[a:b] / max(n[a:b].sum(), 1)).astype(np.float32).tobytes())
                      for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), *(pa.array(x, type=pa.binary()) for x in zip(*packed))],
                names=["doc_id", "label", "buckets", "shares"])


@dataclass
class Model:
    bag: Bag
    table: np.ndarray    # log-odds of class 1 for a text of nothing but this bucket
    bias: float

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each text; texts without features get that of the bias."""
        total, n = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1, dtype=np.int64)
        for bucket, text in features(data, bounds, self.bag):
            total += np.bincount(text, self.table[bucket], len(total))
            n += np.bincount(text, minlength=len(total))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + self.bias, -30, 30)))


Texts = list[tuple[int, np.ndarray, np.ndarray]]    # label 0 or 1, buckets, shares


def train(rows: Texts, bag: Bag, dimensions: int = 8, epochs: int = 12,
          rate: float = 0.3, batch: int = 64, least_texts: int = 3, least_steps: int = 300,
          seed: int = 7) -> Model:
    """Learn vectors and softmax from labelled texts.

    Buckets of fewer than ``least_texts`` texts keep a zero vector. Steps are scaled by AdaGrad;
    few rows are gone through more often, for ``least_steps`` in all.
    """
    rng = np.random.default_rng(seed)
    labels = np.array([row[0] for row in rows], dtype=np.int64)
    texts = np.zeros(bag.buckets, dtype=np.int64)
    for _, buckets, _ in rows:
        texts[buckets] += 1
    seen = texts >= least_texts
    column = (np.cumsum(seen) - 1).astype(np.int32)
    width = int(seen.sum())
    vectors = rng.normal(0, 0.1, (width, dimensions)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dimensions, 2)).astype(np.float32)
    bias = np.log(np.maximum(np.bincount(labels, minlength=2), 1) / len(rows)).astype(np.float32)
    sparse = [(column[buckets[seen[buckets]]], shares[seen[buckets]]) for _, buckets, shares in rows]
    slopes = [np.full(x.shape, 1e-8, dtype=np.float32) for x in (vectors, softmax, bias)]
    # Averages of thousands of features are small numbers; this scale makes them of order one.
    scale = np.float32(np.sqrt(np.mean([len(x) for x, _ in sparse]) + 1))
    epochs = max(epochs, -(-least_steps * batch // len(rows)))
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            some = order[start:start + batch]
            bags = np.zeros((len(some), width), dtype=np.float32)
            for i, row in enumerate(some):
                bags[i, sparse[row][0]] = sparse[row][1] * scale
            hidden = bags @ vectors
            logits = hidden @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), labels[some]] -= 1
            error /= len(some)
            steps = (bags.T @ (error @ softmax.T), hidden.T @ error, error.sum(axis=0))
            for values, slope, step in zip((vectors, softmax, bias), slopes, steps):
                slope += step * step
                values -= rate * (1 - epoch / epochs) * step / np.sqrt(slope)
    odds = vectors @ (softmax[:, 1] - softmax[:, 0]) * scale
    table = np.zeros(bag.buckets)
    table[seen] = odds
    return Model(bag, table, float(bias[1] - bias[0]))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    Labels other than 0 and 1 don't count. Only the chosen ids, which are few, are sent to the
    tasks that read the documents. An id that repeats brings one text.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _learn(batches: Iterator[pa.RecordBatch], bag: Bag, options: dict) -> Iterator[pa.RecordBatch]:
    kind, rows = np.min_scalar_type(bag.buckets - 1), []
    for batch in batches:
        ids, labels = batch.column("doc_id").to_pylist(), batch.column("label").to_pylist()
        for doc_id, label, buckets, shares in zip(ids, labels, batch.column("buckets"), batch.column("shares")):
            rows.append((doc_id, label, np.frombuffer(buckets.as_buffer(), dtype=kind), np.frombuffer(shares.as_buffer(), dtype=np.float32)))
    # The order in which rows arrive differs if a task runs again; the model mustn't.
    rows = [row[1:] for row in sorted(rows, key=lambda row: row[0]) if len(row[2])]
    if rows:
        model = train(rows, bag, **options)
        yield pa.RecordBatch.from_pydict({"table": [model.table.tobytes()], "bias": [model.bias]})


def fit(labelled: DataFrame, bag: Bag, default: float, **options) -> Model:
    """Train on a bounded table of ``doc_id``, ``text`` and ``label``; without rows all texts score ``default``.

    Many tasks count the features. A single one learns from them, as every step of the descent
    builds on the one before it. The driver receives the finished table alone.
    """
    counted = labelled.select("doc_id", "text", "label").mapInArrow(
        lambda batches: bags(batches, bag), "doc_id bigint, label int, buckets binary, shares binary")
    found = counted.repartition(1).mapInArrow(lambda batches: _learn(batches, bag, options), "table binary, bias double").first()
    if not found:
        return Model(bag, np.zeros(bag.buckets), float(np.log(max(default, 1e-12) / max(1 - default, 1e-12))))
    return Model(bag, np.frombuffer(found.table), found.bias)


def with_score(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add each whole text's probability of class 1; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                columns = {x: part.column(x) for x in part.schema.names}
                yield pa.RecordBatch.from_pydict(
                    columns | {name: pa.array(model.score(*string_bytes(part.column("text"))))})
    documents = documents.drop(name)
    return documents.mapInArrow(run, extended(documents, f"{name} double"))
