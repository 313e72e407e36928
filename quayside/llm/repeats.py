"""Removal of long word runs that an earlier document already holds.

A window is ``width`` consecutive words of one document. Windows are the edges of a De Bruijn
graph over the corpus: each leads from its first ``width - 1`` words to its last. Writing out
every edge would take more room than the texts, so the graph is compacted:

1. Each window elects one of its ``ANCHOR_WORDS``-word runs as anchor, the one with the least
   hash. Neighbouring windows mostly elect equal ones, so a text falls into paths of windows
   with equal anchors, and equal windows always lie on paths with equal anchors. A phrase
   said over and over makes one path, however often it comes.
2. One aggregation by anchor finds the anchors that several documents hold. If all of them
   continue the anchor by the same words on both sides, the path doesn't branch: all of its
   windows have the same documents, and the least id is their source.
3. Where a path branches (passages begin and end there), its coordinates lead back to the
   texts, and single windows are compared instead, equal ones of a text once.

Aggregations combine rows before they are shuffled and joins are split on frequent keys, so a
passage that a third of all documents share doesn't meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import extended, quoted, row_key, saved, spread
from quayside.llm.words import chunks, find_words, mix, rolling, runs_inside, string_bytes, words_of

WINDOW_WORDS = 50
ANCHOR_WORDS = 12


def _least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least value of every ``width`` consecutive values."""
    best, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        first = left <= right
        best, at = np.where(first, left, right), np.where(first, at[:-step], at[step:])
        size += step
    return at


def _paths(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            words = words_of(part, "text")
            at = runs_inside(words.first, width)
            if not len(at):
                continue
            hashes = words.hashes()
            anchors = rolling(hashes, ANCHOR_WORDS)
            elected = anchors[_least_positions(anchors, width - ANCHOR_WORDS + 1)[at]]
            text = words.text_of_word()[at]
            begins = np.flatnonzero(np.r_[True, (elected[1:] != elected[:-1]) | (text[1:] != text[:-1])])
            count = np.diff(np.r_[begins, len(at)])
            # A path can be longer than its first and last window, so all of its windows count.
            place = np.arange(len(at)) - np.repeat(begins, count)
            path = np.add.reduceat(mix(rolling(hashes, width)[at] + mix(place.astype(np.uint64))), begins)
            start, text = at[begins], text[begins]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(text)), part.column("row_key").take(pa.array(text)),
                pa.array((start - words.first[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                pa.array(elected[begins].view(np.int64)), pa.array(path.view(np.int64)),
            ], names=["doc_id", "row_key", "start", "windows", "anchor", "path"])


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows on the listed paths of each text, equal ones once with all their places."""
    for batch in batches:
        for part in chunks(batch.filter(batch.column("spans").is_valid()), "text"):
            words = words_of(part, "text")
            hashes = rolling(words.hashes(), width)
            spans = part.column("spans")
            start, count = (spans.flatten().field(i).to_numpy() for i in (0, 1))
            text = np.repeat(np.arange(part.num_rows), spans.value_lengths().to_numpy())
            inside = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            start = np.repeat(start, count) + inside
            text = np.repeat(text, count)
            window = hashes[words.first[text] + start]
            order = np.lexsort((window, text))
            start, text, window = start[order], text[order], window[order]
            begins = np.flatnonzero(np.r_[True, (window[1:] != window[:-1]) | (text[1:] != text[:-1])])
            places = pa.StructArray.from_arrays(
                [pa.array(start.astype(np.int32)), pa.array(np.ones(len(start), dtype=np.int32))], ["start", "windows"])
            text = text[begins]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(text)), part.column("row_key").take(pa.array(text)),
                pa.array(window[begins].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.r_[begins, len(start)].astype(np.int32)), places),
            ], names=["doc_id", "row_key", "window", "spans"])


def repeated_spans(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Runs of windows that also start in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``row_key``, ``spans`` and ``source_id``, the smallest id that holds
    them. A span has ``start`` (first word) and ``windows`` (how many consecutive windows);
    spans in one row are places of the same words. Rows without an id neither serve as a source
    nor have one.
    """
    texts = documents.select("doc_id", "text", row_key().alias("row_key"))
    # Saved, since both the aggregation and the join read them.
    paths = saved(texts.select("doc_id", "row_key", "text").where("doc_id is not null").mapInArrow(
        lambda batches: _paths(batches, width),
        "doc_id bigint, row_key bigint, start int, windows int, anchor bigint, path bigint"))
    shared = paths.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"),
        (F.min("path") != F.max("path")).alias("branches")).where("source_id < last_id")
    shared = spread(shared.drop("last_id").withColumnRenamed("anchor", "shared_anchor"))
    # Of a straight path, only the copies go on; the document that it comes from keeps it.
    found = paths.join(shared, F.expr("anchor = shared_anchor and (branches or source_id < doc_id)"))
    straight = found.where("not branches").select(
        "doc_id", "row_key", F.array(F.struct("start", "windows")).alias("spans"), "source_id")

    branching = found.where("branches").groupBy("doc_id", "row_key").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    # Left joins shuffle the texts alike here and in remove_repeats, so Spark does it once.
    windows = texts.join(branching, ["doc_id", "row_key"], "left").select(
        "doc_id", "row_key", "text", "spans").mapInArrow(
        lambda batches: _windows(batches, width), "doc_id bigint, row_key bigint, window bigint, spans array<struct<start int, windows int>>")
    sources = windows.groupBy("window").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")).where("source_id < last_id")
    sources = spread(sources.drop("last_id").withColumnRenamed("window", "shared_window"))
    single = windows.join(sources, F.expr("window = shared_window and source_id < doc_id")).select(
        "doc_id", "row_key", "spans", "source_id")
    return straight.unionByName(single)


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            data, bounds = string_bytes(part.column("text"))
            words = find_words(data, bounds)
            spans = part.column("spans")
            listed = spans.value_lengths().fill_null(0).to_numpy()
            inside = spans.flatten()
            text = np.repeat(np.arange(part.num_rows), listed)
            begin = words.first[text] + inside.field(0).to_numpy()
            depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + inside.field(1).to_numpy() + width - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            total = np.r_[0, np.cumsum(gone)]
            removed = total[words.first[1:]] - total[words.first[:-1]]
            texts = part.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                first, last = words.first[i], words.first[i + 1]
                # Each word goes with the white space behind it.
                cuts = np.r_[words.starts[first:last], bounds[i + 1]]
                runs = cuts[np.flatnonzero(np.diff(np.r_[False, ~gone[first:last], False]))]
                pieces = [(bounds[i], cuts[0]), *zip(runs[::2], runs[1::2])]
                texts[i] = b"".join(data[a:b].tobytes() for a, b in pieces).decode()
            columns = {name: part.column(name) for name in part.schema.names if name != "spans"}
            columns["text"] = pa.array(texts, type=part.column("text").type)
            columns["n_words"] = pa.array(words.counts.astype(np.int64))
            columns["n_removed"] = pa.array(removed.astype(np.int64))
            yield pa.RecordBatch.from_pydict(columns)


def remove_repeats(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents without words that a smaller ``doc_id`` already has in a long run.

    A word goes if a window of ``width`` words covers it that also starts in a document with a
    smaller id; windows are judged on the texts as given. Other words keep their order and
    white space, and texts that lose nothing come back unchanged. All columns are kept;
    ``n_words`` and ``n_removed`` (replaced if present) are added. Null texts have no words.
    Rows without an id are left alone, as are repeated rows of one id.
    """
    documents = documents.drop("n_words", "n_removed")
    spans = repeated_spans(documents, width).groupBy("doc_id", "row_key").agg(
        F.flatten(F.collect_list("spans")).alias("spans"))
    # Other columns travel as one, so that their names can't clash with those of this join.
    others = [name for name in documents.columns if name not in ("doc_id", "text")]
    packed = documents.select("doc_id", "text", *([F.struct(*map(quoted, others)).alias("others")] if others else []))
    keyed = packed.select("*", row_key().alias("row_key"))
    joined = keyed.join(spans, ["doc_id", "row_key"], "left").select(*packed.columns, "spans")
    cut = joined.mapInArrow(lambda batches: _cut(batches, width), extended(packed, "n_words bigint, n_removed bigint"))
    return cut.select(*[F.col("others")[name].alias(name) if name in others else name for name in documents.columns], "n_words", "n_removed")
