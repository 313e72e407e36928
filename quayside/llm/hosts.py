"""Quality rules that judge whole hosts besides single documents.

Every document gets counts of its text and fails the base rules by them. Failures are then
added up for each host. A host with few documents says little about itself, so its failure
rate is drawn towards that of all hosts by a beta prior fitted to the spread of host rates.
Documents of a host whose shrunken rate is above ``MAX_HOST_RATE`` are not kept, even those
that pass on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import extended, saved, spread
from quayside.llm.words import Words, chunks, rolling, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.5
SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _lines(words: Words) -> Words:
    """The lines that hold a word, in the place of words."""
    breaks = np.flatnonzero(words.data == ord("\n"))
    starts = np.union1d(words.bounds[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.minimum(np.r_[starts[1:], len(words.data)], np.r_[breaks, len(words.data)][np.searchsorted(breaks, starts)])
    full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[full], ends[full]
    return Words(words.data, words.bounds, starts, ends, np.searchsorted(starts, words.bounds))


def _repeat_words(hashes: np.ndarray) -> int:
    """Words covered by three-word runs that the text holds twice or more."""
    if len(hashes) < 4:
        return 0
    runs = rolling(hashes, 3)
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    covered = np.zeros(len(hashes), dtype=bool)
    for at in (order[1:][same], order[:-1][same]):
        for step in range(3):
            covered[at + step] = True
    return int(covered.sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            words = words_of(part, "text")
            data, bounds = words.data, words.bounds
            symbols = np.zeros(len(data), dtype=bool)
            for symbol in SYMBOLS:
                symbols |= data == symbol
            hashes, lines = words.hashes(), _lines(words)
            line_hashes = lines.hashes()
            repeats = [_repeat_words(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            copies = [b - a - len(set(line_hashes[a:b].tolist())) for a, b in zip(lines.first[:-1], lines.first[1:])]
            # Bytes 0x80-0xBF continue a character; the others begin one.
            in_word = np.zeros(len(data) + 1, dtype=np.int8)
            in_word[words.starts] += 1
            in_word[words.ends] -= 1
            chars = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
            counts = [words.counts, _per_text(chars, bounds), _per_text(symbols, bounds), copies, repeats]
            columns = {name: part.column(name) for name in part.schema.names if name != "text"}
            names = [field.split()[0] for field in COUNTS.split(", ")]
            columns |= {name: pa.array(np.asarray(x, dtype=np.int64)) for name, x in zip(names, counts)}
            yield pa.RecordBatch.from_pydict(columns)


def text_counts(documents: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the counts that the rules use, for every row.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of ``SYMBOLS``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in
    three-word runs found twice or more. Null and empty texts count nothing.
    """
    rows = documents.select("doc_id", F.col(host).alias("host"), "text")
    return rows.mapInArrow(_count, extended(rows.drop("text"), COUNTS))


def host_rates(counts: DataFrame) -> DataFrame:
    """``host``, ``n_documents`` and ``failure_rate``, shrunk by an empirical beta prior.

    With rates that spread no more than chance makes them, every host gets the common rate.
    Rows without a host belong to none.
    """
    hosts = counts.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("double")).alias("failed"))
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("failed").alias("failed"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares")).first()
    mean = (total.failed or 0.0) / (total.n or 1)
    # Method of moments: the spread between hosts beyond that of binomial draws.
    noise = mean * (1 - mean)
    spare = (total.n or 0) - (total.hosts or 0)
    between = ((total.squares or 0.0) - (total.n or 0) * mean**2 - (total.hosts or 0) * noise) / max(spare, 1)
    if noise == 0 or between <= 0:
        return hosts.select("host", F.col("n").alias("n_documents"), F.lit(mean).alias("failure_rate"))
    weight = max(noise / between - 1, 0.0)
    rate = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", F.col("n").alias("n_documents"), rate.alias("failure_rate"))


def apply_rules(documents: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every document.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of its words in repeated three-word runs. It is kept if it
    passes them and its host's shrunken failure rate is at most ``max_host_rate``; documents
    without a host are judged alone.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = saved(text_counts(documents, host).withColumn("base_failed", failed))
    judged = counts.join(spread(host_rates(counts)), "host", "left")
    passes = F.coalesce(F.col("failure_rate") <= max_host_rate, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & passes)
