"""From keys that documents share to groups of documents whose shingle sets overlap.

Operators that look for near copies differ in how they find candidates. What they have in
common is here: shingle sets, bitmaps that rule out most candidates, and the verification of
the rest on full sets.

Two sets whose similarity reaches ``percent`` differ in size by no more than that. So sets are
put into *size classes*, each ``100 / percent`` times as large as the one before, and a set only
meets those of its own class and of the two beside it. Large groups are cut into blocks on top
of that, and a block returns no more links than it takes to connect its groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quayside.llm.components import components
from quayside.llm.frames import saved, spread
from quayside.llm.words import chunks, mix, rolling, words_of

#: Sets that share a key and are compared by a join; larger groups are compared in blocks.
LISTED = 48
BLOCK_TOKENS, BLOCK_SETS = 1 << 20, 1 << 10
#: Bits that tell which rows are looked up again, 64 to a broadcast row.
ROW_BITS = 1 << 24
#: Columns that describe a set: a row it stands in, its size, its bitmap, how many of its keys a
#: partner must share, the number of its keys, and their bitmap.
KIND = "node bigint, n_shingles bigint, bitmap binary, matches int, n_keys int, key_bitmap binary"


def shingle_sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; short texts are one shingle as a whole."""
    words = words_of(part, "text")
    hashes = words.hashes(fold_case=True)
    runs = rolling(hashes, size)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= size:
            yield np.unique(runs[first:last - size + 1])
        else:
            yield rolling(hashes[first:last], last - first) if last > first else hashes[:0]


def set_key(tokens: np.ndarray) -> int | None:
    """The same number for equal sets; none for an empty one."""
    return int(mix(tokens.sum(keepdims=True) + np.uint64(len(tokens)))[0].view(np.int64)) if len(tokens) else None


def can_link(n: int, percent: int) -> bool:
    """Whether any other set is similar enough to one of ``n`` shingles; the best has one more."""
    return 100 * n >= percent * (n + 1)


def bitmap(tokens: np.ndarray) -> bytes:
    """Whether each cell holds an odd number of tokens, with at least one cell for each token.

    A token that only one of two sets has changes one cell, so sets differ in no fewer tokens
    than cells. Halves of a bitmap, combined by exclusive or, are the bitmap of half the size.
    """
    cells = 1 << max(len(tokens) - 1, 63).bit_length()
    held = np.bincount((tokens % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits(held.astype(np.uint8) & 1).tobytes()


def folded_bitmap(packed: bytes, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(packed, dtype=np.uint8).reshape(-1, size))


def difference(left: bytes, right: bytes) -> int:
    """Cells in which two bitmaps differ, once the longer one is folded to the other's size."""
    size = min(len(left), len(right))
    return int(np.bitwise_count(folded_bitmap(left, size) ^ folded_bitmap(right, size)).sum())


@F.pandas_udf(LongType())
def _differing(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([difference(x, y) for x, y in zip(left, right)], dtype="int64")


def _differences(bitmaps: list[bytes]) -> np.ndarray:
    """``difference`` of all pairs; all are folded to the shortest."""
    size = min(map(len, bitmaps))
    packed = np.stack([folded_bitmap(x, size) for x in bitmaps])
    total = np.zeros((len(packed), len(packed)), dtype=np.float32)
    for start in range(0, size, 512):
        bits = np.unpackbits(packed[:, start:start + 512], axis=1).astype(np.float32)
        held = bits.sum(axis=1)
        total += held[:, None] + held - 2 * (bits @ bits.T)
    return total


def _ties(nodes: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Rows ``a, b`` that connect each group of linked nodes; each but its first gets one."""
    label = np.full(len(nodes), -1)
    for first in range(len(nodes)):
        if label[first] < 0:
            group = front = np.arange(len(nodes)) == first
            while front.any():
                front = linked[front].any(axis=0) & ~group
                group = group | front
            label[group] = first
    tied = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.table({"a": nodes[tied], "b": nodes[label[tied]]})


def _plausible(table: pa.Table, percent: int) -> pa.Table:
    """Tie the sets of a block that may link, judged by sizes and bitmaps."""
    sizes, matches, n_keys = (table.column(x).to_numpy().astype(np.float32) for x in ("n_shingles", "matches", "n_keys"))
    most = (100 - percent) * (sizes[:, None] + sizes) / (100 + percent)
    linked = (np.abs(sizes[:, None] - sizes) <= most) & (_differences(table.column("bitmap").to_pylist()) <= most)
    shared = (n_keys[:, None] + n_keys - _differences(table.column("key_bitmap").to_pylist())) / 2
    return _ties(table.column("node").to_numpy(), linked & (shared >= np.minimum(matches[:, None], matches)))


def _connect(table: pa.Table, percent: int) -> pa.Table:
    """Tie the sets of a block that link, judged by all their shingles."""
    # Repeated rows bring a set more than once.
    nodes, order = np.unique(table.column("node").to_numpy(), return_index=True)
    packed = table.column("tokens").to_pylist()
    sets = [np.frombuffer(packed[i], dtype=np.uint64) for i in order]
    sizes = np.array([len(x) for x in sets])
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    used = np.bincount(column) > 1
    rank = np.cumsum(used) - 1
    owner, column = owner[used[column]], rank[column[used[column]]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = 1 << 12
    for start in range(0, int(used.sum()), step):
        a, b = np.searchsorted(column, (start, start + step))
        held = np.zeros((len(sets), step), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    shared = both.astype(np.int64)
    return _ties(nodes, 100 * shared >= percent * (sizes[:, None] + sizes - shared))


def _in_classes(sets: DataFrame, percent: int) -> DataFrame:
    """Each set twice: at ``home`` in its own size class, and as a guest in the next one."""
    step = max(math.log(100 / percent), 1e-6) * 1.000001
    own = F.floor(F.log("n_shingles") / step)
    return sets.select("*", F.explode(F.array(F.struct(own.alias("size_class"), F.lit(True).alias("home")),
                                              F.struct((own + 1).alias("size_class"), F.lit(False).alias("home")))).alias("_in")).select(
        *sets.columns, "_in.*")


def _in_blocks(classed: DataFrame, group: str) -> DataFrame:
    """Add ``members`` of each group and class, and the ``places`` where a set meets all of them."""
    keys = [group, "size_class"]
    crowds = classed.groupBy(*keys).agg(
        F.count("*").alias("members"), F.max("home").alias("any_home"),
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_TOKENS), F.ceil(F.count("*") / BLOCK_SETS)).cast("int").alias("blocks")).where(
        "members > 1 and any_home").drop("any_home")
    own, other = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    return classed.join(spread(crowds), keys).withColumn("places", F.transform(other, lambda x: F.struct(
        *keys, F.least(own, x).alias("left"), F.greatest(own, x).alias("right")))).drop("blocks")


def distinct_sets(members: DataFrame) -> DataFrame:
    """One row for each distinct set, with the ``row`` of a document that has it."""
    facts = [name.split()[0] for name in KIND.split(", ")[1:]]
    return saved(members.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "row_key")).alias("row"), *(F.max(x).alias(x) for x in facts)))


def candidate_ties(entries: DataFrame, kinds: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that tie together all sets that may link.

    ``entries`` lists the keys of each set as ``key, node``. Sets that may link share at least as
    many keys as the smaller of their ``matches``. Pairs of a short list come from a join. A longer
    list is first cut by size classes; those still too long are compared in blocks, where bitmaps
    of the keys take the place of counting them.
    """
    shared = entries.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    entries = saved(entries.join(spread(shared.select("key")).hint("merge"), "key", "left_semi").distinct())
    lists = entries.groupBy("key").agg(F.count("*").alias("members"))
    listed = entries.join(spread(lists), "key")
    short = listed.where(F.col("members") <= LISTED).select("key", "node", F.lit(-1).cast("bigint").alias("size_class"), F.lit(True).alias("home"))
    long = listed.where(F.col("members") > LISTED).select("key", "node").join(kinds.select("node", "n_shingles"), "node")
    long = saved(_in_blocks(_in_classes(long, percent), "key"))

    lists = short.unionByName(long.where(F.col("members") <= LISTED).select(*short.columns))
    pairs = lists.alias("x").join(lists.alias("y"), ["key", "size_class"]).where("x.node > y.node and (x.home or y.home)").groupBy(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count("*").alias("n"))
    # Bitmaps are large, so only pairs that pass all other tests take them along.
    for side in "ab":
        pairs = pairs.join(kinds.select(
            F.col("node").alias(side), F.col("n_shingles").alias(f"{side}_size"), F.col("matches").alias(f"{side}_matches")), side)
    most = (100 - percent) * (F.col("a_size") + F.col("b_size")) / (100 + percent)
    pairs = pairs.where(F.col("n") >= F.least("a_matches", "b_matches")).where(F.abs(F.col("a_size") - F.col("b_size")) <= most).select(
        "a", "b", most.alias("most"))
    for side in "ab":
        pairs = pairs.join(kinds.select(F.col("node").alias(side), F.col("bitmap").alias(f"{side}_bitmap")), side)
    pairs = pairs.where(_differing("a_bitmap", "b_bitmap") <= F.col("most"))

    crowded = long.where(F.col("members") > LISTED).select("node", "places").join(kinds.drop("row"), "node")
    ties = crowded.select("*", F.explode("places").alias("place")).drop("places").groupBy("place").applyInArrow(
        lambda table: _plausible(table, percent), "a bigint, b bigint")
    return pairs.select("a", "b").unionByName(ties)


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = [tokens.tobytes() for tokens in shingle_sets(part, size)]
            yield pa.RecordBatch.from_arrays([part.column("node"), part.column("places"), pa.array(sets, type=pa.binary())],
                                             names=["node", "places", "tokens"])


def possible_rows(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``texts`` whose ``row_key`` is among ``keys``, and few others.

    Each key sets one of ``ROW_BITS`` bits. These are small enough for every task at any size, so
    texts that nothing asks for are left out before a shuffle.
    """
    cell = F.pmod("row_key", F.lit(ROW_BITS))
    words = keys.select(cell.alias("cell")).groupBy(F.expr("cell div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("bits"))
    held = (F.floor(cell / 64) == F.col("word")) & (F.getbit("bits", (cell % 64).cast("int")) == 1)
    return texts.join(F.broadcast(words), held).select(texts.columns)


def verified_ties(texts: DataFrame, kinds: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that tie together all sets that do link, from those that may.

    ``texts`` has ``doc_id, row_key, text``. Sets are made once more from the texts of candidates,
    and sent to the blocks of their own group of candidates.
    """
    chosen = saved(kinds.select("row", "node", "n_shingles").join(components(candidates), "node"))
    placed = _in_blocks(_in_classes(chosen, percent), "component")
    placed = placed.groupBy("row", "node").agg(F.flatten(F.collect_list("places")).alias("places"))
    same_row = (texts.row_key == placed.row.row_key) & texts.doc_id.eqNullSafe(placed.row.doc_id)
    texts = possible_rows(texts, chosen.select("row.row_key"))
    # Texts are shuffled once at any size, instead of sending ids to all tasks while they are few.
    sets = texts.join(placed.hint("merge"), same_row).select("node", "places", "text")
    sets = sets.mapInArrow(lambda batches: _full_sets(batches, size), sets.drop("text").withColumn("tokens", F.lit(b"")).schema)
    return sets.select("node", F.explode("places").alias("place"), "tokens").groupBy("place").applyInArrow(
        lambda table: _connect(table, percent), "a bigint, b bigint")


def named_groups(members: DataFrame, ties: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, row_key, first`` for every row of ``members``.

    ``component_id`` is the smallest ``doc_id`` of the group. ``first`` marks the row that stands for
    the group: the one with that id, or any if no row has one. Equal rows are marked alike.
    """
    named = members.join(components(ties), "node", "left").withColumn("component", F.coalesce("component", "node"))
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    names = named.where("node is not null").groupBy("component").agg(F.min(row).alias("best"))
    return named.join(spread(names), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("best.doc_id", "doc_id").alias("component_id"), "row_key",
        F.coalesce(F.col("best.row_key") == F.col("row_key"), F.lit(True)).alias("first"))
