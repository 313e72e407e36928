"""Packing of documents into training sequences of several permitted lengths.

Each task packs the documents of its own partition, up to ``POOLED_PIECES`` or ``POOLED_BYTES``
at a time, so no row is shuffled and memory doesn't grow with the table. Pieces are placed from the longest to
the shortest:

* into the open sequence with the least room that still takes the piece (best fit),
* otherwise into a new sequence of the length that costs least for each token that the pieces
  left can put into it. Long sequences cost more by attention, short ones by their fixed share
  and by the room that no piece fits.

At the end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import chunks, words_of

CAPACITIES = (512, 1024, 2048, 4096)
POOLED_PIECES = 1 << 17
POOLED_BYTES = 1 << 25
#: Cost of a sequence besides its tokens, and the length at which attention costs as much as they.
FIXED_COST, ATTENTION_LENGTH = 32, 16384

Piece = tuple[int | None, int, int, bytes | None]  # doc_id, first token, tokens, text

SEQUENCES = ("sequence_id bigint, capacity int, n_tokens int, doc_ids array<bigint>, "
             "pieces array<struct<doc_id:bigint,start:bigint,n_tokens:int,text:string>>")


def sequence_cost(capacity: int) -> float:
    return FIXED_COST + capacity + capacity**2 / ATTENTION_LENGTH


def filled(sizes: int, counts: list[int], capacity: int) -> int:
    """Tokens in a sequence filled with the longest pieces that fit; bit s of ``sizes`` is set if
    ``counts[s]`` isn't 0."""
    room = capacity
    while (size := (sizes & ((2 << room) - 1)).bit_length() - 1) > 0:
        room -= min(counts[size], room // size) * size
        sizes &= (1 << size) - 1
    return capacity - room


def best_fit(pieces: list[Piece], capacities: Sequence[int]) -> list[tuple[int, list[Piece]]]:
    """Sequences as (capacity, pieces); no piece may be longer than the largest capacity."""
    capacities = sorted(capacities)
    counts = [0] * (capacities[-1] + 1)                # pieces left, by size
    for piece in pieces:
        counts[piece[2]] += 1
    sizes = sum(1 << size for size, count in enumerate(counts) if count)
    sequences: list[list[Piece]] = []
    by_room: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    rooms = 0                                          # bit r is set if some sequence has room r
    for piece in sorted(pieces, key=lambda piece: (-piece[2], piece[0] is None, piece[0], piece[1])):
        size = piece[2]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size),
                       key=lambda c: sequence_cost(c) / max(filled(sizes, counts, c), 1))
            at = len(sequences)
            sequences.append([])
        sequences[at].append(piece)
        counts[size] -= 1
        if not counts[size]:
            sizes ^= 1 << size
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return [(next(c for c in capacities if c >= sum(piece[2] for piece in held)), held) for held in sequences]


def _word_pieces(batch: pa.RecordBatch, longest: int) -> Iterator[Piece]:
    """Texts cut before every ``longest``-th word; the pieces of a text join to the text itself."""
    for part in chunks(batch, "text"):
        words = words_of(part, "text")
        data = words.data.tobytes()
        for row, doc_id in enumerate(part.column("doc_id").to_pylist()):
            first, last = words.first[row:row + 2].tolist()
            begin, end = words.bounds[row:row + 2].tolist()
            cuts = [begin, *words.starts[first + longest:last:longest].tolist(), end]
            for i, (left, right) in enumerate(zip(cuts, cuts[1:])):
                yield doc_id, i * longest, min(longest, last - first - i * longest), data[left:right]


def _sized_pieces(batch: pa.RecordBatch, longest: int) -> Iterator[Piece]:
    for doc_id, size in zip(batch.column("doc_id").to_pylist(), batch.column("size").to_pylist()):
        for start in range(0, max(size, 1), longest):
            yield doc_id, start, min(longest, size - start), None


def _pack(batches: Iterator[pa.RecordBatch], capacities: Sequence[int],
          cut: Callable[[pa.RecordBatch, int], Iterator[Piece]]) -> Iterator[pa.RecordBatch]:
    longest = max(capacities)
    number = TaskContext.get().partitionId() << 40
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int32()), ("text", pa.string())]
    schema = pa.schema([
        ("sequence_id", pa.int64()), ("capacity", pa.int32()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("pieces", pa.list_(pa.struct(fields)))])

    def packed(pool: list[Piece]) -> pa.RecordBatch:
        nonlocal number
        rows = []
        for capacity, held in best_fit(pool, capacities):
            rows.append({"sequence_id": number, "capacity": capacity, "n_tokens": sum(piece[2] for piece in held),
                         "doc_ids": [piece[0] for piece in held],
                         "pieces": [dict(zip(("doc_id", "start", "n_tokens", "text"), piece)) for piece in held]})
            number += 1
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    pool: list[Piece] = []
    held_bytes = 0
    for batch in batches:
        for piece in cut(batch, longest):
            pool.append(piece)
            held_bytes += len(piece[3] or b"")
            if len(pool) == POOLED_PIECES or held_bytes >= POOLED_BYTES:
                yield packed(pool)
                pool, held_bytes = [], 0
    if pool:
        yield packed(pool)


def pack(documents: DataFrame, size: Column | None = None, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Training sequences that together hold every token of every document once.

    Tokens are the words of ``text``, and each piece carries its part of the text with the space
    around the words. Where ``size`` gives the number of tokens of a row in another unit, pieces
    have no text, only their place in the row's tokens. Documents longer than the largest capacity
    are cut into pieces of that length and a rest. Null and empty texts have a piece of no tokens,
    so that each row is listed in a sequence; repeated rows are packed as often as they occur.

    Returns ``sequence_id``, ``capacity``, ``n_tokens`` held, ``doc_ids`` and ``pieces`` (document,
    first token, tokens and text) in the order in which they stand in the sequence.
    """
    if size is None:
        rows, cut = documents.select("doc_id", "text"), _word_pieces
    else:
        rows, cut = documents.select("doc_id", F.coalesce(size, F.lit(0)).cast("bigint").alias("size")), _sized_pieces
    return rows.mapInArrow(lambda batches: _pack(batches, capacities, cut), SEQUENCES)
