"""Near copies by MinHash signatures whose ranks are drawn without replacement.

Ordinary MinHash asks ``m`` independent hash functions for the least rank of a set. Here each
shingle deals out its own permutation of the ``m`` places of the signature, one place a step, and
claims the place of step ``i`` with a rank between ``i`` and ``i + 1``. Ranks of one shingle are
thus correlated, which estimates similarity with less variance. And once every place of a
signature is taken with a rank below ``i``, later steps can't improve it: large sets are
finished after one or two steps instead of ``m``.

Signatures are cut into bands. Documents with an equal band are candidates and are verified on
their full sets, after which linked documents are grouped. Two documents of similarity 0.85 share
none of 32 bands of 6 places with a probability of about 3 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import row_key, saved
from quayside.llm.overlap import KIND, bitmap, can_link, candidate_ties, distinct_sets, named_groups, set_key, shingle_sets, verified_ties
from quayside.llm.words import chunks, mix

SHINGLE_WORDS = 5
PERCENT = 85
BANDS, BAND_PLACES = 32, 6
#: Shingles that deal out their permutations together.
DEALT_TOKENS = 1 << 16
#: Stands in for the bitmap of keys where one equal band is enough.
NO_KEYS = bytes(8)


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One row of ``places`` least ranks for each set; an empty set has infinite ranks."""
    ranks = np.full((len(sets), places), np.inf)
    tokens = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    for start in range(0, len(tokens), DEALT_TOKENS):
        _deal(ranks, tokens[start:start + DEALT_TOKENS], owner[start:start + DEALT_TOKENS])
    return ranks


def _deal(ranks: np.ndarray, tokens: np.ndarray, owner: np.ndarray) -> None:
    places = ranks.shape[1]
    order = np.tile(np.arange(places, dtype=np.min_scalar_type(places)), (len(tokens), 1))
    for step in range(places):
        # Sets whose every place has a lower rank than this step can give are finished.
        going = (ranks.max(axis=1) > step)[owner]
        if not going.all():
            tokens, owner, order = tokens[going], owner[going], order[going]
        if not len(tokens):
            return
        drawn = mix(tokens + np.uint64(0x9E3779B97F4A7C15 * (step + 1) % (1 << 64)))
        other = step + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(tokens))
        place = order[row, other]
        order[row, other] = order[:, step]
        rank = step + (mix(drawn) >> np.uint64(11)) * 2.0 ** -53
        np.minimum.at(ranks.reshape(-1), owner * places + place, rank)


def _bands(ranks: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = ranks.view(np.uint64).reshape(len(ranks), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for place in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + parts[:, :, place])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], size: int, percent: int, bands: int, band_places: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = list(shingle_sets(part, size))
            linkable = [tokens if can_link(len(tokens), percent) else tokens[:0] for tokens in sets]
            keys = _bands(signatures(linkable, bands * band_places), bands)
            n = len(sets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "row_key": part.column("row_key"),
                "node": pa.array(map(set_key, sets), type=pa.int64()), "n_shingles": pa.array(map(len, sets), type=pa.int64()),
                "bitmap": pa.array(map(bitmap, sets), type=pa.binary()), "matches": np.zeros(n, dtype=np.int32),
                "n_keys": np.zeros(n, dtype=np.int32), "key_bitmap": pa.array([NO_KEYS] * n, type=pa.binary()),
                "bands": pa.array([row if len(tokens) else row[:0] for row, tokens in zip(keys, linkable)], type=pa.list_(pa.int64()))})


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                bands: int = BANDS, band_places: int = BAND_PLACES) -> DataFrame:
    """``doc_id, n_shingles, component_id, row_key, first`` for every row of ``documents``.

    Words are compared without regard to the case of ``A-Z``. ``component_id`` is the smallest
    ``doc_id`` that can be reached by links of at least ``percent`` percent similarity. Texts
    without words link with nothing. Equal texts link whatever their length. Repeated rows and rows
    that repeat an id are documents like others; rows without an id link, but name no group.
    """
    texts = documents.select("doc_id", row_key().alias("row_key"), "text")
    signed = saved(texts.mapInArrow(lambda batches: _sign(batches, shingle_words, percent, bands, band_places),
                                    f"doc_id bigint, row_key bigint, {KIND}, bands array<bigint>"))
    members = signed.drop("bands")
    kinds = distinct_sets(members)
    candidates = candidate_ties(signed.select(F.explode("bands").alias("key"), "node"), kinds, percent)
    return named_groups(members, verified_ties(texts, kinds, candidates, shingle_words, percent))
