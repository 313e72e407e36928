"""Document fingerprints from a text's most improbable byte windows.

Each window of ``WINDOW`` bytes has an entropy. Low values mark runs and padding, and the
highest are rare in running text; in between, windows of ordinary entropy are what every
document is full of. A window's rank is therefore the distance of its entropy from the usual
one. A window is selected when it has the best rank among many neighbourhoods of
``NEIGHBOURS`` windows. Selection depends on nearby bytes alone, so an edit changes only the
features around it.

Selected windows are hashed into a Bloom filter of ``FILTER_BITS``; after ``FILTER_FEATURES`` of
them the next filter begins. Likeness is the overlap of two filters' bits beyond what chance
makes, averaged over the shorter chain with the best partner for each filter.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from functools import lru_cache

import numpy as np

from quayside.llm.words import mix

WINDOW = 16
NEIGHBOURS = 16
#: Neighbourhoods in which a window must rank first.
POPULARITY = 6
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
#: Entropy of a 16-byte window of ordinary prose, in bits.
USUAL_ENTROPY = 3.45
PIECE = 1 << 20


def _ranks(data: np.ndarray) -> np.ndarray:
    """Rank of each window, the least being the most improbable."""
    n = len(data) - WINDOW + 1
    ahead = np.zeros(len(data), dtype=np.uint8)        # equal bytes among the next WINDOW - 1
    behind = np.zeros(len(data), dtype=np.uint8)
    for step in range(1, WINDOW):
        same = data[step:] == data[:-step]
        ahead[:-step] += same
        behind[step:] += same
    counts = np.arange(WINDOW + 1)
    share = np.round(counts * np.log2(np.maximum(counts, 1)) * 1024).astype(np.int64)
    gain = np.r_[0, np.diff(share)]
    # Moving by one byte takes the first one's share out and puts the next one's in.
    moves = gain[behind[WINDOW:].astype(np.int64) + 1] - gain[ahead[:n - 1].astype(np.int64) + 1]
    first = share[np.bincount(data[:WINDOW])].sum()
    entropy = np.log2(WINDOW) - (first + np.r_[0, np.cumsum(moves)]) / (1024 * WINDOW)
    return 4096 - np.round(np.abs(entropy - USUAL_ENTROPY) * 1024).astype(np.int64)


def _selected(data: np.ndarray) -> np.ndarray:
    """First bytes of the selected windows."""
    ranks = _ranks(data)
    width = min(NEIGHBOURS, len(ranks))
    best = ranks << 32 | np.arange(len(ranks))
    size = 1
    while size < width:
        step = min(size, width - size)
        best = np.minimum(best[:-step], best[step:])
        size += step
    first, wins = np.unique(best & 0xFFFFFFFF, return_counts=True)
    chosen = first[wins >= min(POPULARITY, len(best))]
    return chosen if len(chosen) else first[:1]


def _features(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.ljust(WINDOW, b"\0") if text else b"", dtype=np.uint8)
    found = []
    for start in range(0, max(len(data) - WINDOW + 1, 0), PIECE):
        piece = data[start:start + PIECE + WINDOW - 1]
        windows = np.lib.stride_tricks.sliding_window_view(piece, WINDOW)[_selected(piece)]
        left, right = np.ascontiguousarray(windows).view(np.uint64).T
        found.append(mix(mix(left) + right))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


@lru_cache(maxsize=2)
def fingerprint(text: str | None) -> str:
    """Chained filters in base64; empty for texts without bytes. Equal texts give equal ones."""
    features = _features((text or "").encode())
    if not len(features):
        return ""
    number = np.arange(len(features)) // FILTER_FEATURES
    bits = np.zeros((number[-1] + 1, FILTER_BITS), dtype=bool)
    for i in range(HASHES):
        bits[number, (features >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    return b64encode(np.packbits(bits, axis=1).tobytes()).decode()


def likeness(a: str, b: str) -> float:
    """0 for unrelated texts to 1 for equal ones; two empty texts are equal."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = sorted((np.frombuffer(b64decode(x), dtype=np.uint64).reshape(-1, FILTER_BITS // 64) for x in (a, b)),
                         key=lambda x: (len(x), x.tobytes()))
    ones = np.bitwise_count(long).sum(axis=1, dtype=np.int64)
    total = 0.0
    for bits in short:
        own = int(np.bitwise_count(bits).sum(dtype=np.int64))
        most = np.minimum(own, ones)
        chance = own * ones / FILTER_BITS
        common = np.bitwise_count(long & bits).sum(axis=1, dtype=np.int64)
        total += float(np.max(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1)))
    return total / len(short)
