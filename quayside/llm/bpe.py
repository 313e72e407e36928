"""Byte-pair encoding of whole texts by guessing first and merging only where the guess fails.

An automaton takes the longest token at each place of the new words of a batch. A row of
tokens is the encoding of its word exactly if every two neighbours are: if merging their joined
text gives the same two tokens back. So all neighbours are looked up at once in arrays of pairs
known to hold or to break, and only words with a broken pair go through the merges. Encodings
of words are kept while a task runs, up to ``KEPT_WORDS``.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from quayside.llm.frames import extended
from quayside.llm.words import chunks

KEPT_WORDS = 1 << 20
KEPT_PAIRS = 1 << 22
#: Text bytes encoded at once; more of them share the checks of new words.
ENCODED_BYTES = 8 << 20
#: No letter, number or combining mark has this code or a higher one, except for a few marks
#: that every Unicode version treats alike.
LAST_LETTER = 0x40000
#: Characters that Unicode counts as white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
END = "</w>"


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _ranges(characters: str) -> str:
    """Characters in ascending order, as ranges for a pattern."""
    codes = np.frombuffer(characters.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    breaks = np.flatnonzero(np.diff(codes) != 1)
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(codes[np.r_[0, breaks + 1]], codes[np.r_[breaks, len(codes) - 1]]))


def _members(category: str) -> str:
    """Characters of a general category in the Unicode version of the tokenizers library."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, LAST_LETTER)]))
    others = Split(Regex(rf"[^\p{{{category}}}]+"), "removed")
    return "".join(part for part, _ in others.pre_tokenize_str(characters))


def _recent() -> str:
    """Characters whose case or combining class may differ between Unicode versions.

    These are the ones that Python's tables lack, and marks that came after Unicode 3.2.
    """
    old = unicodedata.ucd_3_2_0.category
    return "".join(c for c in map(chr, [*range(0x250, 0xD800), *range(0xE000, LAST_LETTER)]) if old(c) == "Cn"
                   and (unicodedata.category(c) == "Cn" or unicodedata.combining(c)))


def _word_pattern(split: str, letters: str, numbers: str) -> re.Pattern:
    """``split`` with these letters and numbers; few characters make it fast."""
    letters = _ranges(letters)
    for name, members in ((r"\p{L}", letters), (r"\p{N}", _ranges(numbers)), (r"\s", SPACES)):
        split = split.replace(name, members)
    return re.compile(f"[{letters}]+|{split}")


class WordBpe:
    """Encoder and decoder for a vocabulary file of words with end marks.

    Takes the JSON text of a tokenizer that lower-cases NFC text, splits it by a pattern into
    words of byte-level characters and closes each word by ``</w>``.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if model["end_of_word_suffix"] != END or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a vocabulary of lower-case words with end marks")
        # Inside this class a space stands for the end mark; words never hold one.
        vocabulary = {self._marked(token): i for token, i in model["vocab"].items()}
        self.size = max(vocabulary.values()) + 1

        merges = [(vocabulary[self._marked(a)] * self.size + vocabulary[self._marked(b)], vocabulary[self._marked(a + b)])
                  for a, b in model["merges"]]
        keys, self.merged = np.array(merges, dtype=np.int64).T
        self.merge_ranks = np.argsort(keys)
        self.merge_keys = keys[self.merge_ranks]
        self.never = len(merges)

        self.letter_ids = np.full((2, 1 << 9), -1)    # by character: inside a word, and at its end
        for token, i in vocabulary.items():
            if len(token.rstrip(" ")) == 1:
                self.letter_ids[len(token) - 1, ord(token[0])] = i
        self.longest = ahocorasick.Automaton()
        for token, i in [*vocabulary.items(), (" ", self.size)]:
            self.longest.add_word(token, i)
        self.longest.make_automaton()
        self.closes = np.zeros(self.size + 1, dtype=bool)
        self.closes[[self.size, *(i for token, i in vocabulary.items() if token.endswith(" "))]] = True
        spelled = [""] * self.size
        for token, i in vocabulary.items():
            spelled[i] = token
        self.spelling, self.spelling_ends = self._letters(spelled)

        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters, numbers = _members("L"), _members("N")
        self.find_latin = _word_pattern(split, *("".join(c for c in x if c < "\u0250") for x in (letters, numbers))).findall
        self.find_words = _word_pattern(split, letters, numbers).findall
        self.beyond_latin = re.compile("[^\x00-\u024f]").search
        self.recent = re.compile(f"[{_ranges(_recent())}]").search
        self.normal = Sequence([NFC(), Lowercase()]).normalize_str
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.tokens = {i: token for token, i in (model["vocab"] | self.special).items()}
        self.bytes = str.maketrans(_byte_characters())
        self.known: dict[str | tuple[str], bytes] = {}
        self.pairs = np.zeros(0, dtype=np.int64)      # sorted
        self.holds = np.zeros(0, dtype=bool)

    @staticmethod
    def _marked(token: str) -> str:
        return token[:-len(END)] + " " if token.endswith(END) else token

    def _letters(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One-letter tokens of all given tokens or words, and where each one's end."""
        text = np.frombuffer("".join(tokens).encode("utf-32-le"), dtype="<u4")
        last = np.r_[text[1:] == ord(" "), False]
        ends = np.cumsum(np.r_[0, text != ord(" ")])[np.cumsum([0, *map(len, tokens)])]
        return self.letter_ids[last.astype(np.int8), text][text != ord(" ")], ends

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), self.never - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], self.never)

    def merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the letters of many words at once, one merge of each word at a time.

        In every word the neighbours that come first in the merge list are joined, the leftmost
        of equal ones first, until none are left. ``word`` numbers the word of each letter.
        """
        done = []
        ranks = np.full(len(ids), self.never)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self._ranks(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            over = least == self.never
            done.append((ids[over], word[over]))
            ids, word, ranks, least = ids[~over], word[~over], ranks[~over], least[~over]
            at = np.flatnonzero(ranks == least)
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
            ids[at] = self.merged[ranks[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            ranks[at] = self.never
            for left in (at - 1, at):
                left = left[(left >= 0) & (left + 1 < len(ids))]
                left = left[word[left] == word[left + 1]]
                ranks[left] = self._ranks(ids[left], ids[left + 1])
        ids, word = (np.concatenate(x) for x in zip(*done)) if done else (ids, word)
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def compatible(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair (``left * size + right``) is its own encoding."""
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs, self.holds = self.pairs[:0], self.holds[:0]
        new = np.unique(pairs)
        at = np.searchsorted(self.pairs, new)
        if len(self.pairs):
            fresh = self.pairs[np.minimum(at, len(self.pairs) - 1)] != new
            new, at = new[fresh], at[fresh]
        if len(new):
            both = np.stack((new // self.size, new % self.size), axis=1).ravel()
            sizes = self.spelling_ends[both + 1] - self.spelling_ends[both]
            letters = np.repeat(self.spelling_ends[both] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            ids, pair = self.merge(self.spelling[letters], np.repeat(np.arange(len(both)) // 2, sizes))
            first = np.searchsorted(pair, np.arange(len(new)))
            holds = (np.bincount(pair) == 2) & (ids[first] == both[::2])
            self.pairs, self.holds = np.insert(self.pairs, at, new), np.insert(self.holds, at, holds)
        return self.holds[np.searchsorted(self.pairs, pairs)]

    def learn(self, words: list[str]) -> None:
        """Encode words and keep the results."""
        if not words:
            return
        spelled = [(w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.bytes)) + " "
                   for w in words]
        ids = np.fromiter((i for _, i in self.longest.iter_long("".join(spelled))), dtype=np.int64)
        word = np.cumsum(np.r_[0, self.closes[ids[:-1]]])
        # An end mark that no token took in shows a guess that can't be right.
        broken = np.zeros(len(words), dtype=bool)
        broken[word[ids == self.size]] = True
        check = (word[1:] == word[:-1]) & ~broken[word[1:]]
        broken[word[1:][check][~self.compatible((ids[:-1] * self.size + ids[1:])[check])]] = True
        failed = np.flatnonzero(broken)
        if len(failed):
            letters, ends = self._letters([spelled[i] for i in failed])
            exact = self.merge(letters, np.repeat(failed, np.diff(ends)))
            right = ~broken[word]
            ids, word = np.r_[ids[right], exact[0]], np.r_[word[right], exact[1]]
            order = np.argsort(word, kind="stable")
            ids, word = ids[order], word[order]
        packed = ids.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        self.known.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends], ends))))

    def split(self, text: str) -> list[str]:
        beyond = self.beyond_latin(text)
        if beyond and self.recent(text):
            text = self.normal(text)
        else:
            # Characters are lower-cased one by one, so a final sigma is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.find_words(text) if beyond or self.beyond_latin(text) else self.find_latin(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        parts = []
        for text in texts:
            pieces = self.split_special(text) if "<" in text else [text]
            # An odd place holds a special token, which is never split or lower-cased.
            parts.append(self.split(text) if len(pieces) == 1 else
                         [w for i, piece in enumerate(pieces) for w in ([(piece,)] if i % 2 else self.split(piece))])
        needed = {w for words in parts for w in words}
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for token, i in self.special.items():
            self.known[(token,)] = np.array([i], dtype="<u4").tobytes()
        self.learn([w for w in needed if w not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _loaded(definition: str) -> WordBpe:
    """The encoder of a vocabulary, built once for each worker process."""
    return WordBpe(definition)


def _with(part: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    columns = {x: part.column(x) for x in part.schema.names if x != name}
    return pa.RecordBatch.from_pydict(columns | {name: column})


def encoder(spark, vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that adds ``ids`` to batches with a ``text``."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch in batches:
            for part in chunks(batch, "text", ENCODED_BYTES):
                encoded = bpe.encode([text or "" for text in part.column("text").to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
                ids = np.frombuffer(b"".join(encoded), dtype="<i4")
                yield _with(part, "ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
    return run


def decoder(spark, vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that adds ``decoded`` to batches with ``ids``."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch in batches:
            lists = batch.column("ids")
            sizes, flat = lists.value_lengths().fill_null(0).to_numpy(), lists.flatten().to_numpy()
            ends = np.cumsum(sizes)
            texts = [bpe.decode(flat[end - size:end].tolist()) for size, end in zip(sizes, ends)]
            yield _with(batch, "decoded", pa.array(texts, type=pa.string()))
    return run


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids array<int>``, the token ids of each whole ``text``; null texts have none."""
    documents = documents.drop("ids")
    return documents.mapInArrow(encoder(documents.sparkSession, vocabulary), extended(documents, "ids array<int>"))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` joined by spaces; without ids it is empty."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decoder(encoded.sparkSession, vocabulary), extended(encoded, "decoded string"))
