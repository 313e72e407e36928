"""Byte-pair encoding against the tokenizers library. All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.bpe import WordBpe, decode, encode


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(3)
    odd = [*"ΣσςİıßǺ̀①²½٣ ​\u0085\x1c\x1f\xa0漢字한🙂'<|>", "'S", "'ll", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = ["", None, " \n", "the", "x" * 3000, "İstanbul'da ΟΔΟΣ"]
    texts += ["".join(rng.choice([*odd, "the", "ing", "é", "Q", "7", " "]) for _ in range(rng.randrange(15))) for _ in range(1500)]
    texts += ["".join(rng.choice("abcdefghinorst") for _ in range(rng.randrange(1, 25))) for _ in range(4000)]
    return texts


def test_equals_the_tokenizers_library(spark, vocabulary):
    texts = made_up_texts()
    rows = [(i, t, "old", i) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, decoded int")
    library = Tokenizer.from_file(vocabulary)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = decode(encode(documents, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.ids for r in got] == expected
    assert [r.decoded for r in got] == [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert encode(documents.limit(0), vocabulary).count() == 0


def test_every_character_as_in_the_library(vocabulary):
    """Alone, between letters, and with combining marks around it."""
    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x33500 or c % 97 == 0 or 0xE0000 <= c < 0xE0200)]
    for form in ("a{}b", "a\u0315{}\u0334 "):
        texts = [" ".join(form.format(c) for c in characters[i:i + 50]) for i in range(0, len(characters), 50)]
        expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
        got = [np.frombuffer(x, dtype="<u4").tolist() for x in bpe.encode(texts)]
        assert [t for t, a, b in zip(texts, got, expected) if a != b] == []
