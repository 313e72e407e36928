"""Licence notices in documents, found with DataFrame functions alone.

Each line of a text is a paragraph, and so is each run of up to ``WRAPPED_LINES`` lines without a
blank one, since notices are often wrapped. A multinomial logistic regression over its word n-grams
(one to three words) names a licence family or ``unknown``. It is trained when the job starts,
on fragments of the notices below and on sentences that only sound like notices. Probabilities
are calibrated on fragments kept apart. A family counts only if enough n-grams of one of its
notices are there too.

Of paragraphs that overlap, the one that holds most of a notice counts. Paragraphs that can't hold
enough of any notice are left out before any n-gram is made; ``cue_phrases`` derives the test from
the notices themselves.
"""

from __future__ import annotations

import json
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.once import with_columns_once

UNKNOWN = "unknown"
WRAPPED_LINES = 4
#: Match that each further line of a paragraph must add, so that stray words don't widen a notice.
LINE_MATCH = 0.1
#: Words of notices that ordinary texts are full of, also in other languages.
COMMON_WORDS = frozenset("a all and any are by copy forms free in is mit of or person public source terms the this to under use with "
                         "without".split())
#: Share of a notice's n-grams that a paragraph must hold.
LEAST_MATCH = 0.5
LEAST_PROBABILITY = 0.5
#: N-grams of fewer training examples have no weight.
LEAST_EXAMPLES = 5

#: Usual short notices of each family.
NOTICES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX License Identifier MIT",
            "Permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License Version 2.0", "SPDX License Identifier Apache 2.0",
                   "Released under the Apache License Version 2.0"],
    "GPL-2.0": ["licensed under the GNU General Public License version 2", "SPDX License Identifier GPL 2.0",
                "Released under the GNU General Public License version 2"],
    "GPL-3.0": ["licensed under the GNU General Public License version 3", "SPDX License Identifier GPL 3.0",
                "Released under the GNU General Public License version 3"],
    "LGPL": ["licensed under the GNU Lesser General Public License", "SPDX License Identifier LGPL"],
    "AGPL": ["licensed under the GNU Affero General Public License", "SPDX License Identifier AGPL"],
    "BSD": ["Released under the BSD License", "Licensed under the BSD License", "SPDX License Identifier BSD",
            "Redistribution and use in source and binary forms with or without modification are permitted"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License v 2.0", "Licensed under the Mozilla Public License"],
    "CC-BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY SA 4.0", "licensed under a Creative Commons Attribution ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY NC 4.0", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License"],
    "CC0": ["Licensed under CC0 1.0", "dedicated to the public domain under CC0"],
    "all-rights-reserved": ["All rights reserved", "Copyright All rights reserved"],
}
#: Sentences with the words of notices that aren't any.
OTHERS = [
    "a driving licence was issued to the applicant last year", "the licence fee rose again", "she lost her license plate",
    "permission to enter the building was refused", "they asked for permission and waited", "no permission is needed here",
    "the redistribution of wealth was debated", "land was redistributed among the farmers", "the licensed premises close at ten",
    "seats are not reserved and rights are limited", "a licensed pilot under training", "see the license for details",
    "the public domain of the river", "licensing talks went on for weeks", "a licence to fish version of the form",
]


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9.]*[a-z0-9]", text.lower())


def _grams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def cue_phrases() -> list[str]:
    """Words and word pairs of which every paragraph that matches a notice has one.

    For each notice, the n-grams that hold none of them are too few for ``LEAST_MATCH``.
    """
    def within(phrase: str, gram: str) -> bool:
        return f" {phrase} " in f" {gram} "

    cues: set[str] = set()
    for text in (text for texts in NOTICES.values() for text in texts):
        grams = _grams(_words(text))
        while len(free := {gram for gram in grams if not any(within(cue, gram) for cue in cues)}) >= LEAST_MATCH * len(grams):
            usable = sorted(gram for gram in free if gram.count(" ") < 2 and gram not in COMMON_WORDS) or sorted(free)
            cues.add(max(usable, key=lambda phrase: sum(within(phrase, gram) for gram in free)))
    return sorted(cues)


def cue_pattern() -> str:
    """Finds any of ``cue_phrases`` in lower-case text, as whole words.

    Phrases with the same first letter stand together, so most words are passed over after one look.
    """
    by_letter: dict[str, list[str]] = {}
    for phrase in cue_phrases():
        by_letter.setdefault(phrase[0], []).append(re.escape(phrase[1:]).replace(r"\ ", "[^a-z0-9]+"))
    letters = "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())
    return f"(?<![a-z0-9.])(?=[{''.join(by_letter)}])(?:{letters})(?![a-z0-9])"


def train(seed: int = 11, rounds: int = 250) -> tuple[list[str], dict[str, list[float]], list[float]]:
    """Families, n-gram weights and biases; probabilities are the softmax of their sums."""
    rng = random.Random(seed)
    families = [*NOTICES, UNKNOWN]
    filler = sorted({word for text in OTHERS for word in _words(text)})
    examples = []
    for label, family in enumerate(families):
        texts = NOTICES.get(family, OTHERS)
        for _ in range(80):
            words = _words(rng.choice(texts))
            cut = rng.randrange(1 + len(words) // 4)
            words = words[cut:] if rng.random() < 0.5 else words[:len(words) - cut]
            around = [rng.choice(filler) for _ in range(rng.choice((0, 0, 2, 8)))]
            examples.append((_grams(around + words + around[:2]), label))
        if family == UNKNOWN:
            examples += [(_grams([rng.choice(filler) for _ in range(rng.randrange(1, 12))]), label) for _ in range(200)]
    rng.shuffle(examples)
    seen = Counter(gram for grams, _ in examples for gram in grams)
    column = {gram: i for i, gram in enumerate(sorted(gram for gram, n in seen.items() if n >= LEAST_EXAMPLES))}
    held = np.zeros((len(examples), len(column)), dtype=np.float32)
    for row, (grams, _) in enumerate(examples):
        held[row, [column[gram] for gram in grams if gram in column]] = 1
    labels = np.array([label for _, label in examples])
    apart = np.arange(len(examples)) % 5 == 0
    weights, bias = np.zeros((len(column), len(families))), np.zeros(len(families))
    bias[-1] = 1.0                                     # without evidence a paragraph is unknown
    x, y = held[~apart], np.eye(len(families))[labels[~apart]]

    def softmax(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    for _ in range(rounds):
        error = (y - softmax(x @ weights + bias)) / len(x)
        weights += 2.0 * (x.T @ error) - 1e-4 * weights
    logits = held[apart] @ weights + bias
    loss = {scale: -np.log(softmax(scale * logits)[np.arange(len(logits)), labels[apart]] + 1e-12).mean()
            for scale in np.linspace(0.5, 4, 36)}
    scale = min(loss, key=loss.get)
    kept = {gram: (scale * weights[i]).round(5).tolist() for gram, i in column.items() if np.abs(weights[i]).max() > 1e-3}
    return families, kept, (scale * bias).tolist()


def _column_grams(words: Column) -> Column:
    """Distinct runs of one to three words."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.when(F.size(words) >= n, F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))).otherwise(
            F.array().cast("array<string>"))
    return F.array_distinct(F.concat(runs(1), runs(2), runs(3)))


def _paragraphs(lines: Column) -> Column:
    """Each line of a text, and each run of lines, with its first and last line number."""
    return F.flatten(F.transform(lines, lambda _, i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(WRAPPED_LINES), F.size(lines) - i)), lambda n: F.struct(
            (i + 1).alias("line"), (i + n).alias("last_line"), F.array_join(F.slice(lines, i + 1, n), "\n").alias("notice")))))


def _apart(found: Column) -> Column:
    """The best of the paragraphs found in a text that don't overlap."""
    kept = F.filter(found, lambda x: F.lit(False))
    return F.aggregate(F.array_sort(found), kept, lambda kept, x: F.when(
        F.exists(kept, lambda y: (x.line <= y.last_line) & (y.line <= x.last_line)), kept).otherwise(F.array_append(kept, x)))


def find_notices(documents: DataFrame) -> DataFrame:
    """One row for each licence notice.

    Returns ``doc_id``, ``line`` and ``last_line`` (from 1), ``family``, ``probability``, ``match`` (share
    of the nearest notice's n-grams) and ``notice``, the lines themselves. Null and empty texts have
    none, and repeated rows are reported as often as they occur.
    """
    session = documents.sparkSession
    families, weights, bias = train()

    def table(values: object, schema: str, *names: str) -> DataFrame:
        """A small table from a literal; its size is that of the model."""
        return session.range(1).select(F.explode(F.from_json(F.lit(json.dumps(values)), schema)).alias(*names))

    cue = cue_pattern()
    # The rows come from files, so a task that runs again numbers them alike.
    texts = documents.select("doc_id", "text").where(F.lower("text").rlike(cue)).withColumn("row", F.monotonically_increasing_id())
    blank = F.col("notice").rlike(r"(^|\n)\s*(\n|$)")
    lines = with_columns_once(texts, {"lines": F.split("text", "\n")}, ["row", "doc_id"])
    paragraphs = lines.select("row", "doc_id", F.inline(_paragraphs(F.col("lines")))).where(
        F.lower("notice").rlike(cue) & ((F.col("line") == F.col("last_line")) | ~blank))
    words = F.regexp_extract_all(F.lower("notice"), F.lit(r"([a-z0-9.]*[a-z0-9])"), F.lit(1))

    templates = table([[[sorted(_grams(_words(text))) for text in NOTICES.get(family, [])] for family in families]],
                      "array<array<array<array<string>>>>", "templates")
    known = F.array(*map(F.lit, sorted({gram for texts in NOTICES.values() for text in texts for gram in _grams(_words(text))})))
    matches = F.transform("templates", lambda family: F.coalesce(F.array_max(F.transform(
        family, lambda x: F.size(F.array_intersect(x, F.col("known"))) / F.size(x))), F.lit(0.0)))
    held = ["row", "doc_id", "line", "last_line", "notice", "matches"]
    grams = with_columns_once(with_columns_once(paragraphs, {"words": words}), {"grams": _column_grams(F.col("words"))})
    # Few n-grams of a paragraph occur in any notice; only these are compared with each of them.
    some = with_columns_once(grams, {"known": F.array_intersect("grams", known)}).where(F.size("known") > 0)
    near = with_columns_once(some.crossJoin(F.broadcast(templates)), {"matches": matches}, [*held[:-1], "grams"]).where(
        F.array_max("matches") >= LEAST_MATCH)

    model = table(weights, "map<string,array<double>>", "gram", "weights")
    sums = near.select(*held, F.explode("grams").alias("gram")).join(F.broadcast(model), "gram", "left").groupBy(*held).agg(
        *(F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"sum{i}") for i in range(len(families))))
    logits = F.array(*(F.struct((F.col(f"sum{i}") + bias[i]).alias("logit"), F.lit(family).alias("family"),
                                F.col("matches")[i].alias("match")) for i, family in enumerate(families)))
    best = sums.select(*held, F.array_max(logits).alias("best"), logits.alias("logits"))
    odds = F.aggregate("logits", F.lit(0.0), lambda total, x: total + F.exp(x.logit - F.col("best.logit")))
    named = best.select(*held, "best.family", "best.match", (1 / odds).alias("probability")).where(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY) & (F.col("match") >= LEAST_MATCH))

    rank = LINE_MATCH * (F.col("last_line") - F.col("line")) - F.col("match")
    found = F.struct(F.round(rank, 6).alias("rank"), (-F.col("probability")).alias("doubt"), "line", "last_line", "family",
                     "probability", "match", "notice")
    return named.groupBy("row", "doc_id").agg(F.collect_list(found).alias("found")).select(
        "doc_id", F.inline(_apart(F.col("found")))).drop("rank", "doubt")
