"""Licence notices among ordinary lines. All documents are made up."""

import re

from quayside.llm.licences import NOTICES, _words, cue_pattern, find_notices

FOUND = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "licensed under cc by 4.0": "CC-BY",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Our tool was finally Released under the MIT License.": "MIT",
    "(c) 2020 Somebody. All rights reserved.": "all-rights-reserved",
    "Redistribution and use in source and binary forms, with or without": "BSD",
}
CLEAN = ["He renewed his driving licence at the office.", "Permission was granted by the mayor.", "licence", "the public domain",
         "We saw the license plate of the car under the bridge.", "Version 2.0 was released.", "", " ", "é" * 3000]


def test_families_are_named_and_clean_lines_left_alone(spark):
    lines = [*FOUND, *CLEAN]
    rows = [(1, "\n".join(lines), "x", 1), (2, "\n".join(CLEAN), "x", 1), (3, None, None, None), (None, lines[0], "x", 1),
            (4, lines[1], "x", 1), (4, lines[1], "x", 1)]
    got = find_notices(spark.createDataFrame(rows, "doc_id bigint, text string, family string, line int")).collect()
    assert {r.notice: r.family for r in got} == FOUND
    assert sorted(((r.doc_id, r.line) for r in got), key=repr) == sorted(
        [*((1, i + 1) for i in range(len(FOUND))), (4, 1), (4, 1), (None, 1)], key=repr)
    assert find_notices(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_notices_without_usual_words(spark):
    texts = {"Distributed under CC BY 4.0": "CC-BY", "(c) 2021 Jane Doe, CC BY-SA 4.0": "CC-BY-SA"}
    got = find_notices(spark.createDataFrame([(1, "\n\n".join(["We went home.", *texts]))], "doc_id bigint, text string"))
    assert {r.notice: r.family for r in got.collect()} == texts


def test_notices_over_several_lines(spark):
    header = ("This program is free software: you can redistribute it and/or modify\n"
              "it under the terms of the GNU General Public License as published by\n"
              "the Free Software Foundation, either version {} of the License, or\n"
              "(at your option) any later version.")
    texts = [header.format(2), header.format(3), "This file is licensed\nunder the Apache\nLicense, Version 2.0", "Licensed under the\n\nMIT"]
    rows = [(i, f"We went home.\n\n{text}\n\nIt rained.") for i, text in enumerate(texts)]
    got = find_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.family, r.line, r.last_line) for r in got) == [
        (0, "GPL-2.0", 4, 5), (1, "GPL-3.0", 4, 5), (2, "Apache-2.0", 3, 5)]


def test_only_whole_words_call_for_a_closer_look():
    cue = re.compile(cue_pattern())
    assert not any(cue.search(text) for text in ("we accept success", "unlicensed apaches", "bright subjects", ""))
    assert all(cue.search(" ".join(_words(text))) for texts in NOTICES.values() for text in texts)
    assert cue.search("the terms,\nof use")
