"""Text counts and host verdicts against plain Python. All texts are made up."""

import random
import re
from collections import Counter

from quayside.llm.hosts import apply_rules, host_rates, text_counts

SCHEMA = "doc_id bigint, text string, source string, host string, n_words int"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a a a a", "é€𝄞 é€𝄞\né€𝄞 é€𝄞\n", "x\r\nx\r\nx", "a b c a b c", " \n#a\n#a\n \n#a", "\x00a\na\n\x00a"]
    for _ in range(150):
        texts.append("".join(rng.choice(("ab", "ß", "#|", "c", "dd")) + rng.choice((" ", " ", "\n", "\t", "  ")) for _ in range(rng.randrange(90))))
    return texts


def test_counts_equal_plain_python(spark):
    texts = made_up_texts()
    rows = [(i, t, f"h{i % 3}", "other", 7) for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[2:] for r in text_counts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_bad_host_takes_its_good_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 else "short", "fine", None, 0) for i in range(200)]
    rows += [(1000 + i, "short" if i % 10 else good, "junk", None, 0) for i in range(200)]
    rows += [(2000, good, "new", None, 0), (2001, "short", "new", None, 0), (2002, good, None, None, 0), (None, None, None, None, 0)]
    out = apply_rules(spark.createDataFrame(rows, SCHEMA))
    kept = {r.doc_id for r in out.where("kept").collect()}
    assert kept == {*(i for i in range(200) if i % 10), 2000, 2002}
    assert out.count() == len(rows)


def test_equal_hosts_share_one_rate(spark):
    rows = [(i, None, f"h{i % 4}", None, 0) for i in range(40)]
    counts = text_counts(spark.createDataFrame(rows, SCHEMA)).selectExpr("*", "doc_id % 8 < 4 as base_failed")
    assert {r.failure_rate for r in host_rates(counts).collect()} == {0.5}
    assert host_rates(counts.limit(0)).count() == 0
