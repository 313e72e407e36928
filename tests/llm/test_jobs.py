"""Whole jobs on small tables against plain versions. All texts are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    rng = random.Random(7)
    words = [f"word{i}" for i in range(300)] + ["Ünder", "ÉTÉ", "x y"]
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 70, 150)))) for _ in range(40)]
    texts += [text.upper().replace("É", "é") for text in texts[:3]]
    texts += [text + "\n\tone more" for text in texts[3:12]] + [texts[12] + "  " + texts[13], texts[14], texts[14]]
    return texts + [None, "", " \t\n", "one", "ONE"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root, texts = tmp_path_factory.mktemp("corpus"), made_up_texts()
    ids = random.Random(8).sample(range(1000), len(texts))
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "text": texts}), root / "documents.parquet")
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "quality": pa.array([i % 2 for i in ids], pa.int32()),
                             "toxic": pa.array([int(i % 3 == 0) for i in ids], pa.int32())}), root / "labels.parquet")
    pq.write_table(pa.table({"page_id": pa.array(ids, pa.int64()), "url": [f"http://host.example/{i}" for i in ids], "html": texts}),
                   root / "pages.parquet")
    return str(root), dict(zip(ids, texts))


def components(texts, size, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    part, before = {key: key for key in sets}, None
    while part != before:
        before = dict(part)
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return {(key, len(sets[key]), part[key]) for key in sets}


def test_near_copies(spark, folder):
    root, texts = folder
    assert set(map(tuple, jobs.near_copies(spark, root).collect())) == components(texts, 4, 85)
    assert set(map(tuple, jobs.minhash_copies(spark, root).collect())) == {(*row, row[0] == row[2]) for row in components(texts, 5, 85)}


def test_repeated_passages(spark, folder):
    root, texts = folder
    words = {key: WORD.findall(text or "") for key, text in texts.items()}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - 49):
            first.setdefault(tuple(words[key][i:i + 50]), key)
    expected = set()
    for key, held in words.items():
        gone = {j for i in range(len(held) - 49) if first[tuple(held[i:i + 50])] < key for j in range(i, i + 50)}
        expected.add((key, len(held), len(gone), sha256(" ".join(word for i, word in enumerate(held) if i not in gone))))
    assert any(row[2] for row in expected)
    assert set(map(tuple, jobs.repeated_passages(spark, root).collect())) == expected


def test_fingerprints_of_edited_texts(spark, folder):
    root, texts = folder
    order = sorted(texts, reverse=True)
    rows = {row.doc_id: row for row in jobs.document_fingerprints(spark, root).collect()}
    assert sorted(rows) == sorted(texts)
    for key, following in zip(order, order[1:] + order[:1]):
        text, after, row = texts[key] or "", texts[following] or "", rows[key]
        third = len(text) // 3
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(text[:len(text) - third] + after[:third]))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    prints = {}
    for key, row in rows.items():
        assert prints.setdefault(texts[key] or "", row.fingerprint) == row.fingerprint


@pytest.mark.parametrize("job,threshold", [(jobs.toxicity_scores, 0.3), (jobs.quality_scores, 0.7)])
def test_scores_of_all_documents(spark, folder, job, threshold):
    root, texts = folder
    rows = job(spark, root).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)


def test_archived_pages(spark, folder):
    root, pages = folder
    last = {}
    for key in sorted(pages):
        last[pages[key] or ""] = key
    expected = set()
    for key, html in pages.items():
        payload = (html or "").encode()
        kept = last[html or ""] == key
        expected.add((key, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      "response" if kept else "revisit", None if kept else last[html or ""]))
    assert set(map(tuple, jobs.archived_pages(spark, root).collect())) == expected


def test_clusters(spark, tmp_path):
    rng = random.Random(9)
    vectors = {i: [rng.gauss(i % 7, 0.5) for _ in range(64)] for i in range(300)}
    odd = {900: [0.5] * 63, 901: [float("nan")] * 64, 902: None, 903: [None] + [0.5] * 63}
    pq.write_table(pa.table({"vec_id": pa.array([*vectors, *odd], pa.int64()), "embedding": pa.array([*vectors.values(), *odd.values()], pa.list_(pa.float32()))}),
                   tmp_path / "embeddings.parquet")
    whole = {row["vec_id"]: [int(Fraction(x) * 256 // 1) for x in row["embedding"]]
             for row in pq.read_table(tmp_path / "embeddings.parquet").to_pylist() if row["vec_id"] < 900}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: sha256(f"2:{i}"))[:40]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(6):
        nearest = {i: min((far(v, c), n) for n, c in enumerate(centroids)) for i, v in whole.items()}
        if step < 5:
            for n in range(40):
                if members := [whole[i] for i, (_, at) in nearest.items() if at == n]:
                    centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    inertia = [sum(d for d, at in nearest.values() if at == n) for n in range(40)]
    assert set(map(tuple, jobs.vector_clusters(spark, str(tmp_path)).collect())) == {
        (i, n, d, inertia[n], sum(inertia), sha256(",".join(map(str, centroids[n])))) for i, (d, n) in nearest.items()}
