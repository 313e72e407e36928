"""Whole jobs over a folder of tables, each a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import minhash
from quayside.llm.bpe import decoder, encoder
from quayside.llm.clusters import cluster_vectors, whole_numbers
from quayside.llm.fingerprints import fingerprint, likeness
from quayside.llm.frames import read_documents
from quayside.llm.hosts import apply_rules
from quayside.llm.jaccard import similar_groups
from quayside.llm.licences import find_notices
from quayside.llm.neighbours import Row, map_with_next
from quayside.llm.packing import pack
from quayside.llm.quality import fit_quality
from quayside.llm.repeats import remove_repeats
from quayside.llm.search import best_documents
from quayside.llm.subwords import Model, with_score
from quayside.llm.toxicity import fit_toxicity
from quayside.llm.warc import RECORD_URN, read_archive, write_archive
from quayside.session import run_folder


def _words_sha256(text: str) -> Column:
    """SHA-256 of a text's words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its passages from earlier documents."""
    return remove_repeats(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", _words_sha256("text").alias("kept_sha256"))


def host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the host-level quality rules for each document."""
    return apply_rules(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failure_rate")


def _token_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.asarray(x.values.to_numpy(), dtype="<u4").tobytes() for x in batch.column("ids")]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(x) // 4 for x in ids], type=pa.int64()),
            "ids_sha256": [sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [sha256(x.encode()).hexdigest() for x in batch.column("decoded").to_pylist()]})


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of their decoded text.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    Encoding, decoding and hashing run in one pass, so that no token list leaves its task.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, decode = encoder(spark, vocabulary), decoder(spark, vocabulary)
    return read_documents(spark, folder).select("doc_id", "text").mapInArrow(
        lambda batches: _token_digests(decode(encode(batches))),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of several lengths."""
    return pack(read_documents(spark, folder))


def _held_out() -> Column:
    """Every fourth document by a checksum of its id; its label is for measuring only."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _scored(documents: DataFrame, model: Model, threshold: float) -> DataFrame:
    return with_score(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of documents that aren't held out."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; 0.3 or more counts as toxic."""
    documents = read_documents(spark, folder)
    return _scored(documents, fit_toxicity(documents, training_labels(spark, folder)), 0.3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; 0.7 or more counts as good."""
    documents = read_documents(spark, folder)
    return _scored(documents, fit_quality(documents, training_labels(spark, folder)), 0.7)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similar_groups(read_documents(spark, folder), shingle_words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def minhash_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles, found by signatures."""
    return minhash.near_copies(read_documents(spark, folder), shingle_words=5, percent=85).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, after five rounds of moving the centroids."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.size("embedding") == 64)
    vectors = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("vector is not null")
    seed_order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(vectors, k=40, rounds=5, seed_order=seed_order).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), best=50)


FINGERPRINTS = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare_fingerprints(row: Row, following: Row) -> dict:
    text, after = row[1] or "", following[1] or ""
    # The last third gives way to as much of the next document, or to all of it.
    third = len(text) // 3
    edited = text[:len(text) - third] + after[:third]
    prints = [fingerprint(x) for x in (text, edited, after)]
    return {"doc_id": row[0], "n_chars": len(text), "edited_sha256": sha256(edited.encode()).hexdigest(),
            "fingerprint": prints[0], "edited_fingerprint": prints[1],
            "near_edited": likeness(prints[0], prints[1]), "near_next": likeness(prints[0], prints[2])}


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edit from another text.

    Each document is compared with a copy whose last third comes from the next document by
    descending ``doc_id``, and with that document itself.
    """
    return map_with_next(read_documents(spark, folder), _compare_fingerprints, FINGERPRINTS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archive = run_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)

    def page(urn: str) -> Column:
        return F.nullif(F.substring(urn, len(RECORD_URN) + 1, 20), F.lit("")).cast("bigint")

    return read_archive(spark, archive).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read_documents(spark, folder))
