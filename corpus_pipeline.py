"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before it kept. All but
the last return the columns of ``docs``. ``folder`` holds the ``labels`` that the two
classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import read_documents, row_key
from quayside.llm.jaccard import similar_groups
from quayside.llm.jobs import training_labels
from quayside.llm.packing import pack
from quayside.llm.quality import fit_quality
from quayside.llm.repeats import remove_repeats
from quayside.llm.subwords import with_score
from quayside.llm.toxicity import fit_toxicity
from quayside.session import run_folder

TOXIC = 0.3
GOOD = 0.7


def _blank() -> Column:
    return F.coalesce(F.trim("text"), F.lit("")) == ""


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below ``TOXIC``; empty texts stay."""
    model = fit_toxicity(docs, training_labels(spark, folder))
    scored = with_score(docs, model, "_toxicity")
    return scored.where((F.col("_toxicity") < TOXIC) | _blank()).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality is at least ``GOOD``; null, empty and blank texts count as good."""
    model = fit_quality(docs, training_labels(spark, folder))
    return with_score(docs, model, "_quality").where((F.col("_quality") >= GOOD) | _blank()).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and one row of it.

    Rows that repeat an id with another text are documents of their own.
    """
    copies = similar_groups(docs).where("not first").select("row_key").distinct()
    kept = docs.withColumn("_row_key", row_key())
    return kept.join(copies, kept["_row_key"] == copies["row_key"], "left_anti").dropDuplicates(["doc_id", "_row_key"]).select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without long passages that an earlier one has; ``n_chars`` is counted anew."""
    cut = remove_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with the text of every document left."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``, saving what each one keeps."""
    docs, saved = read_documents(spark, folder), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{saved}/{number}")
        docs = spark.read.parquet(f"{saved}/{number}")
    return docs
