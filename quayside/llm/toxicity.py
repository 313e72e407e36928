"""Toxicity of whole texts, from character n-grams alone.

The classifier knows no word list and no whole words: vectors of lower-cased character n-grams
are averaged and go through a linear softmax. Insults with changed endings or letters share
most of their n-grams with those in the labelled texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.llm.subwords import Bag, Model, fit, labelled_sample

BAG = Bag(sizes=(3, 4, 5), fold_case=True)
#: Labelled documents to learn from at most.
TRAINING_ROWS = 6000


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id`` and 0 or 1); without any, nothing scores as toxic."""
    sample = labelled_sample(documents, labels, label, rows)
    return fit(sample, BAG, default=0.0, dimensions=4, epochs=8, least_texts=6)
