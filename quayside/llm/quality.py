"""Quality of whole texts, from words, word pairs and character n-grams.

Letter case counts, since shouting is a sign of junk. A word that repeats the one before it has
a feature of its own, whichever word it is. Vectors of all features are averaged for each
document and go through a softmax.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.llm.subwords import Bag, Model, fit, labelled_sample

BAG = Bag(sizes=(3, 4, 5), words=2, fold_case=False)
#: Labelled documents to learn from at most.
TRAINING_ROWS = 4000


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id`` and 0 or 1); without any, all texts score as good."""
    sample = labelled_sample(documents, labels, label, rows)
    return fit(sample, BAG, default=1.0, dimensions=8, epochs=6)
