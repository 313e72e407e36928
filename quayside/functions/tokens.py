"""Tokenizer expressions (array-valued columns, evaluated in the JVM)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word characters of the lower-casing tokenizer: ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def word_tokens(value: Column) -> Column:
    """Lower-case (full Unicode mapping), split on runs of non-word characters, drop empties.

    ``Café it_s don’t`` gives ``caf, it_s, don, t``; words of only non-ASCII letters vanish.
    """
    return F.filter(F.split(F.lower(value), NON_WORD_RUN, -1), lambda t: t != "")


def space_tokens(value: Column) -> Column:
    """Split on single spaces, keeping case and punctuation.

    Leading and inner empty tokens count, trailing ones do not; a value made only of spaces
    gives no token and ``""`` gives one empty token. Tabs are not separators.
    """
    return F.when(value.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(value, r" +\z", ""), " ", -1))
