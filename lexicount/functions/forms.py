"""Plain forms of words, for which Spark has no function of its own."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_form(word: str) -> str:
    """Compatibility decomposition (NFKD) without nonspacing marks."""
    return "".join(c for c in unicodedata.normalize("NFKD", word) if unicodedata.category(c) != "Mn")


def without_accents(word: str | Column) -> Column:
    """Lower-case words without accents, ligatures and full-width letters; letters that have no simpler form stay.

    Runs in Python, by whole columns: apply it to distinct words, not to occurrences.
    """

    def over(words: pa.Array) -> pa.Array:
        return pa.array([w if w is None or w.isascii() else plain_form(w) for w in words.to_pylist()], pa.string())

    return F.lower(F.arrow_udf(over, "string")(word))
