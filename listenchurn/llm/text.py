"""Words and small text helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: the space and the ASCII controls tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), GAP), "")
