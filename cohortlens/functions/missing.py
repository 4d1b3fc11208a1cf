"""Missing-value handling for exports written as text.

Export tools write a missing field as an empty string or as one of a few
words.  Spark only treats a real null as missing, so every job maps these
tokens to null on entry; otherwise a death date of ``NA`` would count as a
death.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing field in the exports, compared exactly.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def is_missing(c: Column) -> Column:
    """True when the text field is null or a missing-value token (never null)."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_present(c: Column) -> Column:
    """True when the text field holds a real value (never null)."""
    return ~is_missing(c)


def null_if_missing(c: Column) -> Column:
    """The field itself, or null when it is a missing-value token."""
    return F.when(is_present(c), c)
