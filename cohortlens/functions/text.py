"""Text helpers: white-space trimming, number parsing, display names, formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent: "72", "72.0", "-.5", "1e3".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Words that parse as a floating-point number but are not finite, matched without case.
NONFINITE_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space, tabs and carriage returns included.

    ``trim`` only removes blanks, which leaves tabs and ``\\r`` from CRLF files.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_decimal(c: Column) -> Column:
    """True when the (already trimmed) text is a plain decimal number."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """The trimmed text as a double when it is a decimal number, else null."""
    t = trim_ws(c)
    return F.when(is_decimal(t), t.cast("double"))


def parse_number_or_nan(c: Column) -> tuple[Column, Column]:
    """Split a trimmed value into (number, parsed) the way a float parser would.

    ``nan``/``inf`` parse as numbers; NaN becomes null so that it reads as a
    missing metric.  Returns the double and a flag telling whether it parsed.
    """
    t = trim_ws(c)
    nonfinite = F.coalesce(t.rlike(NONFINITE_PATTERN), F.lit(False))
    parsed = is_decimal(t) | nonfinite
    lowered = F.lower(F.regexp_replace(t, r"^[+-]", ""))
    negative = t.startswith("-")
    number = (
        F.when(is_decimal(t), t.cast("double"))
        .when(nonfinite & (lowered == "nan"), F.lit(None).cast("double"))
        .when(nonfinite & negative, F.lit(float("-inf")))
        .when(nonfinite, F.lit(float("inf")))
    )
    return number, parsed


def title_case(c: Column) -> Column:
    """Upper-case each letter that follows a non-letter (or starts the text).

    Every other letter is lower-cased, so ``rf_deep-v2a`` -> ``Rf_Deep-V2A``.
    ``initcap`` only capitalises after a blank, hence the split into runs of
    letters and non-letters.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def display_name_from_key(key: Column) -> Column:
    """Fallback display name of a model folder: ``random_forest`` -> ``Random Forest``."""
    return title_case(F.translate(key, "_", " "))


def format_4(c: Column) -> Column:
    """A metric with four decimals, ``nan`` when it is null."""
    return F.when(c.isNull() | F.isnan(c), F.lit("nan")).otherwise(F.format_string("%.4f", c))
