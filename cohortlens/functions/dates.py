"""Date and time parsing that fails loudly on malformed text, and the age rule."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.missing import null_if_missing

# Calendar dates as the exports write them: YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Instants as the exports write them: YYYY-MM-DDTHH:MM:SSZ (UTC).
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def try_date(c: Column) -> Column:
    """The text as a date when it is a valid ``YYYY-MM-DD`` calendar date, else null."""
    return F.when(c.rlike(DATE_PATTERN), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def strict_date(c: Column, what: str) -> Column:
    """Parse ``YYYY-MM-DD`` text; missing tokens give null, malformed text fails the job."""
    text = null_if_missing(c)
    parsed = try_date(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)),
    ).otherwise(parsed)


def strict_timestamp(c: Column, what: str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` text as that UTC instant; malformed text fails."""
    text = null_if_missing(c)
    parsed = F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.call_function("try_to_timestamp", text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)),
    ).otherwise(parsed)


def age_in_years(birth_date: Column, as_of: _dt.date | str) -> Column:
    """Whole 365-day years from birth to ``as_of``: ``floor(days / 365)``.

    This is not calendar age (born 1945-01-15 gives 80 on 2025-01-01), it is
    negative for births after ``as_of``, and the dead keep ageing.  Because
    age keeps growing after death it leaks the label: scores built on it
    describe the cohort and are not a forecast.
    """
    as_of_col = F.lit(_dt.date.fromisoformat(str(as_of)))
    return F.floor(F.datediff(as_of_col, birth_date) / F.lit(365)).cast("int")
