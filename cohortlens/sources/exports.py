"""Typed loading and profiling of the raw exports.

Exports arrive as text.  Loaders bind columns by name (extra columns are
ignored, a missing one is an error), turn missing-value tokens into null and
parse dates, times and numbers; malformed date or time text fails the job
rather than silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlens.functions.dates import strict_date, strict_timestamp
from cohortlens.functions.missing import is_missing, is_present, null_if_missing
from cohortlens.functions.text import parse_decimal, trim_ws
from cohortlens.sources.tables import require_columns
from cohortlens.sources.workspace import staged

# Columns each table of the feature job must have (exact names); the visit and
# diagnosis exports are only counted, so they need only exist.
FEATURE_JOB_COLUMNS = {
    "patients": ("Id", "BIRTHDATE", "DEATHDATE", "GENDER", "RACE"),
    "observations": ("PATIENT", "DESCRIPTION", "DATE", "VALUE"),
    "encounters": (),
    "conditions": (),
}


def _text(name: str):
    return null_if_missing(F.col(f"`{name}`").cast("string")).alias(name)


def typed_patients(patients: DataFrame) -> DataFrame:
    """Patients with tokens as null, the birth date parsed and a ``dead`` flag."""
    cols = ("Id", "BIRTHDATE", "DEATHDATE", "GENDER", "RACE", "ETHNICITY")
    require_columns(patients, "patients", cols)
    return patients.select(
        _text("Id"),
        strict_date(F.col("BIRTHDATE"), "BIRTHDATE").alias("BIRTHDATE"),
        _text("DEATHDATE"), _text("GENDER"), _text("RACE"), _text("ETHNICITY"),
        is_present(F.col("DEATHDATE")).alias("dead"),
    )


def typed_encounters(encounters: DataFrame) -> DataFrame:
    """Visits with tokens as null, START/STOP as UTC timestamps and costs as doubles."""
    text = ("Id", "PATIENT", "ORGANIZATION", "PAYER", "ENCOUNTERCLASS", "CODE", "DESCRIPTION")
    costs = ("BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE")
    require_columns(encounters, "encounters", (*text, "START", "STOP", *costs, "REASONDESCRIPTION"))
    return encounters.select(
        _text("Id"),
        strict_timestamp(F.col("START"), "START").alias("START"),
        strict_timestamp(F.col("STOP"), "STOP").alias("STOP"),
        *[_text(c) for c in text[1:]],
        *[F.col(c).cast("double").alias(c) for c in costs],
        _text("REASONDESCRIPTION"),
    )


def typed_conditions(conditions: DataFrame) -> DataFrame:
    """Diagnoses with tokens as null and START/STOP parsed as dates (a missing STOP is ongoing)."""
    require_columns(conditions, "conditions", ("START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"))
    return conditions.select(
        strict_date(F.col("START"), "START").alias("START"),
        strict_date(F.col("STOP"), "STOP").alias("STOP"),
        _text("PATIENT"), _text("ENCOUNTER"), _text("CODE"), _text("DESCRIPTION"),
    )


def typed_observations(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """The log with fields trimmed, tokens as null, a numeric value and a ``usable`` flag.

    A row is usable when it has a patient and a measurement name and the
    patient is known.  Each patient of the log is looked up once, and the log is
    joined with the unknown ones only: these are few, so its rows stay where they are.
    """
    require_columns(observations, "observations", ("DATE", "PATIENT", "ENCOUNTER", "DESCRIPTION", "VALUE"))

    def clean(name: str):
        t = trim_ws(F.col(name).cast("string"))
        return F.when(~is_missing(t), t).alias(name)

    trimmed = observations.select(*[clean(c) for c in ("DATE", "PATIENT", "ENCOUNTER", "DESCRIPTION", "VALUE")])
    seen = trimmed.select("PATIENT").where("PATIENT is not null").distinct()
    unknown = staged(seen.join(patients.select(F.col("Id").alias("PATIENT")), "PATIENT", "left_anti"), "unknown-patients")
    joined = trimmed.join(unknown.withColumn("unknown", F.lit(True)), "PATIENT", "left")
    usable = F.col("PATIENT").isNotNull() & F.col("DESCRIPTION").isNotNull() & F.col("unknown").isNull()
    return joined.select(
        "DATE", "PATIENT", "ENCOUNTER", "DESCRIPTION", "VALUE",
        parse_decimal(F.col("VALUE")).alias("value_num"), usable.alias("usable"),
    )


def schema_check(tables: dict[str, DataFrame | None], required=FEATURE_JOB_COLUMNS) -> list[tuple[str, str, bool]]:
    """``(table, column, present)`` for every required column; a missing table is an error."""
    out = []
    for table, cols in required.items():
        df = tables.get(table)
        if df is None:
            raise ValueError(f"required table {table!r} is absent")
        have = set(df.columns)
        out.extend((table, c, c in have) for c in cols)
    return out


def assert_schema(tables: dict[str, DataFrame | None], required=FEATURE_JOB_COLUMNS) -> None:
    """Fail before any work when a required table or column is absent."""
    absent = [f"{t}.{c}" for t, c, ok in schema_check(tables, required) if not ok]
    if absent:
        raise ValueError("required column(s) absent: " + ", ".join(absent))


def table_profile(tables: dict[str, DataFrame], list_columns_of: tuple[str, ...] = ("observations",)) -> DataFrame:
    """Row and column count per table; column names (stored order) for the tables asked for."""
    parts = []
    for name, df in tables.items():
        names = F.array(*[F.lit(c) for c in df.columns]) if name in list_columns_of else F.lit(None).cast("array<string>")
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"),
            names.alias("column_names"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_check(name: str, table: DataFrame, column: str, target_name: str, target: DataFrame) -> DataFrame:
    """How many rows of a table have a key that is missing, or that the target table doesn't know.

    Equal keys are counted before the join, so a key with many rows costs no more than any other.
    """
    keys = table.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col("Id").alias("key")).distinct().withColumn("known", F.lit(True))
    unknown = is_present(F.col("key")) & F.col("known").isNull()

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return keys.join(known, "key", "left").agg(
        rows(F.lit(True)).alias("n_rows"), rows(is_missing(F.col("key"))).alias("n_missing"),
        rows(unknown).alias("n_unknown"), F.count_if(unknown).alias("unknown_keys"),
    ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target_name).alias("refers_to"), "*")


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, missing fields and distinct present values per column of one table.

    Text fields count missing-value tokens as missing; other types only null.
    The table is unpivoted to ``(column, value)`` and distinct values are
    collapsed per column with a partial aggregate before the shuffle.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`").cast("string").alias("value"),
            (is_missing(F.col(f"`{c}`")) if c in text_cols else F.col(f"`{c}`").isNull()).alias("missing"),
        )
        for c in df.columns
    ])
    long = df.select(F.inline(cells))
    per_value = long.groupBy("column_name", "missing", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count_if(~F.col("missing")).alias("n_distinct"),
    )
    return per_column.select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_missing", "n_distinct")
