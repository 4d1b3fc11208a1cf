"""Jobs that load, type, check and profile the raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.common import EXPORT_TABLES, load
from cohortlens.sources import exports as ex
from cohortlens.sources.workspace import new_work_dir, staged


def _write(spark: SparkSession, df: DataFrame, out_path: str | None, purpose: str) -> DataFrame:
    out_path = out_path or new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def typed_patients(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write and return the typed patient table."""
    return _write(spark, ex.typed_patients(load(spark, root, "patients")), out_path, "typed-patients")


def typed_encounters(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write and return the typed visit table."""
    return _write(spark, ex.typed_encounters(load(spark, root, "encounters")), out_path, "typed-encounters")


def typed_conditions(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write and return the typed diagnosis table."""
    return _write(spark, ex.typed_conditions(load(spark, root, "conditions")), out_path, "typed-conditions")


def typed_observations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the typed log as two tables and return their rows together.

    Usable rows land in ``<out_root>/usable`` and the others in
    ``<out_root>/quarantine``, which exists also when there are none.
    """
    out_root = out_root or new_work_dir(spark, "typed-observations")
    typed = staged(ex.typed_observations(load(spark, root, "observations"), load(spark, root, "patients")), "typed-log")
    parts = [_write(spark, typed.where(rows), f"{out_root}/{name}", name)
             for name, rows in (("usable", F.col("usable")), ("quarantine", ~F.col("usable")))]
    return parts[0].unionByName(parts[1])


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame | None]:
    out = {}
    for n in names:
        try:
            out[n] = load(spark, root, n)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                out[n] = None
            else:
                raise
    return out


def export_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns of the feature job per export, and whether each is present."""
    rows = ex.schema_check(_tables(spark, root, ex.FEATURE_JOB_COLUMNS))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def export_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the four exports the feature job reads."""
    tables = {n: load(spark, root, n) for n in ("patients", "conditions", "observations", "encounters")}
    return ex.table_profile(tables)


def export_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the keys that link the exports resolve, one row per reference."""
    links = [(t, c, to) for t in ("observations", "conditions", "allergies")
             for c, to in (("PATIENT", "patients"), ("ENCOUNTER", "encounters"))]
    links += [("encounters", "PATIENT", "patients"), ("encounters", "PAYER", "payers")]
    return reduce(DataFrame.unionByName, [
        ex.reference_check(t, load(spark, root, t), c, to, load(spark, root, to)) for t, c, to in links
    ])


def export_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing fields and distinct values per column of every export."""
    parts = [ex.null_profile(n, load(spark, root, n)) for n in EXPORT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
