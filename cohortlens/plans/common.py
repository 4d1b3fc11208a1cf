"""Shared pieces of the jobs: table loading and reference SQL lookup."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import read_table

EXPORT_TABLES = ("patients", "observations", "encounters", "conditions", "allergies", "payers")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return read_table(spark, root, name)


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) for a job, from ``plans/sql/<name>.sql``."""
    return resources.files("cohortlens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("cohortlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
