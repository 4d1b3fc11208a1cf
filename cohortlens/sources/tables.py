"""Load exports by table name from a folder, binding columns by name."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ordering import running_totals
from cohortlens.sources.workspace import staged


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "csv": "csv"}.get(fmt, fmt)
    return f"{root.rstrip('/')}/{name}.{ext}"


def _odd_quotes() -> Column:
    """1 for a line that begins or ends within a quoted field, else 0."""
    return (F.length("value") - F.length(F.replace(F.col("value"), F.lit('"')))) % 2


def _line_ends(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """The files by how their first line ends."""
    starts = spark.read.text(files, lineSep="\n").where("_metadata.file_block_start = 0").select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("line"),
        F.regexp_extract(F.concat("value", F.lit("\n")), "\r\n|\r|\n", 0).alias("end"))
    found: dict[str, list[str]] = {}
    for file, end in starts.groupBy("file").agg(F.min_by("end", "line")).collect():
        found.setdefault(end, []).append(unquote(file))
    return found


def _joined_records(spark: SparkSession, files: list[str], end: str, columns: list[str]) -> DataFrame:
    """Records of CSV files in which fields hold line breaks, read in parts.

    A line is within a quoted field if the lines before it have an odd number of
    quotes.  These are counted across the parts of a file, and only the lines of
    such records are brought together.
    """
    lines = staged(spark.read.text(files, lineSep=end).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), _odd_quotes().alias("odd"), (F.col("value") != "").cast("int").alias("filled"),
    ), "csv-lines")
    places = max(1, lines.select("file", "block").distinct().count())
    counted = running_totals(lines.repartition(places, "file", "block"), ["file"], "block", ["line"], ["odd", "filled"])
    alone = (F.col("cum_odd") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = counted.where(~alone).groupBy("file", F.ceil(F.col("cum_odd") / 2).alias("record")).agg(
        F.array_join(parts["value"], "\n").alias("value"), F.min("cum_filled").alias("cum_filled"))
    records = counted.where(alone & (F.col("filled") == 1)).select("value", "cum_filled").unionByName(joined.select("value", "cum_filled"))
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    # The first filled line of a file begins its header.
    return records.where("cum_filled > 1").select(F.from_csv("value", schema, {"escape": '"'}).alias("fields")).select("fields.*")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with every field as text, in parts however large a file is.

    Files in which a field holds a line break have a line with an odd number of
    quotes.  Their lines are joined to records before they are parsed.
    """
    lines = spark.read.text(path)
    torn = {r[0] for r in lines.where(_odd_quotes() == 1).select(F.input_file_name()).distinct().collect()}
    if not torn:
        return spark.read.csv(path, header=True, escape='"')
    tables = []
    for end, files in sorted(_line_ends(spark, [unquote(n) for n in sorted(torn)]).items()):
        columns = spark.read.csv(sorted(files), header=True, escape='"', multiLine=True).columns
        tables.append(_joined_records(spark, sorted(files), end, columns))
    plain = set(lines.inputFiles()) - torn
    if plain:
        tables.append(spark.read.csv([unquote(n) for n in sorted(plain)], header=True, escape='"'))
    return reduce(DataFrame.unionByName, tables)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<name>.<fmt>``.

    CSV exports are read with a header and every field as text; an explicit
    schema would bind by position and silently misread an export with extra
    or reordered columns, so columns are selected by name afterwards.
    """
    path = table_path(root, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path)
    return spark.read.format(fmt).load(path)


def missing_columns(df: DataFrame, required: list[str] | tuple[str, ...]) -> list[str]:
    """Required column names that the frame lacks (exact, case-sensitive match)."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, table: str, required: list[str] | tuple[str, ...]) -> None:
    """Fail before any work starts when a required column is absent."""
    absent = missing_columns(df, required)
    if absent:
        raise ValueError(f"table {table!r} lacks required column(s): {', '.join(absent)}")


def select_as_text(df: DataFrame, columns: list[str] | tuple[str, ...], table: str = "table") -> DataFrame:
    """Bind the named columns and read them as text, ignoring any others."""
    require_columns(df, table, columns)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
