"""Stream sources and idempotent per-batch tables.

``KeyedUpdateLog`` is the sink of the streaming jobs: each micro-batch's
changed rows go to their own folder ``batch_id=<n>``, written with
``overwrite`` so that a batch replayed after a failure replaces its own
output instead of doubling it.  Reading the table keeps, per key, the row of
the latest batch, so the table never shows two rows for one key.  Every so many
batches the current table is written as a snapshot, and readers collapse the
newest snapshot and the batches after it, not all history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the tables of ``folder`` whose names match ``pattern``.

    A table may be one file or a folder of part files. New files that match, or
    that appear in a matching folder, are picked up by later micro-batches; the
    schema defaults to that of the files already present.
    """
    if not set("*?[{") & set(pattern):
        # A stream over the plain path of a single file fails; a pattern takes files and folders.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    path = f"{folder.rstrip('/')}/{pattern}"
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


class KeyedUpdateLog:
    """A table of latest rows per key, kept as an append-only log of idempotent batches."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType, snapshot_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every

    def write_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store one batch's changed rows and return them read back; the same batch id again replaces them."""
        spark, path = rows.sparkSession, f"{self.path}/log/batch_id={int(batch_id)}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        if batch_id and batch_id % self.snapshot_every == 0:
            # A replayed batch must not read the snapshot it is about to replace.
            table = self._latest(self.history(spark, before=batch_id))
            table.write.mode("overwrite").parquet(f"{self.path}/snapshots/batch_id={int(batch_id)}")
        return spark.read.schema(self.schema).parquet(path)

    def _newest_snapshot(self, spark: SparkSession, before: int | None) -> int | None:
        """Batch id of the newest complete snapshot."""
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshots/batch_id=*/_SUCCESS")
        found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
        ids = [int(f.getPath().getParent().getName().split("=")[1]) for f in found]
        return max((i for i in ids if before is None or i < before), default=None)

    def history(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest snapshot (of a batch earlier than ``before``) and every row stored after it, with ``batch_id``.

        Batch 0 always counts: a resumed job may have added new keys to it.
        """
        with_batch = StructType(list(self.schema.fields)).add("batch_id", "long")
        try:
            rows = spark.read.schema(with_batch).parquet(f"{self.path}/log")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0).cast("long"))
            raise
        newest = self._newest_snapshot(spark, before)
        if newest is None:
            return rows
        snapshot = spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/batch_id={newest}")
        later = rows.where((F.col("batch_id") > newest) | (F.col("batch_id") == 0))
        return later.unionByName(snapshot.withColumn("batch_id", F.lit(newest).cast("long")))

    def _latest(self, history: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys and c != "batch_id"]
        latest = history.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.`{c}`").alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per key, the row written by the latest batch."""
        return self._latest(self.history(spark))


class GroupedUpdateLog(KeyedUpdateLog):
    """The same with any number of rows per key: a batch that writes a key replaces all rows it had."""

    def _latest(self, history: DataFrame) -> DataFrame:
        latest = history.groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id"))
        return history.join(latest, [*self.keys, "batch_id"]).select(*self.schema.fieldNames())
