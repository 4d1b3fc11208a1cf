"""Exactly-once appends of delivered batches to a stored table.

A batch arrives with its own id and may be delivered more than once; the job
may stop between or during batches.  Each batch is written to its own folder
``data/batch_id=<n>`` (``overwrite``, so a repeated write replaces rather than
doubles it) and then recorded in a ledger ``ledger/batch_id=<n>``.  A batch
already in the ledger is skipped, and readers only see batches the ledger
lists, so a batch cut short by a stop is invisible until it is delivered
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



class BatchLoadedTable:
    """A table fed by identified batches, each applied exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _ledger(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.path}/ledger")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], "batch_id long, rows long")
            raise

    def is_loaded(self, batch_id: int) -> bool:
        return not self._ledger().where(F.col("batch_id") == int(batch_id)).isEmpty()

    def load(self, batch: DataFrame, batch_id: int) -> bool:
        """Append one batch unless it is already loaded; returns whether it was written."""
        if self.is_loaded(batch_id):
            return False
        target = f"{self.path}/data/batch_id={int(batch_id)}"
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(target)
        written = self.spark.read.parquet(target).count()
        self.spark.createDataFrame([(int(written),)], "rows long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/ledger/batch_id={int(batch_id)}"
        )
        return True

    def read(self) -> DataFrame:
        """Rows of every recorded batch, in the stored columns."""
        ledger = self._ledger().select("batch_id")
        if ledger.isEmpty():
            return self.spark.createDataFrame([], self.schema)
        data = self.spark.read.parquet(f"{self.path}/data")
        return data.join(ledger, "batch_id", "left_semi").select(*self.schema.fieldNames())
