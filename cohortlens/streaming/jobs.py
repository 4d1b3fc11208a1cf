"""Streaming jobs over the measurement log, the patient table and stored predictions.

Each job reads its table as a file stream, keeps per-key state in Spark's
state store (no watermark: a reading months late still lands on its key),
and writes the changed keys of every micro-batch to a ``KeyedUpdateLog``.
Progress (offsets and state) lives in a checkpoint folder, so a stopped job
started again with the same folders resumes where it stopped without losing
or double-counting rows.  ``availableNow`` processes what has arrived and
stops; a long-running deployment would use a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from cohortlens.functions.dates import try_date
from cohortlens.functions.missing import is_present
from cohortlens.functions.text import parse_decimal
from cohortlens.operators import evaluation as ev
from cohortlens.operators import models as ml
from cohortlens.operators import visits
from cohortlens.operators.features import (
    DEFAULT_AS_OF, PATIENT_COLUMNS, VITALS, clean_patients, filter_vitals, reading_rank, usable_readings, vital_number,
)
from cohortlens.sources.workspace import staged
from cohortlens.streaming.tables import GroupedUpdateLog, KeyedUpdateLog, file_stream

VITALS_TEXT_SCHEMA = StructType(
    [StructField("PATIENT", StringType())] + [StructField(alias, StringType()) for _, alias in VITALS]
)


def run_until_caught_up(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "update") -> None:
    """Run a streaming query over everything that has arrived, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def latest_vitals_state(observations: DataFrame, vitals=VITALS) -> DataFrame:
    """Per patient, the winning text value of each vital, kept as streaming state."""
    readings = usable_readings(filter_vitals(observations, vitals))
    rank = reading_rank(F.col("DATE"), F.col("VALUE"))
    latest = [F.max_by(F.col("VALUE"), F.when(F.col("DESCRIPTION") == F.lit(n), rank)).alias(a) for n, a in vitals]
    return readings.groupBy("PATIENT").agg(*latest)


def numeric_vitals(table: DataFrame, vitals=VITALS) -> DataFrame:
    """Winning text values cast to doubles (a non-numeric winner fails)."""
    return table.select("PATIENT", *[vital_number(F.col(a), a).alias(a) for _, a in vitals])


def stream_latest_vitals(spark: SparkSession, folder: str, pattern: str, out_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each patient's latest four vitals current while the log arrives; return the table."""
    log = KeyedUpdateLog(f"{out_root}/latest_vitals", ["PATIENT"], VITALS_TEXT_SCHEMA)
    stream = file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(latest_vitals_state(stream), log.write_batch, f"{out_root}/checkpoints/latest_vitals")
    return numeric_vitals(log.read(spark))


COUNT_SCHEMA = StructType([
    StructField("day", StringType()), StructField("DESCRIPTION", StringType()), StructField("n_rows", LongType()),
])


def stream_vital_reading_counts(spark: SparkSession, folder: str, pattern: str, out_root: str,
                                max_files_per_trigger: int | None = None, vitals=VITALS) -> DataFrame:
    """Daily count of readings per vital over the streaming log, late readings included."""
    log = KeyedUpdateLog(f"{out_root}/vital_counts", ["day", "DESCRIPTION"], COUNT_SCHEMA)
    stream = file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    rows = filter_vitals(stream, vitals).where(is_present(F.col("DATE")))
    counts = rows.groupBy(F.substring("DATE", 1, 10).alias("day"), "DESCRIPTION").agg(F.count(F.lit(1)).alias("n_rows"))
    run_until_caught_up(counts, log.write_batch, f"{out_root}/checkpoints/vital_counts")
    return log.read(spark).select(try_date(F.col("day")).alias("day"), "DESCRIPTION", "n_rows")


RUN_COUNT_SCHEMA = StructType([StructField("run_id", LongType()), StructField("model_key", StringType())] + [
    StructField(c, LongType()) for c in ("n", "tp", "fp", "tn", "fn")
])


def stream_run_metrics(spark: SparkSession, folder: str, pattern: str, out_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running class metrics per model run while stored predictions arrive."""
    log = KeyedUpdateLog(f"{out_root}/run_counts", ["run_id"], RUN_COUNT_SCHEMA)
    stream = file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    counts = ev.confusion_counts(ev.scored_rows(stream), ["run_id"], ["model_key"])
    run_until_caught_up(counts, log.write_batch, f"{out_root}/checkpoints/run_counts")
    return ev.binary_metrics(log.read(spark), ["run_id"], ["model_key"])


PATIENT_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in PATIENT_COLUMNS])


class FeatureRefresh:
    """Upserts the patient feature table as observations and patient records arrive.

    Observations feed the latest-vitals state; patient records feed a table
    of the latest record per Id.  After every micro-batch of either source
    the features of the Ids it touched are recomputed from both current
    tables and written as a new version, so an Id's row is replaced, never
    duplicated.  Observations of a patient not yet known wait in the vitals
    table and are applied when the patient arrives.  The two sources are
    processed in turn by this one driver, which keeps the versions ordered.
    """

    def __init__(self, spark: SparkSession, out_root: str, as_of: str = "2025-01-01"):
        self.spark = spark
        self.out_root = out_root.rstrip("/")
        self.as_of = as_of
        self.vitals = KeyedUpdateLog(f"{self.out_root}/latest_vitals", ["PATIENT"], VITALS_TEXT_SCHEMA)
        self.patients = KeyedUpdateLog(f"{self.out_root}/patients", ["Id"], PATIENT_TEXT_SCHEMA)
        self.features = KeyedUpdateLog(f"{self.out_root}/features", ["Id"], self._feature_schema())

    @staticmethod
    def _feature_schema() -> StructType:
        return StructType(
            [StructField("Id", StringType()), StructField("AGE", IntegerType()), StructField("GENDER", StringType()),
             StructField("RACE", StringType())]
            + [StructField(a, StringType()) for _, a in VITALS]
            + [StructField("MORTALITY", IntegerType())]
        )

    def _next_version(self) -> int:
        hist = self.features.history(self.spark)
        top = hist.agg(F.max("batch_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def _refresh(self, changed_ids: DataFrame) -> None:
        ids = changed_ids.select(F.col("Id")).where(F.col("Id").isNotNull()).distinct()
        people = self.patients.read(self.spark).join(ids, "Id", "left_semi")
        vit = self.vitals.read(self.spark).join(ids.withColumnRenamed("Id", "PATIENT"), "PATIENT", "left_semi")
        base = clean_patients(people, self.as_of)
        rows = base.join(vit, base["Id"] == vit["PATIENT"], "left").select(
            base["Id"], "AGE", "GENDER", "RACE", *[vit[a] for _, a in VITALS], "MORTALITY"
        )
        self.features.write_batch(rows, self._next_version())

    def _on_observations(self, batch: DataFrame, batch_id: int) -> None:
        # The batch itself would run the stateful aggregate again.
        written = self.vitals.write_batch(batch, batch_id)
        self._refresh(written.select(F.col("PATIENT").alias("Id")))

    def _on_patients(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(c).cast("string").alias(c) for c in PATIENT_COLUMNS])
        self._refresh(self.patients.write_batch(rows, batch_id).select("Id"))

    def process_observations(self, folder: str, pattern: str, max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
        run_until_caught_up(latest_vitals_state(stream), self._on_observations,
                            f"{self.out_root}/checkpoints/observations")

    def process_patients(self, folder: str, pattern: str, max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
        run_until_caught_up(stream, self._on_patients, f"{self.out_root}/checkpoints/patients", output_mode="append")

    def table(self) -> DataFrame:
        """The current feature table: one row per known patient.

        Readings are stored as text and become numbers here, so one that a
        later reading replaces need not be a number.
        """
        table = self.features.read(self.spark)
        return table.withColumns({a: vital_number(F.col(a), a) for _, a in VITALS})


SCORE_SCHEMA = StructType([
    StructField("Id", StringType()), StructField("score", DoubleType()), StructField("prediction", IntegerType()),
])


def stream_mortality_scores(spark: SparkSession, folder: str, pattern: str, patients: DataFrame, model: ml.FittedModel,
                            out_root: str, as_of: str = DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every patient's risk of death current while measurements arrive; return the score table.

    The model is given and never refitted.  All patients are scored without
    readings first; then each micro-batch scores the patients whose latest
    vitals it changed, and replaces their rows.  A latest value that is not a
    number counts as missing until another reading takes its place.  Readings of
    unknown patients change nothing.
    """
    people = staged(clean_patients(patients, as_of).withColumn("label", F.col("MORTALITY")), "scored-patients")
    log = KeyedUpdateLog(f"{out_root}/scores", ["Id"], SCORE_SCHEMA)

    def scored(vitals: DataFrame, how: str) -> DataFrame:
        numbers = vitals.select(F.col("PATIENT").alias("Id"), *[parse_decimal(F.col(a)).alias(a) for _, a in VITALS])
        return ml.score(model, people.join(numbers, "Id", how), keep=("Id",))

    def update(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(scored(batch, "inner"), batch_id + 1)

    # Batch 0 of the log; a resumed job writes the same rows again, and later batches go first.
    log.write_batch(scored(spark.createDataFrame([], VITALS_TEXT_SCHEMA), "left"), 0)
    stream = file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(latest_vitals_state(stream), update, f"{out_root}/checkpoints/scores")
    return log.read(spark)


ICU_DAY_SCHEMA = StructType([
    StructField("encounter_id", StringType()), StructField("day", LongType()),
    StructField("readings", ArrayType(StructType([StructField("at", LongType()), StructField("systolic", DoubleType())]))),
])
ALERT_SCHEMA = StructType([
    StructField("encounter_id", StringType()), StructField("PATIENT", StringType()), StructField("kind", StringType()),
    StructField("at", TimestampType()), StructField("value", DoubleType()),
])


def stream_icu_alerts(spark: SparkSession, folder: str, pattern: str, encounters: DataFrame, out_root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the alerts of all intensive-care visits current while measurements arrive; return the alert table.

    The state holds the distinct readings of each visit and day, so no key grows
    with the length of a visit and repeated rows change nothing.  Each micro-batch
    raises the alerts of the visits it touched anew: a late reading can end a
    silence or show that the pressure was low before.
    """
    icu = staged(visits.open_icu_visits(encounters), "icu-visits")
    days = KeyedUpdateLog(f"{out_root}/icu_days", ["encounter_id", "day"], ICU_DAY_SCHEMA)
    log = GroupedUpdateLog(f"{out_root}/icu_alerts", ["encounter_id"], ALERT_SCHEMA)

    def publish(touched: DataFrame, readings: DataFrame, batch_id: int) -> None:
        # A row without a kind tells that the visit was looked at, so that withdrawn alerts go.
        looked_at = touched.select("encounter_id", "PATIENT")
        log.write_batch(looked_at.unionByName(visits.icu_alerts(touched, readings), allowMissingColumns=True), batch_id)

    def update(batch: DataFrame, batch_id: int) -> None:
        changed = days.write_batch(batch, batch_id).select("encounter_id").distinct()
        readings = days.read(spark).join(changed, "encounter_id", "left_semi").select("encounter_id", F.inline("readings"))
        publish(icu.join(changed, "encounter_id", "left_semi"), readings, batch_id + 1)

    # Visits without any reading are silent too. A resumed job writes the same rows again, and later batches go first.
    publish(icu, spark.createDataFrame([], "encounter_id string, at long, systolic double"), 0)
    stream = file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    by_day = visits.icu_readings(icu, stream).groupBy("encounter_id", F.floor(F.col("at") / visits.DAY).alias("day")).agg(
        F.collect_set(F.struct("at", "systolic")).alias("readings"))
    run_until_caught_up(by_day, update, f"{out_root}/checkpoints/icu_alerts")
    return log.read(spark).where("kind is not null")
