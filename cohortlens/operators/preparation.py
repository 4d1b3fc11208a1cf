"""Feature preparation as ``pyspark.ml`` stages: impute, scale, one-hot, class weights.

``FeaturePreparation`` fills each numeric feature with its training mean,
centres it and divides by the population standard deviation after filling
(1 for a constant column), and gives every training value of each category
column its own indicator slot, sorted by code point, plus a ``nan`` slot when
training rows have nulls; unseen values give all zeros.  A numeric column
that is null in every training row gets no slot.  MLlib's ``Imputer`` and
``StandardScaler`` differ on several of these points (integer means, sample
deviation, constant and all-null columns), hence this estimator.

Fitting is one aggregate for the numeric statistics and one distinct scan of
the category columns.  The distinct values become a table of slots, numbered
where they lie, so their number has no limit: only how many each column has
reaches the driver.  Transforming joins a row's values with that table and
assembles a vector, sparse where that is smaller, without Python.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ordering import running_totals
from cohortlens.sources.workspace import staged

NUMERIC_FEATURES = ("AGE", "bmi", "systolic_bp", "diastolic_bp", "heart_rate")
CATEGORICAL_FEATURES = ("GENDER", "RACE")


def fit_numeric_statistics(df: DataFrame, columns) -> list[dict]:
    """Per numeric column with a value: present count, fill (mean), std after filling, scale."""
    if not columns:
        return []
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"k{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    row = df.agg(*aggs).first()
    n = row["_n"]
    out = []
    for i, c in enumerate(columns):
        k = row[f"k{i}"]
        if not k:
            continue
        std = math.sqrt(max(row[f"v{i}"], 0.0) * k / n)
        out.append({"feature": c, "present": k, "fill": row[f"m{i}"], "std": std, "scale": std if std != 0 else 1.0})
    return out


def category_slots(df: DataFrame, columns, first: int = 0) -> DataFrame:
    """Table of category slots from number ``first`` up: ``slot``, ``source`` column and ``category``.

    A column's distinct values come in code-point order, a null last, and the
    columns in the order given.  Values are numbered within ranges of that order,
    so no task and no driver holds them all.
    """
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("source"), F.col(c).cast("string").alias("category"))
        for i, c in enumerate(columns)
    ])
    order = [F.col("position"), F.col("category").isNull(), F.col("category")]
    ranges = df.select(F.inline(cells)).distinct().repartitionByRange(*order)
    ranges = staged(ranges.select("*", F.spark_partition_id().alias("range"), F.lit(1).alias("one")), "categories")
    numbered = running_totals(ranges, [], "range", order, ["one"])
    slot = (F.col("cum_one") + F.lit(first - 1)).cast("int")
    return staged(numbered.select(slot.alias("slot"), "source", "category"), "category-slots")


class _PreparationParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns, in slot order",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "category columns, in slot order",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column to create", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=list(NUMERIC_FEATURES), categoricalCols=list(CATEGORICAL_FEATURES),
                         outputCol="features")


class FeaturePreparation(Estimator, _PreparationParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of the fill values, scales and category slots of the design matrix."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "FeaturePreparationModel":
        stats = fit_numeric_statistics(dataset, self.getOrDefault("numericCols"))
        columns = self.getOrDefault("categoricalCols")
        model = FeaturePreparationModel(
            keptNumeric=[s["feature"] for s in stats],
            fills=[float(s["fill"]) for s in stats],
            scales=[float(s["scale"]) for s in stats],
            stds=[float(s["std"]) for s in stats],
            present=[int(s["present"]) for s in stats],
            outputCol=self.getOrDefault("outputCol"),
        )
        if columns:
            model.categories = category_slots(dataset, columns, len(stats))
            counts = dict(model.categories.groupBy("source").count().collect())
            model._set(categoricalCols=list(columns), slotCounts=[counts.get(c, 0) for c in columns])
        return model


class _PreparationWriter(MLWriter):
    def __init__(self, instance: "FeaturePreparationModel"):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        if self.instance.categories is not None:
            self.instance.categories.write.parquet(f"{path}/categories")


class _PreparationReader(DefaultParamsReader):
    def load(self, path: str) -> "FeaturePreparationModel":
        model = super().load(path)
        if model.getOrDefault("categoricalCols"):
            model.categories = self.sparkSession.read.parquet(f"{path}/categories")
        return model


class FeaturePreparationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preparation: turns feature columns into one prepared vector column.

    ``categories`` is the table of category slots; it is saved and loaded with the model.
    """

    keptNumeric = Param(Params._dummy(), "keptNumeric", "numeric slots", typeConverter=TypeConverters.toListString)
    fills = Param(Params._dummy(), "fills", "fill values", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "scales", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "standard deviations after filling", typeConverter=TypeConverters.toListFloat)
    present = Param(Params._dummy(), "present", "training values present", typeConverter=TypeConverters.toListInt)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "category columns, in slot order",
                            typeConverter=TypeConverters.toListString)
    slotCounts = Param(Params._dummy(), "slotCounts", "slots of each category column", typeConverter=TypeConverters.toListInt)
    outputCol = Param(Params._dummy(), "outputCol", "vector column to create", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, keptNumeric=None, fills=None, scales=None, stds=None, present=None, outputCol=None):
        super().__init__()
        self.categories: DataFrame | None = None
        self._setDefault(outputCol="features", keptNumeric=[], fills=[], scales=[], stds=[], present=[],
                         categoricalCols=[], slotCounts=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def write(self) -> MLWriter:
        return _PreparationWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _PreparationReader(cls)

    def statistics(self) -> list[tuple[str, int, float, float, float]]:
        """``(feature, present, fill, std, scale)`` per numeric slot."""
        g = self.getOrDefault
        return list(zip(g("keptNumeric"), g("present"), g("fills"), g("stds"), g("scales")))

    def n_slots(self) -> int:
        return len(self.getOrDefault("keptNumeric")) + sum(self.getOrDefault("slotCounts"))

    def slots(self, spark: SparkSession) -> DataFrame:
        """One row per slot, numeric ones first: ``slot``, ``feature`` name, ``source`` column, ``category`` value."""
        numeric = spark.createDataFrame(
            [(i, f"num__{c}", c, None) for i, c in enumerate(self.getOrDefault("keptNumeric"))],
            "slot int, feature string, source string, category string",
        )
        if self.categories is None:
            return numeric
        name = F.concat(F.lit("cat__"), F.col("source"), F.lit("_"), F.coalesce("category", F.lit("nan")))
        return numeric.unionByName(self.categories.withColumn("feature", name))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        numbers = {
            f"_number{i}": (F.coalesce(F.col(c).cast("double"), F.lit(fill)) - F.lit(fill)) / F.lit(scale)
            for i, (c, fill, scale) in enumerate(zip(g("keptNumeric"), g("fills"), g("scales")))
        }
        rows, first, places = dataset.withColumns(numbers) if numbers else dataset, len(numbers), []
        for i, (c, size) in enumerate(zip(g("categoricalCols"), g("slotCounts"))):
            if not size:
                continue
            own = self.categories.where(F.col("source") == c).select(
                F.col("category").alias(f"_value{i}"), (F.col("slot") - first).cast("double").alias(f"_slot{i}"))
            rows = rows.join(own, F.col(c).cast("string").eqNullSafe(F.col(f"_value{i}")), "left")
            # A value unseen in training takes the place past the last one, which the encoder drops.
            place = F.coalesce(f"_slot{i}", F.lit(float(size)))
            rows = rows.withColumn(f"_place{i}", place.alias("place", metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}))
            places.append(f"_place{i}")
            first += size
        marks = [f"{place}_marks" for place in places]
        if places:
            rows = OneHotEncoder(inputCols=places, outputCols=marks).fit(rows).transform(rows)
        rows = VectorAssembler(inputCols=[*numbers, *marks], outputCol="_vector", handleInvalid="keep").transform(rows)
        # Without the encoder's notes on each slot, learners treat all slots as numbers.
        vector = F.col("_vector").alias(g("outputCol"), metadata={"ml_attr": {"num_attrs": self.n_slots()}})
        return rows.select(*[c for c in dataset.columns if c != g("outputCol")], vector)


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per label value (one small aggregate; label values are few)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """Balanced weight per class: ``n / (classes * n_class)``."""
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}


class BalancedClassWeights(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of balanced per-class row weights; adds them as a weight column."""

    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "weight column to create", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, labelCol=None, weightCol=None):
        super().__init__()
        self._setDefault(labelCol="label", weightCol="weight")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "ClassWeightModel":
        w = balanced_weights(class_counts(dataset, self.getOrDefault("labelCol")))
        labels = sorted(w)
        return ClassWeightModel(labels=labels, weights=[w[c] for c in labels],
                                labelCol=self.getOrDefault("labelCol"), weightCol=self.getOrDefault("weightCol"))


class ClassWeightModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the fitted class weight of each row's label (1.0 for a label unseen in training)."""

    labels = Param(Params._dummy(), "labels", "label values", typeConverter=TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "weight per label", typeConverter=TypeConverters.toListFloat)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "weight column to create", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, labels=None, weights=None, labelCol=None, weightCol=None):
        super().__init__()
        self._setDefault(labels=[], weights=[], labelCol="label", weightCol="weight")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def weight_sum(self, counts: dict[int, int]) -> float:
        w = dict(zip(self.getOrDefault("labels"), self.getOrDefault("weights")))
        return sum(w.get(c, 1.0) * m for c, m in counts.items())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expr = F.lit(1.0)
        y = F.col(self.getOrDefault("labelCol"))
        for c, w in zip(self.getOrDefault("labels"), self.getOrDefault("weights")):
            expr = F.when(y == F.lit(c), F.lit(w)).otherwise(expr)
        return dataset.withColumn(self.getOrDefault("weightCol"), expr)
