"""Evaluation of scored rows: confusion counts, class metrics, ROC and AUC.

Every function takes a DataFrame of ``(label, prediction, score)`` rows plus
grouping columns (for stored runs, ``run_id``), so a model's test set and a
table of many stored runs go through the same code.  Class 1 is positive,
a prediction is 1 when its score is above 0.5, and any 0/0 gives 0.

Counts come from one aggregate with map-side partial aggregation, so a run
holding a large share of the rows costs no more than any other.  The exact
ROC needs a running total in descending score order; it first collapses
tied scores, then runs the window inside ordered score buckets cut at
quantiles of the distinct scores (see ``ordering.running_totals``) rather
than over a whole run in one task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortlens.functions.text import format_4
from cohortlens.operators.ordering import running_totals
from cohortlens.sources.workspace import staged

# One bucket per so many distinct scores; the bounds, one number each, reach the driver.
ROC_BUCKETS = 100_000
MIN_BUCKET_ROWS = 20_000
AUC_BINS = 1000
LOG_LOSS_EPS = 1e-15


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def scored_rows(df: DataFrame, label: str = "label", prediction: str = "prediction", score: str = "score") -> DataFrame:
    """Rows usable for evaluation: label, prediction and score all present."""
    return df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull() & F.col(score).isNotNull())


def confusion_counts(
    df: DataFrame, by: Sequence[str], carry: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per group: ``n``, ``tp``, ``fp``, ``tn``, ``fn`` (class 1 positive).

    ``carry`` columns are constant within a group and are kept alongside.
    """
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        *[F.max(c).alias(c) for c in carry],
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def binary_metrics(counts: DataFrame, by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1 from confusion counts."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return counts.select(
        *by,
        *carry,
        "n",
        safe_div(tp + tn, n).alias("accuracy"),
        safe_div(tp, tp + fp).alias("precision"),
        safe_div(tp, tp + fn).alias("recall"),
        safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def confusion_matrix_long(counts: DataFrame, by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Four rows per group, actual x predicted in {0, 1}, zeros kept."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n_rows"))
            for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*by, *carry, F.inline(cells))


def confusion_grid(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The 2x2 chart grid: rows ``Alive``/``Dead`` (actual), columns by prediction."""
    rows = F.array(
        F.struct(F.lit("Alive").alias("actual"), F.col("tn").alias("Alive"), F.col("fp").alias("Dead")),
        F.struct(F.lit("Dead").alias("actual"), F.col("fn").alias("Alive"), F.col("tp").alias("Dead")),
    )
    return counts.select(*by, F.inline(rows))


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows.

    A class row appears when the class occurs among the labels or the
    predictions; the averages run over those class rows only.
    """
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    per_class = {
        "0": (tn + fp + fn > 0, safe_div(tn, tn + fn), safe_div(tn, tn + fp), safe_div(2 * tn, 2 * tn + fn + fp), tn + fp),
        "1": (tp + fn + fp > 0, safe_div(tp, tp + fp), safe_div(tp, tp + fn), safe_div(2 * tp, 2 * tp + fp + fn), tp + fn),
    }
    k = sum(present.cast("int") for present, *_ in per_class.values())

    def avg(i: int, weighted: bool) -> Column:
        total = None
        for present, *vals in per_class.values():
            term = F.when(present, vals[i] * (vals[3] if weighted else F.lit(1))).otherwise(F.lit(0.0))
            total = term if total is None else total + term
        return safe_div(total, n if weighted else k)

    rows = []
    for name, (present, prec, rec, f1, support) in per_class.items():
        rows.append(F.struct(F.lit(name).alias("row_name"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), support.alias("support"), present.alias("_keep")))
    null = F.lit(None).cast("double")
    rows.append(F.struct(F.lit("accuracy").alias("row_name"), null.alias("precision"), null.alias("recall"),
                         safe_div(tp + tn, n).alias("f1"), n.alias("support"), F.lit(True).alias("_keep")))
    for name, weighted in (("macro avg", False), ("weighted avg", True)):
        rows.append(F.struct(F.lit(name).alias("row_name"), avg(0, weighted).alias("precision"),
                             avg(1, weighted).alias("recall"), avg(2, weighted).alias("f1"),
                             n.alias("support"), F.lit(True).alias("_keep")))
    return counts.select(*by, F.inline(F.array(*rows))).where("_keep").drop("_keep")


def score_buckets(counts: DataFrame, score: str, n_buckets: int, min_rows: int = MIN_BUCKET_ROWS) -> DataFrame:
    """Add ``_b``: ordered buckets holding about equal numbers of distinct scores, highest scores in 0.

    Bucket bounds are approximate quantiles of the distinct scores (at most
    ``n_buckets - 1`` numbers reach the driver), so scores crowded into a
    narrow range still spread over many buckets; every score of a bucket is
    above every score of the next one, which is all the running totals need.
    The table gets one bucket per ``min_rows`` rows, at most ``n_buckets``.
    """
    n_buckets = min(n_buckets, -(-counts.count() // max(min_rows, 1)))
    if n_buckets <= 1:
        return counts.withColumn("_b", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = counts.agg(F.percentile_approx(F.col(score).cast("double"), probs, 10 * n_buckets)).first()[0]
    splits = sorted({float(b) for b in bounds or [] if b is not None and not math.isnan(b)})
    if not splits:
        return counts.withColumn("_b", F.lit(0))
    asc = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="_score_d", outputCol="_asc",
                     handleInvalid="keep")
    out = asc.transform(counts.withColumn("_score_d", F.col(score).cast("double")))
    return out.withColumn("_b", (F.lit(len(splits)) - F.col("_asc")).cast("int")).drop("_score_d", "_asc")


def score_steps(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                n_buckets: int = ROC_BUCKETS, min_bucket_rows: int = MIN_BUCKET_ROWS) -> DataFrame:
    """One row per group and distinct score, highest first, with running counts.

    Columns: ``dp``/``dn`` (positives/negatives at this score), ``tp``/``fp``
    (rows with score >= this one), ``P``/``N`` (group totals) and ``_b``.
    The collapsed per-score counts are written once: the bucket bounds and
    the running totals both read them.
    """
    counts = staged(df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("dp"), F.count_if(F.col(label) == 0).alias("dn")
    ), "score-counts")
    steps = score_buckets(counts, score, n_buckets, min_bucket_rows)
    cum = running_totals(steps, by, "_b", [F.col(score).desc()], ["dp", "dn"])
    return (
        cum.withColumnRenamed("cum_dp", "tp").withColumnRenamed("cum_dn", "fp")
        .withColumnRenamed("_group_dp", "P").withColumnRenamed("_group_dn", "N")
    )


def roc_auc(df: DataFrame, by: Sequence[str], carry: Sequence[str] = (), label: str = "label",
            score: str = "score") -> DataFrame:
    """Trapezoid area under the exact ROC per group; null when a class is absent.

    Each distinct score adds ``dn * (tp - dp / 2)``, the trapezoid between the
    points before and after it, which equals the pairwise (Mann-Whitney) AUC
    with ties counted one half.
    """
    steps = score_steps(df, by, label, score)
    area = steps.groupBy(*by).agg(
        F.sum(F.col("dn") * (F.col("tp") - F.col("dp") / 2.0)).alias("_area"),
        F.max("P").alias("P"), F.max("N").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P") * F.col("N")))
    out = area.select(*by, auc.alias("auc"))
    if carry:
        keys = df.groupBy(*by).agg(*[F.max(c).alias(c) for c in carry])
        out = keys.join(out, list(by)).select(*by, *carry, "auc")
    return out


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
              drop_intermediate: bool = True, n_buckets: int = ROC_BUCKETS,
              min_bucket_rows: int = MIN_BUCKET_ROWS) -> DataFrame:
    """Exact ROC points per group: one point per distinct score, highest first.

    With ``drop_intermediate`` an interior point is dropped when the step into
    it equals the step out of it in both counts (it lies on a straight
    segment).  Point 0 is the prepended ``(0, 0)`` with a null threshold.
    Columns: ``point``, ``threshold``, ``fp``, ``tp``, ``fpr``, ``tpr``.

    The step table feeds four branches of the plan, so it is written once
    and read back; the scored rows are read and aggregated once, not once
    per branch.
    """
    steps = staged(score_steps(df, by, label, score, n_buckets, min_bucket_rows), "roc-steps")
    if drop_intermediate:
        heads = steps.groupBy(*by, "_b").agg(F.max_by(F.struct("dp", "dn"), F.col(score)).alias("head"))
        across = Window.partitionBy(*by).orderBy("_b")
        heads = heads.select(
            *by, "_b",
            F.lead("head").over(across).alias("next_head"),
            (F.row_number().over(across) == 1).alias("first_bucket"),
            F.lead("_b").over(across).isNull().alias("last_bucket"),
        )
        inside = Window.partitionBy(*by, "_b").orderBy(F.col(score).desc())
        marked = steps.join(heads, [*by, "_b"])
        nxt_dp = F.lead("dp").over(inside)
        nxt_dn = F.lead("dn").over(inside)
        marked = marked.select(
            "*",
            F.coalesce(nxt_dp, F.col("next_head.dp")).alias("_ndp"),
            F.coalesce(nxt_dn, F.col("next_head.dn")).alias("_ndn"),
            (F.col("first_bucket") & (F.row_number().over(inside) == 1)).alias("_first"),
            (F.col("last_bucket") & nxt_dp.isNull()).alias("_last"),
        )
        keep = F.col("_first") | F.col("_last") | (F.col("_ndp") != F.col("dp")) | (F.col("_ndn") != F.col("dn"))
        kept = marked.where(keep).select(*by, score, "_b", "tp", "fp", "P", "N")
    else:
        kept = steps.select(*by, score, "_b", "tp", "fp", "P", "N")
    numbered = running_totals(kept.withColumn("_one", F.lit(1)), by, "_b", [F.col(score).desc()], ["_one"])
    points = numbered.select(
        *by, F.col("cum__one").cast("int").alias("point"), F.col(score).cast("double").alias("threshold"),
        "fp", "tp", "P", "N",
    )
    origin = steps.groupBy(*by).agg(F.max("P").alias("P"), F.max("N").alias("N")).select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"), "P", "N",
    )
    allp = points.unionByName(origin)
    return allp.select(
        *by, "point", "threshold", "fp", "tp",
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def roc_auc_binned(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                   n_bins: int = AUC_BINS) -> DataFrame:
    """Approximate AUC from scores grouped into at most ``n_bins`` ordered bins per group.

    Bins are cut at each group's own score quantiles, and a score equal to a
    cut has a bin of its own, so crowded scores and large ties cost no
    accuracy.  Each bin counts as one tied score; the window runs over at most
    ``n_bins`` rows per group whatever its size.  Groups lacking a class are
    left out.
    """
    n_cuts = max(1, (n_bins - 1) // 2)
    probs = [(i + 1) / (n_cuts + 1) for i in range(n_cuts)]
    cuts = df.groupBy(*by).agg(F.array_distinct(F.percentile_approx(score, probs, 20 * n_cuts)).alias("_cuts"))
    # Binary search: how many cuts lie below the score.
    jumps = F.array(*[F.lit(1 << k) for k in reversed(range(n_cuts.bit_length()))])
    below = F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(
        F.try_element_at("_cuts", at + jump) < F.col(score), at + jump).otherwise(at))
    on_cut = F.coalesce(F.try_element_at("_cuts", F.col("_below") + 1) == F.col(score), F.lit(False)).cast("int")
    counts = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("dp"), F.count_if(F.col(label) == 0).alias("dn")
    )
    binned = counts.join(cuts, list(by)).withColumn("_below", below).groupBy(
        *by, (2 * F.col("_below") + on_cut).alias("_bin")).agg(F.sum("dp").alias("dp"), F.sum("dn").alias("dn"))
    w = Window.partitionBy(*by).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = binned.withColumn("tp", F.sum("dp").over(w))
    area = cum.groupBy(*by).agg(
        F.sum(F.col("dn") * (F.col("tp") - F.col("dp") / 2.0)).alias("_area"),
        F.sum("dp").alias("P"), F.sum("dn").alias("N"),
    )
    return area.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *by, (F.col("_area") / (F.col("P") * F.col("N"))).alias("auc_approx")
    )


def calibration(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score", n_bands: int = 10) -> DataFrame:
    """Mean score and observed share of class 1 in equal score bands, lower bounds included, 1 in the last."""
    band = sum((F.col(score) >= F.lit(b / n_bands)).cast("int") for b in range(1, n_bands))
    return df.groupBy(*by, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"), F.avg(label).alias("death_rate")
    )


def metrics_by_group(df: DataFrame, by: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Class metrics and AUC within each value of each attribute column; nulls form a group of their own."""
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group")) for a in attributes])
    long = df.select(*by, "label", "prediction", "score", F.inline(cells))
    # The parts are joined by group, and a null equals nothing: groups carry a mark, and the null one is empty.
    keys = [*by, "attribute", "key"]
    long = long.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))).drop("group")
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return confusion_counts(long, keys).join(roc_auc(long, keys), keys).select(
        *by, "attribute", F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("group"), "n", (tp + fn).alias("deaths"),
        safe_div(tp, tp + fp).alias("precision"), safe_div(tp, tp + fn).alias("recall"), safe_div(fp, fp + tn).alias("fpr"), "auc",
    )


def log_loss(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
             eps: float = LOG_LOSS_EPS) -> DataFrame:
    """Mean negative log-likelihood with the score clipped to ``[eps, 1 - eps]``."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    nll = -(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))
    return df.groupBy(*by).agg(F.avg(nll).alias("log_loss"))


def summary_text(model: Column, accuracy: Column, precision: Column, recall: Column, f1: Column,
                 auc: Column) -> Column:
    """The six-line stored summary: model name, then five metrics with four decimals."""
    return F.concat(
        F.lit("Model: "), model, F.lit("\n"),
        F.lit("Accuracy:  "), format_4(accuracy), F.lit("\n"),
        F.lit("Precision: "), format_4(precision), F.lit("\n"),
        F.lit("Recall:    "), format_4(recall), F.lit("\n"),
        F.lit("F1 Score:  "), format_4(f1), F.lit("\n"),
        F.lit("AUC:       "), format_4(auc), F.lit("\n"),
    )


def roc_series(curve: DataFrame, auc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Points of the ROC chart: the curve labelled with its AUC, plus the chance diagonal.

    A group lacking a class (null AUC) contributes only the diagonal.
    """
    label = F.concat(F.lit("ROC curve (AUC = "), F.format_string("%.2f", F.col("auc")), F.lit(")"))
    labelled = curve.join(auc.where(F.col("auc").isNotNull()), list(by)).select(
        *by, label.alias("series"), "point", "fpr", "tpr"
    )
    diag = F.array(
        F.struct(F.lit("chance").alias("series"), F.lit(0).alias("point"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")),
        F.struct(F.lit("chance").alias("series"), F.lit(1).alias("point"), F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")),
    )
    chance = auc.select(*by, F.inline(diag))
    return labelled.unionByName(chance)


#: Resamples of a run, and how many are drawn at a time.
RESAMPLES, RESAMPLES_AT_ONCE = 2000, 100
#: Scores this close count as ties in resamples, which bounds a run's table.
SCORE_STEPS = 10_000
#: Up to so many rows per count of a run's table, rows are drawn one by one.
ROWS_PER_CELL = 8
INTERVAL_METRICS = {"Accuracy": "accuracy", "Precision": "precision", "Recall": "recall", "F1 Score": "f1", "AUC": "auc"}


def _drawn(counts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Counts of ``RESAMPLES_AT_ONCE`` samples with replacement, each with as many rows as ``counts`` adds up to.

    Few rows are drawn one by one, which is faster than a draw for every count.
    """
    n, cells = int(counts.sum()), len(counts)
    if n > ROWS_PER_CELL * cells:
        return random.multinomial(n, counts / n, RESAMPLES_AT_ONCE).astype(float)
    cell = np.repeat(np.arange(cells), counts)[random.integers(0, n, (RESAMPLES_AT_ONCE, n), np.int32)]
    cell += np.arange(RESAMPLES_AT_ONCE)[:, None] * cells
    return np.bincount(cell.ravel(), minlength=RESAMPLES_AT_ONCE * cells).reshape(-1, cells).astype(float)


def _resampled(cells: pd.DataFrame, random: np.random.Generator) -> dict[str, np.ndarray]:
    """Metrics of ``RESAMPLES`` samples with replacement of a run's rows, given as counts by score, label and prediction."""
    cells = cells.sort_values(["step", "label", "prediction"])
    n = int(cells["n"].sum())
    label, predicted = cells["label"].to_numpy() == 1, cells["prediction"].to_numpy() == 1
    first = np.flatnonzero(np.diff(cells["step"].to_numpy(), prepend=-1))
    kinds = np.stack([label & predicted, ~label & predicted, label & ~predicted], axis=1).astype(float)
    found = []
    for _ in range(RESAMPLES // RESAMPLES_AT_ONCE):
        drawn = _drawn(cells["n"].to_numpy(), random)
        tp, fp, fn = (drawn @ kinds).T
        died, lived = (np.add.reduceat(drawn * mask, first, axis=1) for mask in (label, ~label))
        below = np.cumsum(lived, axis=1) - lived / 2
        pairs = died.sum(axis=1) * lived.sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            found.append([
                (n - fp - fn) / n, np.nan_to_num(tp / (tp + fp)), np.nan_to_num(tp / (tp + fn)),
                np.nan_to_num(2 * tp / (2 * tp + fp + fn)), np.einsum("ij,ij->i", died, below) / pairs,
            ])
    return dict(zip(INTERVAL_METRICS, np.concatenate(found, axis=1)))


def metric_intervals(df: DataFrame, by: Sequence[str], carry: Sequence[str] = (), level: float = 0.95, seed: int = 42) -> DataFrame:
    """Each group's exact metrics with bootstrap intervals: ``metric``, ``value``, ``low`` and ``high``.

    Rows are first counted by score, label and prediction, which is all that a
    resample needs, so one group's table has a bounded number of rows however
    many predictions it holds.  The same rows and seed give the same bounds.
    A metric without a value (the AUC of one class) has no bounds.
    """
    step = F.round(F.col("score") * SCORE_STEPS).cast("long").alias("step")
    cells = df.groupBy(*by, step, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    keys = [df.schema[c] for c in by]
    schema = StructType([*keys, StructField("metric", StringType()), StructField("low", DoubleType()), StructField("high", DoubleType())])

    def intervals(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        random = np.random.default_rng([seed, zlib.crc32(repr([str(k) for k in key]).encode())])
        tail = (1 - level) / 2
        out = []
        for metric, values in _resampled(rows, random).items():
            values = values[np.isfinite(values)]
            bounds = np.quantile(values, [tail, 1 - tail], method="inverted_cdf") if len(values) else (None, None)
            out.append((*key, metric, *bounds))
        return pd.DataFrame(out, columns=schema.fieldNames())

    bounds = cells.groupBy(*by).applyInPandas(intervals, schema)
    exact = binary_metrics(confusion_counts(df, by, carry), by, carry).join(roc_auc(df, by), list(by))
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")) for m, c in INTERVAL_METRICS.items()])
    known = F.col("value").isNotNull()
    return exact.select(*by, *carry, F.inline(values)).join(bounds, [*by, "metric"], "left").select(
        *by, *carry, "metric", "value",
        F.when(known, F.coalesce("low", "value")).alias("low"), F.when(known, F.coalesce("high", "value")).alias("high"),
    )
