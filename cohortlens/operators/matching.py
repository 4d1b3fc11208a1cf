"""Comparison groups: each patient with a diagnosis paired with a similar one without it.

Patients are similar when the log odds of two scores differ by no more than a
caliper.  The pairing is maximal: nobody stays alone while an unused partner is
within reach.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import models as ml
from cohortlens.operators.ordering import running_totals
from cohortlens.sources.workspace import staged

#: Widest difference of a pair, in standard deviations of all patients' log odds.
CALIPER = 0.2
#: Parts of the caliper in which partners are looked for first, so that most pairs are much closer than it.
FINE_PARTS = 16


def commonest_diagnosis(conditions: DataFrame, patients: DataFrame) -> str | None:
    """The code that most known patients have, the smallest text at a tie."""
    known = conditions.join(patients.select(F.col("Id").alias("PATIENT")), "PATIENT", "left_semi")
    top = known.select("CODE", "PATIENT").distinct().groupBy("CODE").count().orderBy(F.desc("count"), "CODE").first()
    return top["CODE"] if top else None


def _paired(people: DataFrame, cell: Column, depth: Column) -> DataFrame:
    """The k-th patient having the diagnosis of each cell with its k-th one without, both by ``depth``.

    Positions are counted over ranges of the whole order, so a cell that holds
    most patients is spread over many tasks.
    """
    order = [F.col("depth"), F.xxhash64("Id"), F.col("Id")]
    ranges = people.select("Id", "having", "log_odds", cell.alias("cell"), depth.alias("depth")).repartitionByRange("cell", "having", *order)
    ranges = staged(ranges.select("*", F.spark_partition_id().alias("range"), F.lit(1).alias("one")), "ranked-patients")
    ranked = running_totals(ranges, ["cell", "having"], "range", order, ["one"])
    place = ["cell", F.col("cum_one").alias("place")]
    having = ranked.where("having").select(*place, "Id", "log_odds")
    others = ranked.where("not having").select(*place, F.col("Id").alias("control_id"), F.col("log_odds").alias("control_log_odds"))
    return having.join(others, ["cell", "place"]).drop("cell", "place")


def pairs_within(people: DataFrame, width: float) -> DataFrame:
    """``(Id, control_id)``: patients ``having`` the diagnosis with others whose ``log_odds`` differ by at most ``width``.

    The line of log odds is cut into cells as wide as the caliper.  Any two
    patients of a cell may be paired, so after that each cell has patients of one
    kind only.  What is left can only meet in neighbouring cells.  There the
    patients nearest to the common border go first: once two of the same place
    are too far apart, so are all behind them.
    """
    none = F.lit(0.0)
    if not width > 0:
        return _paired(people, F.col("log_odds"), none).select("Id", "control_id")
    cell = F.floor(F.col("log_odds") / width)
    steps = [(F.floor(F.col("log_odds") * FINE_PARTS / width), none, False), (cell, none, False)]
    for shift in (0, 1):
        both = F.floor((cell + shift) / 2)
        border = (2 * both + 1 - shift) * width
        steps.append((both, F.abs(F.col("log_odds") - border), True))
    found, left = None, people
    for where, depth, across in steps:
        pairs = _paired(left, where, depth)
        if across:
            pairs = pairs.where(F.abs(F.col("log_odds") - F.col("control_log_odds")) <= width)
        pairs = staged(pairs.select("Id", "control_id"), "pairs")
        left = left.join(pairs.select(F.explode(F.array("Id", "control_id")).alias("Id")), "Id", "left_anti")
        found = pairs if found is None else found.unionByName(pairs)
    return found


def matched_groups(features: DataFrame, conditions: DataFrame, code: str | None) -> DataFrame:
    """Every patient having the diagnosis ``code`` with a similar patient without it, or none.

    Similar means a similar probability of having the diagnosis, by the
    class-weighted logistic model of the patient features.
    """
    having = conditions.where(F.col("CODE") == F.lit(code)).select(F.col("PATIENT").alias("Id"), F.lit(1).alias("label")).distinct()
    rows = staged(features.join(having, "Id", "left").fillna(0, subset=["label"]), "labelled-by-diagnosis")
    fitted = ml.fit_model(rows, ml.LOGISTIC)
    people = staged(
        fitted.pipeline.transform(rows).select(
            "Id", (F.col("label") == 1).alias("having"), vector_to_array("probability")[1].alias("score"),
            vector_to_array("rawPrediction")[1].alias("log_odds"), "MORTALITY"),
        "diagnosis-scores",
    )
    spread = people.agg(F.stddev_pop("log_odds")).first()[0]
    pairs = pairs_within(people, CALIPER * (spread or 0.0))
    controls = people.select(F.col("Id").alias("control_id"), F.col("score").alias("control_score"), F.col("MORTALITY").alias("control_mortality"))
    return people.where("having").join(pairs.join(controls, "control_id"), "Id", "left").select(
        F.lit(code).cast("string").alias("CODE"), "Id", "score", "MORTALITY", "control_id", "control_score", "control_mortality")
