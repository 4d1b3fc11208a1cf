"""A corpus made ready for training: graded, deduplicated, decontaminated and packed.

Each stage takes the documents that the stage before it kept, and all but the
last return the columns of ``documents``. Run it with ``run(spark, folder)``,
where the folder holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import without_benchmark
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.packing import pack
from cohortlens.llm.quality import grade_documents
from cohortlens.llm.queries import GOOD, LEAST_CHANCE, fitted_grades, tokenizer_file
from cohortlens.llm.repeated_passages import remove_repeats
from cohortlens.llm.token_counts import with_token_counts
from cohortlens.plans.common import load
from cohortlens.sources.workspace import staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good."""
    graded = grade_documents(docs, fitted_grades(docs, load(spark, sf_dir, "labels")))
    return graded.where(F.col("grade_chances")[GOOD - 1] >= LEAST_CHANCE).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it."""
    others = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand in an earlier document."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the documents in a training sequence."""
    return pack(with_token_counts(docs.select("doc_id", "text"), tokenizer_file()).select("doc_id", "n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
