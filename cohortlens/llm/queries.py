"""Text-preparation jobs over a folder of tables; each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import benchmark_overlaps
from cohortlens.llm.embedding_links import embedding_links
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.packing import pack
from cohortlens.llm.page_text import extract_text
from cohortlens.llm.part_codes import part_codes, with_label_error
from cohortlens.llm.quality import GradeModel, fit_grades, grade_documents
from cohortlens.llm.repeated_passages import remove_repeats
from cohortlens.llm.token_counts import with_token_counts
from cohortlens.llm.token_files import token_checksums, write_token_files
from cohortlens.llm.toxicity import fit_toxicity, score_toxicity
from cohortlens.llm.whitening import whitened
from cohortlens.plans.common import load

#: Documents are graded toxic (0), poor (1) or good (2), and kept if good is at least this likely.
GRADES, GOOD, LEAST_CHANCE = 3, 2, 0.5
TOKEN_LIMIT = 1024
#: One document in so many keeps its toxicity label for tests.
HELD_OUT_SHARE = 5


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fitted_grades(documents: DataFrame, labels: DataFrame) -> GradeModel:
    """The grade model of the labelled documents; labels without both marks are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
    graded = labels.select("doc_id", grade.when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
    return fit_grades(documents, graded, GRADES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and its place."""
    return benchmark_overlaps(load(spark, root, "documents"), load(spark, root, "benchmark"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and whether it is kept."""
    documents = load(spark, root, "documents")
    model = fitted_grades(documents, load(spark, root, "labels"))
    good = F.col("grade_chances")[GOOD - 1]
    return grade_documents(documents.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", good.alias("good_chance"), (good >= LEAST_CHANCE).alias("kept")
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(documents, tokenizer_file()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of the others."""
    cleaned = remove_repeats(load(spark, root, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document among those whose five-word shingles are 85 % alike."""
    groups = near_duplicates(load(spark, root, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 4,096 tokens."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    return pack(with_token_counts(documents, tokenizer_file()).select("doc_id", "n_tokens"))


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    return token_checksums(write_token_files(load(spark, root, "documents"), tokenizer_file()))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of 0.93 or more."""
    links = embedding_links(load(spark, root, "embeddings"), 0.93)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = load(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with its error, its label's error and a digest of the codebooks."""
    codes = part_codes(load(spark, root, "embeddings"))
    return with_label_error(codes.vectors).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its 16 strongest components, scaled to variance 1, with how well the fit holds."""
    return whitened(load(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic; labels of a fixed fifth of all ids are held out for tests."""
    documents = load(spark, root, "documents").select("doc_id", "text")

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_SHARE == 0

    model = fit_toxicity(documents, load(spark, root, "labels").where(~held_out()).select("doc_id", "toxic"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
