"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that
the next one works on; the last one returns them as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_pairs, decontamination, near_duplicates, secrets_scan, toxicity
from cohortkit.llm.graphs import materialize
from cohortkit.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.train_on_documents(spark, sf_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and the number of characters brought up to date."""
    masked = secrets_scan.redact_secrets(docs, secrets_scan.train_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    tokens = byte_pairs.round_trip(F.col("text"), byte_pairs.read_ranks(spark))
    return docs.select("doc_id", "text", tokens.alias("tokens")).select(
        "doc_id", "tokens.ids", F.size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("secret scans", mask_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents under ``sf_dir``, each written and read again by the next."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
