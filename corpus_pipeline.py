"""Pipeline that filters, deduplicates and packs raw documents into training batches.

Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back by the next
stage, so it is never recomputed and survives executor loss. Every stage except the last only
filters rows, preserving any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import exact_dedup, language, near_dedup, packing, quality_rules
from ticklake.llm.queries import read_table
from ticklake.sources.scratch import new_temp_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike every language profile in ``docs``."""
    return quality_rules.drop_rejected(docs, quality_rules.fit_references(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts matching no language in ``docs``. A null or wrong ``lang`` never drops a row."""
    return language.drop_unknown_languages(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to padded batches, splitting long ones into multiple sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_prose),
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``, and return the batches."""
    checkpoint_dir = new_temp_dir(spark, "corpus").path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
