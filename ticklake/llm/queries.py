"""Queries that run each operator with production settings on a directory of ``NAME.parquet`` tables.

``sql/NAME.sql`` is the plain DuckDB equivalent of query ``NAME``, as far as SQL can express it. The
classifiers exclude one fold of the documents from training and flag it as ``held_out``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from ticklake.llm import (
    bpe,
    chat,
    exact_dedup,
    language,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    sharding,
    toxicity,
)
from ticklake.llm.training_sample import in_fold


def sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out_flag(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", _held_out_flag(held_out), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules per document, using language references fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    references = quality_rules.fit_references(docs)
    return quality_rules.evaluate_rules(docs.select("doc_id", "text"), references).drop(
        "text"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train the toxicity model and score each document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, threshold
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language identifier and predict each document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions_df = language.identify_languages(
        docs, language.fit(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", _held_out_flag(held_out), "lang_pred", "score"
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sequences with their positions in padded batches."""
    return packing.pack_sequences(read_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train the quality model and score each document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = quality_model.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        quality_model.score_quality(docs, model), held_out, threshold
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    groups_df = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumnRenamed("digest", "text_sha256").drop("n_chars")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss mask."""
    return chat.format_transcripts(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format transcripts, then hash the turns and masked text parsed back from the output."""
    formatted = col("formatted")
    parsed_df = chat.format_transcripts(turns).withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "loss": array_join(chat.masked_texts(formatted, col("loss_spans")), ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Compute digests of each document's token ids and decoded text.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    tokenizer = bpe.Tokenizer.from_file(path)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, and its assignment after adding one more shard."""
    manifest_df = sharding.build_shard_manifest(
        read_table(spark, data_dir, "documents"), shards
    )
    return manifest_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.document_shard_id(shards + 1).alias("grown_shard"),
    )
