"""Assign documents to shards using jump consistent hashing (Lamping and Veach, 2014).

A document's shard depends only on its id and the shard count, so no lookup table is needed. Adding
a shard moves a proportional share of documents to it and leaves all other assignments unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    crc32,
    expr,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from ticklake.llm.frames import with_shuffled_positions
from ticklake.llm.text import null_to_empty

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757

# A key needs about ln(shards) jumps. The chance that any of the 2^64 keys exceeds this is < 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the 0-based shard id for a bigint key, interpreted as unsigned."""
    if not 0 < n_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive int, not {n_shards}."
        )

    def wrap_uint64(value: Column) -> Column:
        # Decimals hold the full product, whereas bigint arithmetic would raise an overflow error.
        return (value % expr(f"{2**64}BD")).cast("decimal(20, 0)")

    def build_state(seed: Column, shard: Column, next_shard: Column) -> Column:
        return struct(
            seed.alias("seed"),
            shard.cast("long").alias("shard"),
            next_shard.cast("long").alias("next"),
        )

    def jump(state: Column, _: Column) -> Column:
        seed = wrap_uint64(state["seed"] * expr(f"{_LCG_MULTIPLIER}BD") + 1)
        jump_factor = float(2**31) / (call_function("div", seed, lit(2**33)) + 1)
        next_state = build_state(seed, state["next"], (state["next"] + 1) * jump_factor)
        return when(state["next"] < n_shards, next_state).otherwise(state)

    initial_state = build_state(wrap_uint64(key + expr(f"{2**64}BD")), lit(0), lit(0))
    iterations = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(iterations, initial_state, jump)["shard"].cast("int")


def _stable_key() -> Column:
    """Hash ``doc_id`` as a string, so widening its type does not change shard assignments."""
    return xxhash64(col("doc_id").cast("string"))


def document_shard_id(n_shards: int) -> Column:
    """Return the shard id for ``doc_id``. Equal ids, including nulls, map to the same shard."""
    return jump_hash(_stable_key(), n_shards)


def _size_and_checksum_columns() -> list[Column]:
    text_bytes = null_to_empty().cast("binary")
    return [
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    ]


def build_shard_manifest(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    ``size`` is the text's UTF-8 byte length plus one separator byte. Null or empty text has size 1
    and checksum 0. Slots are contiguous from 0 within each shard, in a pseudo-random order that is
    independent of the physical layout of ``docs``. Duplicate rows each get their own slot. Text is
    never shuffled, regardless of its length.
    """
    manifest_df = docs.select(
        "doc_id",
        *_size_and_checksum_columns(),
        document_shard_id(n_shards).alias("shard"),
    )
    return with_shuffled_positions(manifest_df, "shard", _stable_key(), "slot")


def find_reassigned_documents(
    docs: DataFrame, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are added."""
    shard_columns = {
        "shard": document_shard_id(n_shards),
        "grown_shard": document_shard_id(new_n_shards),
    }
    return docs.withColumns(shard_columns).filter("shard != grown_shard")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write Parquet to a new directory ``path``, with a ``shard=N`` partition per non-empty shard.

    Each shard is written by multiple tasks. Reading its files in filename order yields rows in the
    slot order of ``build_shard_manifest``.
    """
    sort_keys = [
        col("shard"),
        _stable_key(),
        col("doc_id"),
        *_size_and_checksum_columns(),
    ]
    sharded_df = docs.withColumn("shard", document_shard_id(n_shards))
    sharded_df.orderBy(*sort_keys).write.partitionBy("shard").parquet(path)
