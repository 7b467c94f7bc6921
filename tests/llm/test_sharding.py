import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support import values
from ticklake.llm import sharding

ROWS = (
    make_edge_case_rows()
    + [(i, f"text {i}") for i in range(400)]
    + [(7, "hot row")] * 200
)


def reference_jump_hash(key, n_shards):
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((shard + 1) * (float(2**31) / float((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1_000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(1)
    boundary_keys = [0, 1, -1, 2**63 - 1, -(2**63)]
    keys = sorted(boundary_keys + [rng.getrandbits(64) - 2**63 for _ in range(300)])
    keys_df = table(spark, "key int64", [(key,) for key in keys])
    result_df = keys_df.withColumn("shard", sharding.jump_hash(col("key"), shards))
    assert values(result_df) == [
        (key, reference_jump_hash(key, shards)) for key in keys
    ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    docs = spark.range(18_000).toDF("doc_id")
    shard_sizes = Counter(
        shard for shard, in values(docs.select(sharding.document_shard_id(8)))
    )
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.15 * min(shard_sizes.values())
    reassigned_counts = Counter(
        values(sharding.find_reassigned_documents(docs, 8, 9), "grown_shard")
    )
    assert reassigned_counts == {8: pytest.approx(2_000, rel=0.08)}


def test_manifest_has_size_checksum_and_unique_slot_per_row(spark):
    manifest_df = sharding.build_shard_manifest(
        with_conflicting_columns(documents(spark, ROWS)), 3
    )
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in ROWS]
    assert Counter(values(manifest_df, "doc_id", "size", "text_crc32")) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    shard_sizes = Counter(values(manifest_df, "shard"))
    contiguous_slots = [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert values(manifest_df, "shard", "slot") == contiguous_slots


def test_written_shards_match_manifest(spark, tmp_path):
    docs = documents(spark, ROWS)
    sharding.write_shards(docs.repartition(5), str(tmp_path / "shards"), 3)
    written_rows = [
        (shard, doc_id)
        for shard in range(3)
        for file in sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    manifest_rows = values(
        sharding.build_shard_manifest(docs, 3), "shard", "slot", "doc_id"
    )
    assert written_rows == [(shard, doc_id) for shard, _, doc_id in manifest_rows]


def test_empty_table_and_invalid_shard_count(spark):
    assert sharding.build_shard_manifest(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="positive"):
        sharding.document_shard_id(0)
