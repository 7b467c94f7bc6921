"""Large merges use all cores and shuffle only the stored rows that may match an incoming key."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.support import (
    NOON,
    make_bronze_row,
    list_data_files,
    create_df,
    append_rows,
    make_quote,
    quote_json,
    count_max_shuffle_rows,
    values,
)
from ticklake.jobs import silver
from ticklake.operators import key_filter, merging
from ticklake.operators.ticks import QUOTES
from ticklake.session import session_setting
from ticklake.sources import file_sizes, tick_index
from ticklake.sources.table import Table


def create_quotes_df(ids_df, ingestion_timestamp):
    return ids_df.selectExpr(
        "id AS update_id",
        "'aaausdt' AS symbol",
        "'2026-01-05' AS partition_date",
        f"{NOON}L AS quote_timestamp",
        f"{ingestion_timestamp}L AS ingestion_timestamp",
        "0L AS kafka_partition",
        "id AS kafka_offset",
    )


def test_sparse_corrections_prune_stored_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(merging, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(merging, "_STRETCHES", 1)
    stored_df = create_quotes_df(spark.range(50_000), NOON)
    incoming_df = create_quotes_df(spark.range(0, 50_000, 100), NOON + 1)
    matches = merging.match_stored(QUOTES, stored_df, incoming_df, 500)
    assert count_max_shuffle_rows(matches) < 1_000
    assert values(matches, "update_id", "stays") == [
        (i, False) for i in range(0, 50_000, 100)
    ]


@pytest.mark.parametrize(
    ("global_ids", "looked_up", "matched"),
    [(False, [-3, 5, 7], 2), (True, [-3, 5, 7, 9], 3)],
)
def test_merge_skips_lookup_for_ticks_outside_stored_id_ranges(
    lake, monkeypatch, global_ids, looked_up, matched
):
    lookup_ids = []

    def spy_match_stored(kind, stored_df, incoming_df, *args):
        lookup_ids.extend(values(incoming_df, "update_id"))
        return merging.match_stored(kind, stored_df, incoming_df, *args)

    monkeypatch.setattr(merging, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(silver, "match_stored", spy_match_stored)
    lake.global_ids = global_ids
    append_rows(
        lake.silver_book_ticker, *(make_quote(i, NOON) for i in (-3, 5, 9, 2**60))
    )
    payloads = [
        *(quote_json(u=i) for i in (-3, 4, 5, 7, 10, 2**40)),
        quote_json(u=9, s="B"),
    ]
    append_rows(
        lake.bronze_book_ticker,
        *(make_bronze_row(payload, offset) for offset, payload in enumerate(payloads)),
    )
    assert silver.merge_ticks(lake, QUOTES).keys_matched == matched
    assert lookup_ids == looked_up
    assert lake.silver_book_ticker.read().count() == 4 + len(payloads) - matched


@pytest.mark.parametrize("words", [1, 1_000], ids=["overfull", "roomy"])
def test_key_filter_has_no_false_negatives_or_duplicates(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "_WORDS", words)
    keys_df = spark.range(-900, 900, 3).selectExpr("int(id) AS id")
    candidates_df = key_filter.filter_candidates(
        spark.range(-900, 900), keys_df.union(keys_df), ["id"]
    )
    assert values(candidates_df.filter("id % 3 = 0"), "id") == list(range(-900, 900, 3))


def test_single_file_batch_is_parsed_on_all_cores(spark, lake, monkeypatch):
    partition_sizes = []

    def spy_check(bronze_df):
        partition_sizes.extend(
            values(bronze_df.groupBy(spark_partition_id()).count(), "count")
        )
        return QUOTES.check(bronze_df)

    monkeypatch.setattr(file_sizes, "MIN_TASK_BYTES", 1_000)
    cores = spark.sparkContext.defaultParallelism
    rows = [make_bronze_row(quote_json(u=i), i) for i in range(100 * cores)]
    bronze = lake.bronze_book_ticker
    bronze.overwrite(
        create_df(spark, bronze.schema, rows), arrange=lambda df: df.coalesce(1)
    )
    assert silver.merge_ticks(
        lake, replace(QUOTES, check=spy_check)
    ).keys_inserted == len(rows)
    assert max(partition_sizes) <= 100 and sum(partition_sizes) == len(rows)


def test_evenly_distributed_rows_are_not_repartitioned(spark):
    df = spark.range(1_000_000)
    assert file_sizes.repartition_if_skewed(df) is df
    assert file_sizes.repartition_if_skewed(df.filter("id < 0")).isEmpty()


def test_rewrite_enables_statistics_and_dictionary_encoding_only_for_final_files(
    lake, monkeypatch
):
    table = lake.silver_book_ticker
    original_swap_in = Table._swap_in
    staged_encodings = set()

    def read_encodings(directory):
        footers = [pq.read_metadata(file) for file in list_data_files(directory)]
        non_empty_footers = [footer for footer in footers if footer.num_rows]
        spread_chunks = [
            footer.row_group(0).column(footer.schema.names.index("spread"))
            for footer in non_empty_footers
        ]
        return {
            (chunk.is_stats_set, chunk.has_dictionary_page) for chunk in spread_chunks
        }

    def spy_swap_in(*args):
        staged_encodings.update(read_encodings(table._staging))
        original_swap_in(*args)

    append_rows(table, *(make_quote(i, NOON) for i in range(100)))
    monkeypatch.setattr(Table, "_swap_in", spy_swap_in)
    table.replace_partitions(table.read().filter("update_id > 0"))
    assert (staged_encodings, read_encodings(table.path)) == (
        {(False, False)},
        {(True, True)},
    )
    assert values(table.read(), "update_id") == list(range(1, 100))


def test_index_checksum_is_exact_without_decimal_aggregation(spark, lake, capsys):
    quotes = [make_quote(i, NOON, ask=float(i)) for i in range(-50, 50)]
    df = create_df(spark, lake.silver_book_ticker.schema, quotes)
    digests = values(
        df.select(xxhash64("update_id", "quote_timestamp", *QUOTES.usd_prices))
    )
    checksum = df.agg(tick_index._checksum(QUOTES))
    checksum.explain()
    assert "decimal" not in capsys.readouterr().out
    assert values(checksum, "checksum") == [sum(digest for (digest,) in digests)]


def test_large_upsert_does_not_shuffle_unmatched_rows_by_key(spark, lake, monkeypatch):
    table = lake.silver_book_ticker
    original_replace = Table.replace_partitions
    shuffle_row_counts = []

    def spy_replace_partitions(target, df, *args):
        shuffle_row_counts.append(count_max_shuffle_rows(df))
        original_replace(target, df, *args)

    append_rows(table, *(make_quote(i, NOON) for i in [*range(2_000), 0, 1]))
    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_ROWS", 0)
    corrections = [make_quote(i, NOON, ask=12.0) for i in range(0, 2_000, 100)]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.upsert(create_df(spark, table.schema, corrections), QUOTES.keys)
    # One corrected key was stored twice.
    assert shuffle_row_counts == [len(corrections) + 1]
    assert values(table.read(), "update_id", "best_ask_price") == [
        (i, 11.0 if i % 100 else 12.0) for i in sorted([*range(2_000), 1])
    ]


@pytest.mark.parametrize("words", [1, 20, 1_000])
def test_exclude_keys_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(key_filter, "_WORDS", words)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    excluded_keys_df = df.filter("key % 3 = 0 OR key IS NULL").selectExpr(
        "int(key) AS key"
    )
    remaining_df = key_filter.exclude_keys(df, excluded_keys_df, ["key"])
    assert values(remaining_df, "id") == [i for i in range(2_000) if i % 1_000 % 3]
