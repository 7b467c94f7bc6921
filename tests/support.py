"""Helpers for building small test inputs and comparing Spark results with DuckDB results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklake import schemas
from ticklake.sources.table import Table

INPUT_SCHEMAS = {
    "feed_frames": schemas.FEED_FRAMES,
    "log_records": schemas.LOG_RECORDS,
    "offset_commits": schemas.OFFSET_COMMITS,
    "bronze_trades": schemas.BRONZE,
    "bronze_book_ticker": schemas.BRONZE,
    "silver_trades": schemas.SILVER_TRADES,
    "silver_book_ticker": schemas.SILVER_QUOTES,
    "kline_pages": schemas.KLINE_PAGES,
    "fx_responses": schemas.FX_RESPONSES,
    "job_runs": schemas.JOB_RUNS,
}

ABSENT = object()


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def to_epoch_millis(text: str) -> int:
    """Epoch milliseconds of a UTC time such as ``2026-01-05 12:00:30.5``."""
    return round(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


# A Monday.
NOON = to_epoch_millis("2026-01-05 12:00")


def make_partition_values(epoch_millis: int) -> dict[str, str]:
    dt = datetime.fromtimestamp(epoch_millis / 1000, UTC)
    return {"partition_date": f"{dt:%Y-%m-%d}", "partition_hour": f"{dt:%H}"}


def _make_payload(fields: Mapping[str, object]) -> str:
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def trade_json(**changes: object) -> str:
    """Build a trade payload from valid defaults and ``changes``; ``ABSENT`` omits a field."""
    return _make_payload(
        {"s": "AAAUSDT", "t": 1, "p": "10.0", "q": "2.0", "T": NOON, "m": False}
        | changes
    )


def quote_json(**changes: object) -> str:
    return _make_payload(
        {"s": "AAAUSDT", "u": 1, "b": "9.0", "B": "3.0", "a": "11.0", "A": "4.0"}
        | changes
    )


def make_bronze_row(
    raw_json: str, offset: int = 0, ingested: int = NOON, **changes: object
) -> dict:
    metadata = {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "ingestion_timestamp": ingested,
    }
    return (
        {"raw_json": raw_json, "symbol": "aaausdt"}
        | make_partition_values(ingested)
        | metadata
        | changes
    )


def make_log_record(
    value: bytes | str | None, offset: int = 0, **changes: object
) -> dict:
    return {
        "topic": "market.trades",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "log_timestamp": NOON,
        "record_value": value.encode() if isinstance(value, str) else value,
    } | changes


def trade(
    trade_id: int,
    epoch_millis: int,
    price: float = 10.0,
    quantity: float = 1.0,
    **changes: object,
) -> dict:
    """Build a silver trade row with a USD/BRL rate of 5.0."""
    date = make_partition_values(epoch_millis)["partition_date"]
    return (
        {
            "trade_id": trade_id,
            "symbol": "aaausdt",
            "price": price,
            "quantity": quantity,
        }
        | {"trade_timestamp": epoch_millis, "is_buyer_maker": False, "trade_date": date}
        | {"usd_brl": 5.0, "price_brl": price * 5.0, "exchange_date": date}
        | make_partition_values(epoch_millis)
        | changes
    )


def make_quote(
    update_id: int,
    epoch_millis: int,
    bid: float = 9.0,
    ask: float = 11.0,
    **changes: object,
) -> dict:
    return (
        {"update_id": update_id, "symbol": "aaausdt", "quote_timestamp": epoch_millis}
        | {"best_bid_price": bid, "best_ask_price": ask, "spread": ask - bid}
        | {"best_bid_qty": 1.0, "best_ask_qty": 1.0}
        | make_partition_values(epoch_millis)
        | changes
    )


def make_fx_response(
    payload: Mapping[str, object] | str | None, fetch_id: int = 1, **changes: object
) -> dict:
    """Build an FX response row from a ``{"dd/MM/yyyy": rate}`` mapping or a raw response body."""
    if isinstance(payload, Mapping):
        payload = json.dumps(
            [{"data": date, "valor": rate} for date, rate in payload.items()]
        )
    metadata = {"fetch_id": fetch_id, "fetched_timestamp": NOON, "http_status": 200}
    return metadata | {"body": payload} | changes


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_snapshot(snapshot_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as sorted tuples, or as scalars if exactly one column is given."""
    rows = sorted(
        (tuple(row) for row in df.selectExpr(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def append_rows(table: Table, *rows: dict) -> None:
    table.append(create_df(table.spark, table.schema, rows))


@contextmanager
def failing_writes(monkeypatch, table: Table, times: int = 1) -> Iterator[None]:
    """Make the next ``times`` writes to ``table`` raise ``OSError``."""
    original_write = Table._write
    remaining_failures = [times]

    def fail_or_write(target: Table, df: DataFrame, mode: str) -> None:
        if target.path == table.path and remaining_failures[0]:
            remaining_failures[0] -= 1
            raise OSError("the store is full")
        original_write(target, df, mode)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", fail_or_write)
        yield


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def count_max_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of records written by its largest shuffle."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return max(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()), default=0)


def run_sql(query: str, snapshot_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    columns = sorted(
        _get_column_types(actual_table),
        key=lambda name: _get_column_types(actual_table)[name] == "double",
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table, columns),
        _sorted_rows(expected_table, columns),
        strict=True,
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\nfound    {actual_row}\nexpected {expected_row}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def normalize_column(name: str) -> list:
        column = table[name]
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us")).cast(pa.int64()).to_pylist()
        if name == "record_value":
            return [
                json.dumps(json.loads(text), sort_keys=True)
                for text in column.to_pylist()
            ]
        return column.to_pylist()

    return sorted(zip(*map(normalize_column, columns), strict=True), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12)
    return left == right
