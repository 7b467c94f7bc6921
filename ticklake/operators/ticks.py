"""Parse, validate and deduplicate bronze trades and quotes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    struct,
    substring_index,
    try_subtract,
    when,
)

from ticklake import schemas
from ticklake.functions import epoch
from ticklake.functions.json_text import JsonObject
from ticklake.functions.text import normalize_symbol
from ticklake.operators.rows import latest_per_key, with_json_fields

ARRIVAL_COLUMNS = tuple(schemas.ARRIVAL.names)

# Rejection codes stored in the quarantine tables.
PARSING_ERROR = "PARSING_ERROR"
BAD_PRICE = "INVALID_PRICE_NON_POSITIVE"
BAD_QUANTITY = "INVALID_QUANTITY_NON_POSITIVE"
BAD_TIMESTAMP = "INVALID_TIMESTAMP_NON_POSITIVE"
BAD_BID_OR_ASK = "INVALID_BID_ASK_PRICE_NEGATIVE"

# Rejection reasons mapped to their SQL conditions. The first matching rule applies.
_TRADE_RULES = {
    f"{PARSING_ERROR}: not a JSON object": "_is_malformed",
    f"{PARSING_ERROR}: s": "symbol IS NULL",
    f"{PARSING_ERROR}: t": "trade_id IS NULL",
    f"{PARSING_ERROR}: p": "price IS NULL",
    f"{PARSING_ERROR}: q": "quantity IS NULL",
    f"{PARSING_ERROR}: T": f"trade_timestamp IS NULL OR trade_timestamp >= {epoch.YEAR_10000_MILLIS}",
    BAD_PRICE: "price <= 0",
    BAD_QUANTITY: "quantity <= 0",
    BAD_TIMESTAMP: "trade_timestamp <= 0",
}
_QUOTE_RULES = {
    f"{PARSING_ERROR}: not a JSON object": "_is_malformed",
    f"{PARSING_ERROR}: s": "symbol IS NULL",
    f"{PARSING_ERROR}: u": "update_id IS NULL",
    f"{PARSING_ERROR}: b": "best_bid_price IS NULL",
    f"{PARSING_ERROR}: a": "best_ask_price IS NULL",
    BAD_BID_OR_ASK: "best_bid_price < 0 OR best_ask_price < 0",
    f"{PARSING_ERROR}: B": "best_bid_qty IS NULL",
    f"{PARSING_ERROR}: A": "best_ask_qty IS NULL",
}

_TRADE_PAYLOAD = JsonObject("raw_json", ["s", "t", "p", "q", "T", "m"])
_QUOTE_PAYLOAD = JsonObject(
    "raw_json", ["s", "u", "b", "B", "a", "A"], typed_keys=["E", "T"]
)
_TIMESTAMP_PAYLOAD = JsonObject("raw_json", typed_keys=["E", "T"])


def check_trades(bronze: DataFrame) -> DataFrame:
    """Parse and validate bronze trades. Valid rows have a null ``rejection_code``."""
    fields = {
        "trade_id": _TRADE_PAYLOAD.integer("t"),
        "price": _TRADE_PAYLOAD.amount("p", if_absent="0"),
        "quantity": _TRADE_PAYLOAD.amount("q", if_absent="0"),
        "trade_timestamp": _TRADE_PAYLOAD.integer("T", if_absent="ingestion_timestamp"),
        "is_buyer_maker": _TRADE_PAYLOAD.flag("m"),
    }
    return _parse_and_validate(bronze, _TRADE_PAYLOAD, fields, _TRADE_RULES)


def check_quotes(bronze: DataFrame) -> DataFrame:
    """Parse and validate bronze quotes. Valid rows have a null ``rejection_code``.

    Zero prices, crossed books and negative sizes are valid; the silver quality checks report them.
    """
    fields = {
        "update_id": _QUOTE_PAYLOAD.integer("u", if_absent="0"),
        "best_bid_price": _QUOTE_PAYLOAD.amount("b", if_absent="0"),
        "best_bid_qty": _QUOTE_PAYLOAD.amount("B", if_absent="0"),
        "best_ask_price": _QUOTE_PAYLOAD.amount("a", if_absent="0"),
        "best_ask_qty": _QUOTE_PAYLOAD.amount("A", if_absent="0"),
        "quote_timestamp": coalesce(
            _QUOTE_PAYLOAD.first_integer("E", "T"), "ingestion_timestamp"
        ),
    }
    validated = _parse_and_validate(bronze, _QUOTE_PAYLOAD, fields, _QUOTE_RULES)
    return validated.withColumn("spread", F.expr("best_ask_price - best_bid_price"))


def _parse_and_validate(
    bronze: DataFrame,
    payload: JsonObject,
    fields: dict[str, Column],
    rules: dict[str, str],
) -> DataFrame:
    """Extract ``fields`` from the payload and tag each row with the first rule it violates.

    ``symbol`` is read from the payload; the original column is renamed to ``bronze_symbol``.
    """
    fields = fields | {
        "_is_malformed": payload.is_malformed(),
        "symbol": when(
            payload.is_string_or_absent("s"), normalize_symbol(payload.text("s"))
        ),
    }
    source = bronze.withColumnRenamed("symbol", "bronze_symbol")
    # Use a generator so that each field is cast once, even if several rules reference it.
    typed_fields = inline(
        array(struct(*(expr.alias(name) for name, expr in fields.items())))
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return (
        with_json_fields(source, payload)
        .select("*", typed_fields)
        .withColumn("rejection_reason", F.expr(f"CASE {when_clauses} END"))
        .withColumn("rejection_code", substring_index("rejection_reason", ":", 1))
        .drop(payload.column, "_is_malformed")
    )


@dataclass(frozen=True)
class TickKind:
    """Bronze-to-silver configuration for a tick type (trades or quotes)."""

    name: str
    id_column: str
    time_column: str
    check: Callable[[DataFrame], DataFrame]
    usd_prices: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """The composite key, as IDs are only unique within a symbol.

        The ID comes first because sorting is fastest on a high-cardinality numeric column.
        """
        return [self.id_column, "symbol"]

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.name}"


TRADES = TickKind("trades", "trade_id", "trade_timestamp", check_trades, ("price",))
QUOTES = TickKind(
    "book_ticker",
    "update_id",
    "quote_timestamp",
    check_quotes,
    ("best_bid_price", "best_ask_price", "spread"),
)
KINDS = (TRADES, QUOTES)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, dropping the raw and rejection columns."""
    return validated.filter(isnull("rejection_reason")).drop(
        "raw_json", "topic", "bronze_symbol", "rejection_reason", "rejection_code"
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return rows that failed validation."""
    return validated.filter(isnotnull("rejection_reason"))


def deduplicate(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last row to arrive for each key, so that corrections replace earlier records."""
    return latest_per_key(ticks, keys, ARRIVAL_COLUMNS)


def get_latest_valid_ticks(kind: TickKind, bronze: DataFrame) -> DataFrame:
    """Return the latest valid bronze tick for each symbol and ID."""
    return deduplicate(filter_valid(kind.check(bronze)), kind.keys)


def deduplicate_with_counts(
    kind: TickKind, validated: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest valid row per key and each distinct rejected row, with a ``copies`` count.

    Silver and quarantine share one pass and one shuffle, so payloads are parsed only once.
    ``keys`` defaults to symbol and ID.
    """
    is_rejected = isnotnull("rejection_reason")
    pruned = validated.drop("topic", "bronze_symbol").withColumns(
        {
            "raw_json": when(is_rejected, col("raw_json")),
            "_reject": when(is_rejected, struct(*ARRIVAL_COLUMNS, "raw_json")),
        }
    )
    dedup_keys = [*(keys or kind.keys), "_reject"]
    return latest_per_key(pruned, dedup_keys, ARRIVAL_COLUMNS, copies=count("*")).drop(
        "_reject"
    )


def count_key_collisions(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` and count the rows and distinct symbols that share each key."""
    keys_with_symbol = list(dict.fromkeys([*keys, "symbol"]))
    per_symbol = latest_per_key(
        trades, keys_with_symbol, ARRIVAL_COLUMNS, _copies=count("*")
    )
    return latest_per_key(
        per_symbol,
        keys,
        ARRIVAL_COLUMNS,
        copy_count=F.sum("_copies"),
        symbol_count=count("*"),
    ).drop("_copies")


def with_latency(bronze: DataFrame) -> DataFrame:
    """Add event-to-ingestion ``latency_ms``, or null if the payload has no timestamp."""
    latency = try_subtract(
        "ingestion_timestamp", _TIMESTAMP_PAYLOAD.first_integer("E", "T")
    )
    return (
        with_json_fields(bronze, _TIMESTAMP_PAYLOAD)
        .withColumn("latency_ms", latency)
        .drop(_TIMESTAMP_PAYLOAD.column)
    )
