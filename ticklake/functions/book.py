"""Top-of-book metrics computed from the best bid and ask columns of a silver quote."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

BASIS_POINTS = 10_000


def is_tradable() -> Column:
    """Return whether the bid and ask are both positive and the book is not crossed."""
    return expr("best_bid_price > 0 AND best_ask_price >= best_bid_price")


def is_crossed() -> Column:
    """Return whether the ask is positive and the bid exceeds it."""
    return expr("best_ask_price > 0 AND best_bid_price > best_ask_price")


def mid_price() -> Column:
    """Return the midpoint of the best bid and ask."""
    return expr("(best_bid_price + best_ask_price) / 2")


def relative_spread() -> Column:
    """Return the spread in basis points of the mid price, or null if the quote is not tradable."""
    return when(is_tradable(), BASIS_POINTS * col("spread") / mid_price())
