"""Statistics that return null when undefined, instead of raising or returning numerical noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, log, stddev_pop, try_divide, when

# Relative differences below this threshold are treated as floating-point error.
RELATIVE_TOLERANCE = 1e-12


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``ln(numerator / denominator)``, or null unless both are positive."""
    return when((numerator > 0) & (denominator > 0), log(numerator / denominator))


def has_variance(value: Column) -> Column:
    """Return an aggregate that checks whether values differ by more than floating-point error."""
    return F.max(value) - F.min(value) > F.max(F.abs(value)) * RELATIVE_TOLERANCE


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range [``lower``, ``upper``], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance(x) & has_variance(y), clamp(coefficient, -1.0, 1.0))
