"""Arithmetic that is safe under ANSI mode and with NaN or infinite input."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import ColumnOrName, column, quoted


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, or null for null. Spark orders NaN above infinity."""
    return F.abs(column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 when the denominator is 0, even if the numerator is null."""
    divisor = column(denominator)
    return F.when(divisor == 0, 0.0).otherwise(column(numerator) / divisor)


def round_half_even(value: ColumnOrName, digits: int = 2) -> Column:
    """Round half to even as NumPy does: scale, round to an integer, then scale back.

    Spark's ``bround`` uses the decimal representation instead, rounding 1.015 to 1.02, not 1.01.
    """
    scale = 10.0**digits
    return F.rint(column(value) * scale) / scale


def weighted_measure(
    base: ColumnOrName,
    factors: Sequence[ColumnOrName],
    addends: Sequence[ColumnOrName],
    digits: int = 2,
) -> Column:
    """Multiply ``base`` by the factors, add the addends (left to right) and round to ``digits``."""
    product = reduce(operator.mul, map(column, factors), column(base))
    return round_half_even(reduce(operator.add, map(column, addends), product), digits)


def fixed_width_bin(value: ColumnOrName, width: float, origin: float = 0.0) -> Column:
    """Return the value's bin index, where each bin starts at ``origin + index * width``."""
    return F.floor((column(value).cast("double") - origin) / width)


def equal_width_bin(
    value: ColumnOrName, low: Column | float, high: Column | float, bins: Column | int
) -> Column:
    """Return the 0-based equal-width bin index over ``[low, high]``. The last bin is closed."""
    offset = column(value).cast("double") - low
    span = F.lit(high) - low
    index = F.when(
        span > 0, F.least(F.floor(offset * bins / span), F.lit(bins) - 1)
    ).otherwise(0)
    return F.when(offset.isNotNull(), index).cast("int")


def build_parse_sql(sql_expr: str, data_type: str) -> str:
    """Build SQL that parses ``sql_expr`` as ``data_type``, returning null on failure.

    Unlike a cast, it accepts ``2.0`` as an integer and rejects Java's ``12f`` and ``0x1p3`` forms.
    """
    cast = f"try_cast({sql_expr} AS {data_type})"
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        decimal = f"try_cast({sql_expr} AS decimal(38, 18))"
        return f"coalesce({cast}, if({decimal} % 1 = 0, try_cast({decimal} AS {data_type}), NULL))"
    if data_type in ("float", "double"):
        return f"if({sql_expr} RLIKE '[xX]|[0-9.][dDfF]', NULL, {cast})"
    return cast


def double_literal(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def linear_combination(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return ``intercept`` plus the weighted sum of the named columns."""
    # Parse a single SQL string, since the Column API would need several JVM calls per term.
    terms = (
        f"{quoted(name)} * {double_literal(weight)}" for name, weight in weights.items()
    )
    return F.expr(" + ".join([double_literal(intercept), *terms]))
