"""Money arithmetic that is exact to the cent and independent of row order.

Summing doubles gives results that depend on partitioning, and 0.75 * 20.06 is
15.044999999999998 as a double where an accountant expects 15.05. So each amount is rounded to
8 decimals, the amounts are summed exactly, and the sum is rounded once, half away from zero.
A double is rounded from its decimal string representation, matching a cast to decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_DECIMAL_TYPE = "decimal(29,8)"

_SCALE_FACTOR = 10**8
_LIMB_BITS = 20
_LIMB_BASE = 1 << _LIMB_BITS
# Upper bound on the relative error between a scaled double and its scaled decimal representation.
_SCALING_ERROR = 2.0**-50
_MAX_PRECISION = 38
_MAX_FACTOR_TYPE = "decimal(18,10)"


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def entry_cost() -> Column:
    """Return the cost of a time entry, or null if it is not finite."""
    return finite_or_null(F.col("hours") * F.col("cost_rate"))


def entry_billing() -> Column:
    """Return a time entry's billing amount, ignoring its billable flag; null if not finite."""
    return finite_or_null(F.col("hours") * F.col("billable_rate"))


def exact_sum(amount: Column | str) -> Column:
    """Sum finite amounts, each rounded to 8 decimals, into a decimal; null if there are none.

    Summing a wide decimal allocates objects for every row and is several times slower than the
    scan that feeds it. Instead each amount is scaled to an integer in units of 1e-8 and split
    into three limbs, which are summed as longs and recombined once per group. The two low
    limbs have 20 bits, so a group may hold 2**43 rows. An amount of 1e20 or a sum of 1e21
    overflows, which fails the query in Spark's default ANSI mode.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return _combine_limbs(*map(F.sum, _split_into_limbs(amount)))


def decimal_product_sum(factors: dict[str, DecimalType]) -> Column:
    """Sum the product of two decimal columns without rounding.

    Spark would round a product of very wide types, so those are narrowed to 8 integer digits and
    10 fractional digits. A value that does not fit fails the query rather than losing precision.
    """
    fits_precision = sum(dtype.precision for dtype in factors.values()) < _MAX_PRECISION
    first, second = (
        F.col(name) if fits_precision else _narrow_decimal(name) for name in factors
    )
    return F.sum(first * second)


def exact_multiple(amount: Column, count: Column) -> Column:
    """Return the equivalent of ``exact_sum`` over ``count`` rows of the same amount."""
    return _combine_limbs(*(limb * count for limb in _split_into_limbs(amount)))


def round_to_cents(total: Column | str) -> Column:
    """Round a decimal to two places, half away from zero."""
    return F.round(total, 2)


def as_money(total: Column | str) -> Column:
    """Round a decimal to cents and cast it to double for reports and syncs. Preserves nulls."""
    return round_to_cents(total).cast("double")


def money_columns(*names: str) -> dict[str, Column]:
    """Map each column name to its ``as_money`` expression, for ``DataFrame.withColumns``."""
    return {name: as_money(name) for name in names}


def _narrow_decimal(name: str) -> Column:
    narrowed = F.col(name).try_cast(_MAX_FACTOR_TYPE)
    precision_error = F.raise_error(
        f"a value of {name} does not fit {_MAX_FACTOR_TYPE}"
    )
    return F.when(narrowed.eqNullSafe(F.col(name)), narrowed).otherwise(precision_error)


def _split_into_limbs(amount: Column) -> tuple[Column, Column, Column]:
    """Scale an amount to an integer and split it into high, middle and low limbs.

    Rounds with doubles, falling back to decimals when floating-point error could reach a tie.
    """
    units = amount * float(_SCALE_FACTOR)
    use_fast_path = 0.5 - F.abs(units - F.rint(units)) > F.abs(units) * _SCALING_ERROR
    long_units = F.rint(units).cast("long")
    decimal_units = amount.cast("decimal(28,8)") * F.lit(Decimal(_SCALE_FACTOR))
    high = F.when(use_fast_path, F.shiftright(long_units, 2 * _LIMB_BITS)).otherwise(
        F.call_function("div", decimal_units, F.lit(_LIMB_BASE**2))
    )
    remainder = F.when(
        use_fast_path, long_units.bitwiseAND(_LIMB_BASE**2 - 1)
    ).otherwise((decimal_units % _LIMB_BASE**2).cast("long"))
    return (
        high,
        F.shiftright(remainder, _LIMB_BITS),
        remainder.bitwiseAND(_LIMB_BASE - 1),
    )


def _combine_limbs(high: Column, middle: Column, low: Column) -> Column:
    units = (
        high.cast("decimal(19,0)") * _LIMB_BASE**2
        + middle.cast("decimal(19,0)") * _LIMB_BASE
        + low
    )
    return (units.cast("decimal(29,0)") * F.lit(1 / Decimal(_SCALE_FACTOR))).cast(
        EXACT_DECIMAL_TYPE
    )
