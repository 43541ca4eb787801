"""Exact monetary totals over floating-point columns.

Each amount is rounded half up to six decimals, and the exact sum is floored to cents:
0.29 stays 0.29, 1.999 gives 1.99 and -0.001 gives -0.01. Flooring a floating-point sum instead
would make the last cent depend on summation order.

Casting every amount to a decimal is also exact, but slow. Instead, each amount is split into two
integers, the nearest whole cents and a remainder in micros (millionths), so only the rare amounts
with fractional cents need a decimal cast. Integer sums can be merged in any order, across tasks,
files or micro-batches. Totals can reach about 9e16; null, NaN and infinite amounts are skipped.

A double cannot represent amounts of ``LARGE_AMOUNT_THRESHOLD`` or more with cent precision. These are
summed separately in floating point, so an outlier neither fails a report nor reduces the precision of
the other amounts: once a refund offsets it, the total is exact again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import finite_or_null, quoted

MICROS_PER_CENT = 10_000
LARGE_AMOUNT_THRESHOLD = 2**53 // 100


def money_parts(column: str) -> tuple[str, str, str]:
    """Build SQL for the terms to sum: whole cents and remainder micros below the threshold, and large amounts."""
    amount = f"double({quoted(column)})"
    is_below_threshold = f"abs({amount}) < {LARGE_AMOUNT_THRESHOLD}"
    cents = f"bigint(rint(IF({is_below_threshold}, {amount}, NULL) * 100))"
    exact_micros = f"CAST({amount} AS DECIMAL(24, 6)) * 1000000"
    remainder = f"bigint({exact_micros} - {cents} * {MICROS_PER_CENT}BD)"
    return (
        cents,
        f"IF({cents} / 100 != {amount}, {remainder}, 0L)",
        f"IF({is_below_threshold}, NULL, {finite_or_null(amount)})",
    )


def floored_total(
    cents: str, micros: str, large_total: str, in_cents: bool = False
) -> str:
    """Build SQL that combines the three sums of :func:`money_parts` into a total, floored to cents."""
    divisor = 1 if in_cents else 100
    exact_total = f"({cents} + ({micros} - pmod({micros}, {MICROS_PER_CENT})) div {MICROS_PER_CENT}) / {divisor}"
    return f"IF({large_total} IS NULL, {exact_total}, {large_total} * {100 // divisor} + coalesce({exact_total}, 0))"


def sum_in_cents(column: str) -> Column:
    """Sum a monetary column, returning a whole number of cents."""
    return F.expr(floored_total(*_sum_money_parts(column), in_cents=True))


def sum_floor_cents(column: str) -> Column:
    """Sum a monetary column and floor to cents, returning null if it has no finite amounts."""
    return F.expr(floored_total(*_sum_money_parts(column)))


def _sum_money_parts(column: str) -> list[str]:
    return [f"sum({part})" for part in money_parts(column)]
