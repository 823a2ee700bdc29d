"""Column expressions for loan delinquency and default status."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    ceil,
    coalesce,
    datediff,
    least,
    lit,
    try_divide,
    when,
    year,
)

AMOUNT_DECIMAL_TYPE = "decimal(38, 18)"

MAX_INT = 2**31 - 1

# The Gregorian calendar repeats every 400 years.
MONTHS_PER_CYCLE, DAYS_PER_CYCLE = 4_800, 146_097


def installments_missed(overdue: Column, due: Column) -> Column:
    """Return the overdue amount divided by the installment, rounded up; 0 if either is 0 or null.

    Both amounts are numeric strings. They are divided as decimals because floating-point error
    can push an exact multiple slightly too high and overcount by one installment. Only amounts
    that do not fit the decimal type fall back to floating point.

    The result is clamped to +/-`MAX_INT` to avoid integer overflow.
    """
    estimate = try_divide(overdue.cast("double"), due.cast("double"))
    dividend = overdue.try_cast(AMOUNT_DECIMAL_TYPE)
    divisor = due.try_cast(AMOUNT_DECIMAL_TYPE)
    has_remainder = (estimate > 0) & (dividend % divisor != 0)
    exact = when(
        divisor != 0,
        call_function("div", dividend, divisor) + has_remainder.cast("int"),
    )
    return (
        when(estimate.isNull() | (estimate == 0), 0)
        .when(estimate >= MAX_INT, MAX_INT)
        .when(estimate <= -MAX_INT, -MAX_INT)
        .otherwise(coalesce(exact, ceil(estimate)))
        .cast("int")
    )


def first_missed_date(month: Column, n_missed: Column) -> Column:
    """Return the due date of the oldest unpaid installment; null if none or before year 1."""
    months_since_year_one = (year(month) - 1) * 12 + F.month(month) - 1
    return when(
        n_missed.between(1, months_since_year_one), add_months(month, -n_missed)
    )


def days_past_due(month: Column, n_missed: Column, overdue: Column) -> Column:
    """Return calendar days since the first missed installment, capped at `MAX_INT`.

    The result is 0 if nothing is overdue, and null if an amount is overdue but no installment
    counts as missed.
    """
    cycles = call_function("div", n_missed, lit(MONTHS_PER_CYCLE))
    remaining_days = datediff(month, add_months(month, -(n_missed % MONTHS_PER_CYCLE)))
    days = least(cycles * DAYS_PER_CYCLE + remaining_days, lit(MAX_INT)).cast("int")
    return when(overdue > 0, when(n_missed > 0, days)).otherwise(0)


def is_past_due(dpd: Column, threshold_days: Column | int) -> Column:
    """Return whether a loan is at least `threshold_days` past due; false if `dpd` is null."""
    return coalesce(dpd >= threshold_days, lit(False))
