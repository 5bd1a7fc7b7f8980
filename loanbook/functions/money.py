"""Money arithmetic that is deterministic regardless of partitioning.

Amounts are stored as doubles, whose sums depend on the order of addition. Totals are therefore
kept as decimals, exact to six decimal places, and are cast to double only for output.
A total that overflows (about 30 digits) or is not finite becomes null instead of failing the job.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import to_column
from loanbook.policy import LendingTerms

MILLIONTH = Decimal("0.000001")
SUM_RADIX = 2**32


def to_decimal(amount: Column | str) -> Column:
    """Cast an amount to decimal for running totals and comparisons."""
    return to_column(amount).try_cast("decimal(36,6)")


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts as a decimal, ignoring nulls; return null if there are no non-null values.

    Each amount is split into three integers that are summed separately: multiples of
    ``SUM_RADIX``, remaining whole units and millionths. None of these sums overflows, and this is
    several times faster than casting every row to decimal.
    """
    amount = to_column(amount)
    quotient = F.rint(amount / SUM_RADIX)
    remainder = F.nanvl(amount - quotient * SUM_RADIX, F.lit(0.0))
    units = remainder.cast("long")
    millionths = F.rint((remainder - units) * 1e6).cast("long")
    high_order_sum = F.sum(quotient).try_cast("decimal(20,0)") * Decimal(SUM_RADIX)
    return high_order_sum + (F.sum(units) + F.sum(millionths) * MILLIONTH)


def sum_or_zero(amount: Column | str) -> Column:
    """Return :func:`exact_sum`, or 0 if the sum is null."""
    return zero_if_null(exact_sum(amount))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Return the :func:`exact_sum` of rows matching ``condition``; other rows contribute 0."""
    return exact_sum(F.when(condition, to_column(amount)).otherwise(0.0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_two_places(value: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero, and return a double.

    The value is first cast to ten decimal places to absorb floating-point error, so that
    0.57499999999999996, for example, is rounded as 0.575.
    """
    rounded = F.round(to_column(value).try_cast("decimal(38,10)"), 2)
    return F.coalesce(rounded.cast("double"), to_column(value).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null for a null operand or a zero divisor."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the :func:`ratio` as a percentage; null for a null operand or a zero divisor."""
    return ratio(to_column(numerator).cast("double") * 100, denominator)


def format_money(amount: Column | str) -> Column:
    """Format an amount with two decimal places and no exponent or thousands separators."""
    return to_column(amount).try_cast("decimal(38,2)").cast("string")


def outstanding_balance() -> Column:
    """Return a loan's amount due minus its amount paid, treating nulls as 0."""
    return zero_if_null("due_amount") - zero_if_null("amount_paid")


def term_interest_fraction(annual_rate: Column | str, terms: LendingTerms) -> Column:
    """Return full-term interest as a fraction of the principal, given an annual rate in percent."""
    rate_fraction = to_column(annual_rate) / 100
    years = terms.term_days / terms.days_in_year
    return (
        F.expm1(F.log1p(rate_fraction) * years)
        if terms.compound_interest
        else rate_fraction * years
    )
