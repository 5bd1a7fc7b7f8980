"""Calendar arithmetic on wall-clock (``timestamp_ntz``) timestamps.

These helpers are independent of the session time zone. They avoid ``timestamp_diff`` and
``date_trunc``, which convert to a zoned timestamp and can be an hour off near DST transitions.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import any_of, to_column

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: date) -> Column:
    """Return a ``timestamp_ntz`` literal; a plain date is interpreted as midnight."""
    return F.expr(f"timestamp_ntz '{timestamp.isoformat()}'")


def days(num_days: Column | int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour days from ``start`` to ``end``, truncating toward zero."""
    return (to_column(end) - to_column(start)).cast("interval day").cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def in_any_range(col_name: str, ranges: Iterable[tuple[date, date]]) -> Column:
    """Check whether a timestamp is in any half-open range. Supports Parquet predicate pushdown."""
    merged: list[list[date]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    timestamp = F.col(col_name)
    return any_of(
        (timestamp >= timestamp_literal(start)) & (timestamp < timestamp_literal(end))
        for start, end in merged
    )


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return to_column(timestamp).cast("date")


def just_before(timestamp: Column | str) -> Column:
    """Subtract one microsecond, the smallest representable step, from ``timestamp``."""
    return to_column(timestamp) - F.expr("interval 1 microsecond")


def closing_day(timestamp: Column | str) -> Column:
    """Return the date of the first midnight at or after ``timestamp``."""
    return F.date_add(day_of(just_before(timestamp)), 1)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(day_of(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return an absolute month index; consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_from_number(number: Column | str) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    number = to_column(number)
    return F.make_date(
        (number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)
    )


def issue_year() -> Column:
    """Return a loan's issue year as the ``years`` grouping column."""
    return F.year("created_at").alias("years")


def issue_month() -> Column:
    """Return a loan's issue month as the ``months`` grouping column."""
    return F.month("created_at").alias("months")


def month_label() -> Column:
    """Format the ``years`` and ``months`` columns as ``MM-YYYY``."""
    return F.format_string("%02d-%04d", "months", "years").alias("month_label")


def first_of_month(base_date: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``base_date``."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + offset, 12)
    return date(year, month + 1, 1)
