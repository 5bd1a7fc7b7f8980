"""General-purpose column helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_one_of(col_name: str, *values: str) -> Column:
    """Null-safe ``isin``: return false for a null value, so the result can be negated."""
    return F.col(col_name).isNotNull() & F.col(col_name).isin(*values)


def has_status(*statuses: str) -> Column:
    """Check whether the row's ``status`` exactly matches one of ``statuses``."""
    return is_one_of("status", *statuses)


def has_kind(*kinds: str) -> Column:
    """Check whether the event's ``kind`` exactly matches one of ``kinds``."""
    return is_one_of("kind", *kinds)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; return false if there are none."""
    operands = list(conditions) or [F.lit(False)]
    # Build a balanced expression tree; a long OR chain would overflow the optimiser's stack.
    while len(operands) > 1:
        operands = [*operands[2:], operands[0] | operands[1]]
    return operands[0]


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in rules.items()],
        F.lit(otherwise)
    )


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array with the label of every rule whose condition is true."""
    label_arrays = [
        F.when(condition, F.lit([label])).otherwise(F.array())
        for label, condition in rules.items()
    ]
    return F.concat(*label_arrays)


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements that are at most ``value`` in an ascending array of size ``length``.

    Uses binary search, so it scales to arrays with tens of thousands of elements.
    """
    steps = [2**power for power in reversed(range(length.bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            index = acc + step
            return F.when(
                F.try_element_at(sorted_array, index) <= target, index
            ).otherwise(acc)

        return F.aggregate(F.lit(steps), F.lit(0), advance)

    # Wrap the value in an array so it is evaluated once, rather than at every step.
    return F.transform(F.array(value), binary_search)[0]
