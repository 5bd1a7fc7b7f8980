"""Column expression helpers for operators built on Spark's array functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, even if it is used in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build a nested array literal with a single call to Spark rather than one per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})


def sanitise_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))
