"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import physical_plan

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMN_NAMES = """
    row digest doc repeats first bucket key rank size found place fingerprint occurrence origin
    score shard removed replaced notices prefix_tokens
""".split()


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ne su ra ti vo pe du"
) -> str:
    """Generate random pseudo-words, with a period after every eighth word."""
    choose = random.Random(seed).choices
    parts = syllables.split()
    return " ".join(
        "".join(choose(parts, k=4)) + "." * (n % 8 == 7) for n in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``SCHEMA``, padding omitted trailing columns with nulls."""
    return spark.createDataFrame([(*row, None, None)[:4] for row in rows], SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with operator columns, a dotted column name and a map column."""
    extra_columns = {
        name: F.lit(f"own {name}") for name in [*CLASHING_COLUMN_NAMES, "with.dot"]
    }
    return docs.withColumns(extra_columns).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )


def assert_extra_columns_preserved(df: DataFrame, *output_columns: str) -> None:
    """Assert that the clashing columns are unchanged, except for ``output_columns``."""
    assert len(set(df.columns)) == len(df.columns)
    names = [
        name
        for name in [*CLASHING_COLUMN_NAMES, "with.dot"]
        if name not in output_columns
    ]
    actual = df.select(*(f"`{name}`" for name in names)).distinct().collect()
    assert [tuple(row) for row in actual] == [tuple(f"own {name}" for name in names)]


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no operator in the physical plan runs Python code."""
    plan = physical_plan(df)
    assert not [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]


LONG_TEXT = generate_text(40_000, seed=99)
EDGE_CASE_ROWS = [
    (1, generate_text(60, 1), "xx", "web"),
    (1, generate_text(60, 1), "xx", "web"),
    (1, generate_text(60, 2), "xx", "web"),
    (2, None, "xx", "web"),
    (3, "", None, "books"),
    (4, " \t\n ", "xx", None),
    (5, LONG_TEXT, "xx", "books"),
    (6, "z" * 50_000, None, None),
    (7, "🙂 \x00 123", None, "web"),
    (None, generate_text(60, 3), "xx", None),
    (None, None, None, None),
]
