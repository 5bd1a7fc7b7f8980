"""Helpers for building small loan book datasets and comparing results with DuckDB."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import loanbook
from loanbook.sources import schemas
from loanbook.sources.store import DELTA_SUFFIX, Release

TABLES = {t.name: t for t in vars(schemas).values() if isinstance(t, schemas.Table)}
SQL_FILES = {
    file.stem: file for file in sorted(Path(loanbook.__path__[0]).glob("*/sql/*.sql"))
}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DST_TIME_ZONE = {"spark.sql.session.timeZone": "America/New_York"}

SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}

at = datetime.fromisoformat

# The business date of the sample datasets.
AS_OF = at("2024-01-25")


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name].schema))


def make_dataframe(
    spark: SparkSession, name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].schema)


def append_parquet_file(
    data_dir: Path | str, name: str, rows: Sequence[Mapping]
) -> None:
    """Append ``rows`` to table ``name`` in ``data_dir`` as a single Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    temp_path = table_dir / ".arriving"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(path)


def write_book(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a loan book dataset with the given rows; omitted tables are written empty."""
    for name in TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    # Import locally: streaming callbacks keep this module alive until exit, so a module-level
    # import would make DuckDB report a leak.
    import duckdb

    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"create view {name} as select * from '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def write_book_as_of(data_dir: str, as_of: datetime, out_dir: Path) -> str:
    """Write a point-in-time snapshot of the borrowers, loans and loan events tables."""
    queries = {
        "borrowers": """
            select * replace (if(denied_at > $then, 'approved', status) as status)
            from borrowers where created_at < $then
        """,
        "loans": """
            select * replace (
                case when paid_at <= $then then 'paid' when due_at <= $then then 'default'
                    else 'ongoing' end as status,
                if(paid_at <= $then, paid_at, null) as paid_at,
                if(paid_at <= $then, amount_paid, 0) as amount_paid
            )
            from loans where created_at < $then
        """,
        "loan_events": "select * from loan_events where recorded_at < $then",
    }
    with connect_duckdb(data_dir) as connection:
        for name, query in queries.items():
            snapshot = connection.sql(query, params={"then": as_of})
            snapshot.write_parquet(f"{out_dir}/{name}.parquet")
    return str(out_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_while_writing(table: str, label: str = "") -> Iterator[None]:
    """Inject a crash right after ``table`` is written and assert that the job fails.

    Only releases whose label contains ``label`` are affected.
    """
    original_replace = Release.replace

    def write_and_crash(release: Release, name: str, df: DataFrame) -> DataFrame:
        written_df = original_replace(release, name, df)
        if name.removesuffix(DELTA_SUFFIX) == table and label in release.label:
            raise SimulatedCrash("stopped midway")
        return written_df

    with (
        mock.patch.object(Release, "replace", write_and_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped midway"
        ),
    ):
        yield


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
        return left == right

    pairs = zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    )
    for left, right in pairs:
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, job: str, data_dir: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of the job's reference SQL query."""
    assert_matches(df, SQL_FILES[job].read_text(encoding="utf-8"), data_dir)


def assert_matches(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of a DuckDB query on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True)), df.dtypes
        assert_same_rows(collect_rows(df), expected.fetchall())
