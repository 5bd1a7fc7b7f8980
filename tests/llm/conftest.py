"""Shared fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from loanbook.workspace import materialize_as_parquet
from tests.helpers import settings
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture(autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge cases: nulls in every column, blank and very long texts, duplicates, name collisions."""
    return materialize_as_parquet(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return materialize_as_parquet(make_documents(spark, []))
