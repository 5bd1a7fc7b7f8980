"""Tests for publishing, reading, exporting and importing tables. All personal data is synthetic."""

import csv
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from loanbook.audits.jobs import table_overview
from loanbook.sources.book import Book
from loanbook.sources.schemas import USER_DETAILS, SchemaError
from loanbook.sources.store import ConflictError, Store
from loanbook.workspace import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from tests.helpers import (
    at,
    make_dataframe,
    collect_rows,
    settings,
    stopped_while_writing,
    write_book,
)


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string").coalesce(1)


def test_release_publishes_tables_atomically(spark, tmp_path):
    old_df = make_key_value_df(spark, (1, "old"))
    new_df = make_key_value_df(spark, (1, "new"))
    Store(spark, tmp_path).publish("run", {"a": old_df, "b": old_df})
    with stopped_while_writing("b"):
        Store(spark, tmp_path).publish("run", {"a": new_df, "b": new_df})
    assert [collect_rows(Store(spark, tmp_path).read(name)) for name in "ab"] == [
        [(1, "old")]
    ] * 2
    Store(spark, tmp_path).publish("run", {"a": new_df, "b": new_df})
    assert [collect_rows(Store(spark, tmp_path).read(name)) for name in "ab"] == [
        [(1, "new")]
    ] * 2


def test_concurrent_write_to_same_table_raises_conflict(spark, tmp_path):
    slow_writer = Store(spark, tmp_path)
    fast_writer = Store(spark, tmp_path)
    fast_writer.publish("quick", {"a": make_key_value_df(spark, (1, "quick"))})
    slow_writer.publish("unrelated", {"b": make_key_value_df(spark, (1, "slow"))})
    with pytest.raises(ConflictError, match="quick changed"):
        slow_writer.publish("slow", {"a": make_key_value_df(spark, (1, "slow"))})
    assert collect_rows(Store(spark, tmp_path).read("a")) == [(1, "quick")]


def test_added_rows_are_appended_or_merged_by_key(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish("whole", {"t": make_key_value_df(spark, (1, "a"), (2, "a"))})
    for rows in ([(2, "b"), (3, "b")], [(3, None)]):
        with store.release("more") as release:
            release.add("t", make_key_value_df(spark, *rows))
    reopened_store = Store(spark, tmp_path)
    assert reopened_store.read("t").count() == 5
    assert sorted(collect_rows(reopened_store.read("t", "key"))) == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]
    with pytest.raises(FileNotFoundError):
        reopened_store.read("other")


def test_book_provides_snapshot_isolation(spark, tmp_path):
    data_dir = write_book(tmp_path, loans=[{"loan_id": 1, "user_id": 1}])
    snapshot = Book(spark, data_dir)
    new_loans_df = make_dataframe(spark, "loans", [{"loan_id": 2, "user_id": 1}])
    Store(spark, data_dir).publish("change", {"loans": new_loans_df})
    assert collect_rows(snapshot.loans, "loan_id") == [(1,)]
    assert collect_rows(Book(spark, data_dir).loans, "loan_id") == [(2,)]


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = (
        make_dataframe(spark, "borrowers", [])
        .drop("batch")
        .withColumn("credit_limit", F.lit("high"))
    )
    invalid_df.write.parquet(str(tmp_path / "borrowers.parquet"))
    message = "borrowers: column batch is missing; column credit_limit is string, expected bigint"
    with pytest.raises(SchemaError, match=message):
        table_overview(spark, str(tmp_path))


def test_int_ids_are_upcast_to_bigint(spark, tmp_path):
    int_id_df = make_dataframe(spark, "user_details", [{"user_id": 7}]).withColumn(
        "user_id", F.lit(7)
    )
    int_id_df.write.parquet(str(tmp_path / "user_details.parquet"))
    contacts_df = Book(spark, tmp_path, strict=True).user_details
    assert contacts_df.schema == USER_DETAILS.schema and collect_rows(
        contacts_df, "user_id"
    ) == [(7,)]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark)


def test_cluster_requires_configured_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)


@pytest.fixture
def database_url(tmp_path):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM; no server or port is needed."""
    return f"jdbc:derby:memory:{tmp_path.name};create=true"
