"""Ingestion of client and loan CSV files into the loan book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.changes.amendment import BookTransaction
from loanbook.changes.deliveries import (
    CLIENT_DELIVERY,
    LOAN_DELIVERY,
    Delivery,
    quarantined,
)
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.workspace import materialize_as_parquet

LOAD_REPORT_TABLE = "load_report"
FILE = ["table_name", "file_name", "checksum"]


def load_loan_book(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    client_csv_dir: str | None = None,
    loan_csv_dir: str | None = None,
) -> DataFrame:
    """Append incoming clients and loans to the book and return line counts per outcome.

    Clients are loaded first so that their loans pass the foreign key check. The load is
    idempotent: new rows and quarantined lines are published in one release, and existing keys
    are never reloaded. A previously ingested file with the same name and checksum is skipped
    and keeps its original counts.
    """
    transaction = BookTransaction(spark, data_dir, out_dir)
    borrowers, client_report = _load_delivery(
        transaction, CLIENT_DELIVERY, client_csv_dir
    )
    _, loan_report = _load_delivery(transaction, LOAN_DELIVERY, loan_csv_dir, borrowers)
    report = materialize_as_parquet(client_report.unionByName(loan_report))
    transaction.record(LOAD_REPORT_TABLE, report, FILE)
    transaction.publish("load")
    return report.select("table_name", "file_name", "outcome", "line_count")


def _load_delivery(
    transaction: BookTransaction,
    delivery: Delivery,
    csv_dir: str | None,
    clients: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add one delivery to ``transaction`` and return the updated table and per-file line counts."""
    target = transaction.book.read(delivery.table)
    lines = delivery.lines(transaction.book, csv_dir)
    files = lines.groupBy("file_name").agg(
        F.lit(delivery.table.name).alias("table_name"),
        F.sum(F.xxhash64("line").cast("decimal(28,0)")).alias("checksum"),
    )
    reports = []
    if (history := transaction.recall(LOAD_REPORT_TABLE)) is not None:
        reports.append(materialize_as_parquet(history.join(files, FILE, "left_semi")))
        ingested_files = reports[0].select("file_name").distinct()
        lines = lookup_join(
            lines, ingested_files, "file_name", "left_anti", spread_by="line_id"
        )

    classified = delivery.decide(lines, target, clients)
    updated = target.unionByName(delivery.loaded(classified))
    transaction.change(delivery.table, delivery.loaded(classified), whole=updated)
    quarantine_table = f"rejected_{delivery.inbox.name}"
    transaction.record(
        quarantine_table, quarantined(classified), ["file_name", "line_id", "line"]
    )
    counts = classified.groupBy("file_name", "outcome").agg(
        F.count("*").alias("line_count")
    )
    return updated, union_all([counts.join(files, "file_name"), *reports])
