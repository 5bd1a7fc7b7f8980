"""Snapshot reads of the loan book tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import schemas
from loanbook.sources.schemas import Table
from loanbook.sources.store import Store


class Book:
    """A snapshot of the tables under ``data_dir``, each read with its declared schema.

    A table is the Parquet file or directory ``<data_dir>/<name>.parquet``, plus any changes that
    jobs have since published to the same data directory. Each table's files are listed once, so
    all queries on one ``Book`` see the same rows.

    Parquet reads a missing column as nulls. ``strict`` validates the stored schema first, at the
    cost of one small Spark job per table; jobs that republish a table use it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *, strict: bool = False
    ) -> None:
        self.spark = spark
        self.store = Store(spark, data_dir)
        self._strict = strict
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Return the DataFrame for a declared table, opening it on first access."""
        if table.name not in self._opened:
            self._opened[table.name] = self._open(table)
        return self._opened[table.name]

    def refresh(self) -> None:
        """Advance to the latest snapshot, invalidating only tables whose version has changed."""
        versions = {name: self.store.version(name) for name in self._opened}
        self.store.refresh()
        for name, version in versions.items():
            if self.store.version(name) != version:
                del self._opened[name]

    def _open(self, table: Table) -> DataFrame:
        if self.store.has(table.name):
            published = self.store.read(table.name, table.key)
            table.verify(published.schema)
            return published.select(*table.columns)
        path = f"{self.store.root}/{table.name}.parquet"
        if self._strict:
            table.verify(self.spark.read.parquet(path).schema)
        return self.spark.read.schema(table.schema).parquet(path).select(*table.columns)

    @property
    def borrowers(self) -> DataFrame:
        """One row per client."""
        return self.read(schemas.BORROWERS)

    @property
    def loans(self) -> DataFrame:
        """One row per loan, in its current state."""
        return self.read(schemas.LOANS)

    @property
    def user_details(self) -> DataFrame:
        """One contact row per account."""
        return self.read(schemas.USER_DETAILS)

    @property
    def borrower_requests(self) -> DataFrame:
        """Requests to create or update a client. May contain duplicates."""
        return self.read(schemas.BORROWER_REQUESTS)

    @property
    def loan_events(self) -> DataFrame:
        """Disbursement, payment and settlement events. May contain duplicates."""
        return self.read(schemas.LOAN_EVENTS)

    @property
    def staged_loans(self) -> DataFrame:
        """Loan rows staged for merging, with no constraints enforced."""
        return self.read(schemas.STAGED_LOANS)

    @property
    def mail_log(self) -> DataFrame:
        """Reminder delivery attempts. May contain duplicates."""
        return self.read(schemas.MAIL_LOG)
