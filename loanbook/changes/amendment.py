"""Transactions that publish a job's changes to the loan book in a single commit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.keyed import upsert
from loanbook.parallel import run_in_parallel
from loanbook.sources.book import Book
from loanbook.sources.files import FileSystem
from loanbook.sources.schemas import Table
from loanbook.sources.store import Release, Store


class BookTransaction:
    """Reads the book in ``data_dir`` and buffers writes for a single release to ``out_dir``.

    If both are the same directory, the book is updated in place and only changed rows are written.
    Otherwise the changed tables are written in full, so that the output is self-contained.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None) -> None:
        self.book = Book(spark, data_dir, strict=True)
        target = out_dir and FileSystem(spark, str(out_dir)).location
        self.in_place = target == self.book.store.files.location
        self.store = self.book.store if self.in_place else Store(spark, out_dir)
        self._writes: list[tuple] = []

    def recall(self, name: str, key: str | None = None) -> DataFrame | None:
        """Read the table ``name`` written by earlier jobs, or return None if it does not exist."""
        return self.book.store.read(name, key) if self.book.store.has(name) else None

    def change(
        self, table: Table, updates: DataFrame, whole: DataFrame | None = None
    ) -> None:
        """Queue an upsert of ``updates`` into a book table.

        Pass the fully merged table as ``whole`` if it can be computed more cheaply than by a join.
        """
        if whole is None:
            whole = upsert(self.book.read(table), updates, table.key)
        if not self.in_place:
            self.replace(table.name, whole)
        elif self.store.needs_compaction(table.name):
            # Range-partition by creation time so that time filters can skip most files.
            self.replace(table.name, whole.repartitionByRange("created_at", table.key))
        else:
            self._writes.append(
                (Release.add, table.name, updates.select(*table.columns))
            )

    def remember(self, name: str, updates: DataFrame, key: str) -> None:
        """Queue an upsert like :meth:`change`, but into a job state table stored with the book."""
        if self.in_place and not self.store.needs_compaction(name):
            self._writes.append((Release.add, name, updates))
        else:
            existing = self.recall(name, key)
            self.replace(
                name, updates if existing is None else upsert(existing, updates, key)
            )

    def record(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Queue an append to a log table, skipping existing ``keys`` so reruns are idempotent."""
        if self.store.has(name):
            df = df.join(self.store.read(name), list(keys), "left_anti").select(
                *df.columns
            )
        self._writes.append((Release.add, name, df))

    def replace(self, name: str, df: DataFrame) -> None:
        """Queue a full overwrite of the table ``name`` with ``df``."""
        self._writes.append((Release.replace, name, df))

    def publish(self, label: str) -> Release:
        """Run all queued writes in parallel and commit them as one release."""
        writes, self._writes = self._writes, []
        with self.store.release(label) as release:
            run_in_parallel(
                self.store.spark, lambda write: write[0](release, *write[1:]), writes
            )
        return release
