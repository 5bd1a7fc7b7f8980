"""Versioned Parquet storage for the tables that jobs publish.

Parquet directories are not transactional, so a job never modifies files in place. It writes all
output to a new numbered release and adds a commit marker last::

    <root>/releases/000007-<label>/<table>/           full table snapshot
    <root>/releases/000007-<label>/<table>.delta/     appended or upserted rows
    <root>/releases/000007-<label>/_COMMITTED

Readers ignore uncommitted releases, so all tables in a release become visible atomically and a job
that fails midway leaves the previous versions readable. Nothing is ever deleted. Until a table has
a snapshot, its deltas apply to ``<root>/<table>.parquet``, if that exists.

Each root supports one writing application at a time. A job refuses to commit changes to a table
that another job has modified since it started. This conflict check is best-effort, not a lock.
"""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.operators.keyed import latest_per_key, upsert
from loanbook.parallel import run_in_parallel
from loanbook.sources.files import FileSystem
from loanbook.sources.schemas import STORED_TABLES
from loanbook.workspace import new_scratch_path

COMMIT_MARKER = "_COMMITTED"
DELTA_SUFFIX = ".delta"
RELEASE_COLUMN = "release_no"
RELEASE_NAME_PATTERN = re.compile(r"(\d+)-(.+)")
BOOK_KEYS = {table.name: table.key for table in STORED_TABLES}

# Compact a table into a snapshot once it has this many deltas, to limit merge-on-read cost.
COMPACTION_THRESHOLD = 50


class ConflictError(RuntimeError):
    """Raised when another job has concurrently modified a table that this job is writing."""


@dataclass
class Release:
    """A numbered directory of tables. ``label`` identifies the run that wrote it."""

    store: "Store"
    number: int
    label: str
    contents: set[str] = field(default_factory=set)

    def path(self, name: str) -> str:
        """Return the path of a table or file in this release."""
        return f"{self.store.root}/releases/{self.number:06d}-{self.label}/{name}"

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a full snapshot of ``table`` and return the written rows."""
        df.write.parquet(self.path(table))
        self.contents.add(table)
        self.store.schemas[table] = df.schema
        return self.read(table)

    def add(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a delta of ``table`` and return the written rows."""
        self.replace(
            table + DELTA_SUFFIX, df.withColumn(RELEASE_COLUMN, F.lit(self.number))
        )
        return self.added(table)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Call :meth:`replace` for multiple tables in parallel."""
        return run_in_parallel(
            self.store.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def add_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Call :meth:`add` for multiple tables in parallel."""
        return run_in_parallel(
            self.store.spark, lambda name: self.add(name, tables[name]), tables
        )

    def read(self, table: str) -> DataFrame:
        """Read the snapshot of ``table`` written by this release."""
        return self.store.scan(table, [self])

    def added(self, table: str) -> DataFrame:
        """Read the delta of ``table`` written by this release."""
        return self.read(table + DELTA_SUFFIX).drop(RELEASE_COLUMN)


class Store:
    """A versioned table store backed by the releases under ``root``.

    An instance sees releases committed before it was opened or refreshed, plus its own commits.
    ``root`` defaults to a new scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.schemas: dict[str, StructType] = {}
        self._committed: list[Release] = []
        self._last_number = 0
        self._lock = threading.Lock()
        self.files = FileSystem(spark, self.root)
        self.refresh()

    def refresh(self) -> None:
        """Load new commits from other writers, without relisting already loaded releases."""
        for release in self._unseen():
            self._last_number = max(self._last_number, release.number)
            if COMMIT_MARKER in release.contents:
                self._committed.append(release)

    @contextmanager
    def release(self, label: str) -> Iterator[Release]:
        """Open the next release and commit it only if the block exits without an exception."""
        with self._lock:
            self._last_number += 1
            release = Release(self, self._last_number, label)
        yield release
        self._refuse_lost_update(release)
        self.files.touch(release.path(COMMIT_MARKER))
        self._committed.append(release)

    def publish(self, label: str, tables: Mapping[str, DataFrame]) -> None:
        """Write table snapshots in parallel and commit them as one release."""
        with self.release(label) as release:
            release.replace_all(**tables)

    def find(self, label: str) -> Release | None:
        """Return the latest committed release with this label, if any."""
        return next(
            (release for release in self._newest_first() if release.label == label),
            None,
        )

    def has(self, table: str) -> bool:
        """Return whether any committed release has written to ``table``."""
        return any(self.parts(table))

    def parts(self, table: str) -> tuple[Release | None, list[Release]]:
        """Return the latest snapshot release of ``table``, if any, and the later delta releases."""
        deltas = []
        for release in self._newest_first():
            if table in release.contents:
                return release, deltas
            if table + DELTA_SUFFIX in release.contents:
                deltas.append(release)
        return None, deltas

    def version(self, table: str) -> int:
        """Return the number of the latest release that wrote to ``table``, or 0 if none has."""
        snapshot, deltas = self.parts(table)
        return max(
            (release.number for release in [snapshot, *deltas] if release), default=0
        )

    def needs_compaction(self, table: str) -> bool:
        """Return whether the delta count of ``table`` has reached the compaction threshold."""
        return len(self.parts(table)[1]) >= COMPACTION_THRESHOLD

    def read(
        self, table: str, key: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current ``table``, upserting deltas by ``key`` or appending them if it has none.

        Book tables default to their declared keys. ``among`` is an optional DataFrame of keys to
        filter by, applied before versions are merged.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if among is None:
                return df
            return df.join(among, key, "left_semi").select(*df.columns)

        key = key or BOOK_KEYS.get(table)
        snapshot, deltas = self.parts(table)
        base_df = snapshot.read(table) if snapshot else self._original(table)
        if not deltas:
            if base_df is None:
                raise FileNotFoundError(
                    f"no table {table} has been published in {self.root}"
                )
            return filter_by_keys(base_df)
        delta_df = filter_by_keys(self.scan(table + DELTA_SUFFIX, deltas))
        latest_df = (
            latest_per_key(delta_df, key, [RELEASE_COLUMN])
            if key and len(deltas) > 1
            else delta_df
        )
        latest_df = latest_df.drop(RELEASE_COLUMN)
        if base_df is None:
            return latest_df
        base_df = filter_by_keys(base_df.select(*latest_df.columns))
        return (
            upsert(base_df, latest_df, key) if key else base_df.unionByName(latest_df)
        )

    def scan(self, name: str, releases: list[Release]) -> DataFrame:
        """Read the ``name`` directory from each of ``releases`` into a single DataFrame."""
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(*[release.path(name) for release in releases])

    def _original(self, table: str) -> DataFrame | None:
        path = f"{self.root}/{table}.parquet"
        return self.spark.read.parquet(path) if self.files.exists(path) else None

    def _unseen(self) -> list[Release]:
        """List the releases on disk, committed or not, that this instance has not loaded."""
        seen = {(release.number, release.label) for release in self._committed}
        releases_dir = f"{self.root}/releases"
        return [
            Release(
                self,
                int(match[1]),
                match[2],
                self.files.names(f"{releases_dir}/{match[0]}"),
            )
            for match in map(
                RELEASE_NAME_PATTERN.fullmatch, self.files.names(releases_dir)
            )
            if match and (int(match[1]), match[2]) not in seen
        ]

    def _refuse_lost_update(self, release: Release) -> None:
        modified = {
            name for name in release.contents if not name.endswith(DELTA_SUFFIX)
        }
        modified |= {
            name for name in BOOK_KEYS if name + DELTA_SUFFIX in release.contents
        }
        if not modified:
            return
        for other in self._unseen():
            conflicts = modified & {
                name.removesuffix(DELTA_SUFFIX) for name in other.contents
            }
            if conflicts and COMMIT_MARKER in other.contents:
                raise ConflictError(
                    f"{other.label} changed {sorted(conflicts)} meanwhile; run again"
                )

    def _newest_first(self) -> list[Release]:
        return sorted(self._committed, key=lambda release: -release.number)
