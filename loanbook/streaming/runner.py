"""Read feeds as streams and publish each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.sources.schemas import Table
from loanbook.sources.store import Release, Store

FILES_PER_BATCH = 1_000

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def read_feed(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files at ``<data_dir>/<table>.parquet`` as a streaming DataFrame."""
    # Use a glob pattern so that the path can be either a single file or a directory.
    path = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path).select(*table.columns)


@dataclass(frozen=True)
class Stream:
    """A named streaming query that writes its output and checkpoint to ``store``.

    By default, it processes all available files and stops. With a trigger ``interval`` such as
    ``"1 minute"``, it keeps running.

    Deduplication state is kept on disk indefinitely, so duplicates are detected however late they
    arrive.
    """

    name: str
    store: Store
    interval: str | None = None

    def first_copies(self, feed: DataFrame, *keys: str) -> DataFrame:
        """Deduplicate ``feed`` by ``keys``, keeping the first row seen.

        Streaming deduplication has no partial aggregation before its shuffle. Exact duplicates are
        first dropped within each Arrow batch, so that a heavily resent row does not cause skew.
        """

        def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grouped = pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                )
                yield from grouped.aggregate([]).to_batches()

        return feed.mapInArrow(deduplicate, feed.schema.toNullable()).dropDuplicates(
            list(keys)
        )

    def run(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, Release], object],
        keyed_tables: Mapping[str, str] | None = None,
        logs: Mapping[str, list[str]] | None = None,
    ) -> None:
        """Run ``df`` in update mode, calling ``write_batch`` with a new release per micro-batch.

        Spark replays any batch that it has not recorded as complete. If that batch's release is
        already committed, the write is skipped. ``keyed_tables`` maps upserted tables to their
        keys, and ``logs`` maps append-only tables to their lookup columns. Both are compacted
        periodically to limit the number of directories that each batch reads.
        """

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"{self.name}-batch-{batch_id}"
            if self.store.find(label):
                # The replayed batch must still execute so that Spark commits its state.
                batch.write.format("noop").mode("append").save()
                return
            with self.store.release(label) as release:
                write_batch(batch, release)
            self._compact(keyed_tables or {}, logs or {})

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option("checkpointLocation", f"{self.store.root}/checkpoints/{self.name}")
            .trigger(**trigger)
        )
        with _apply_state_store_settings(df.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(self, df: DataFrame, table: str, key: str) -> DataFrame:
        """Upsert the streaming aggregate ``df`` into ``table`` by ``key`` and return the table."""
        self.run(df, lambda batch, release: release.add(table, batch), {table: key})
        return self.result(table, df.schema, key)

    def result(
        self, table: str, schema: StructType | str, key: str | None = None
    ) -> DataFrame:
        """Return the current ``table``, or an empty DataFrame with ``schema`` if never written."""
        if self.store.has(table):
            return self.store.read(table, key)
        return self.store.spark.createDataFrame([], schema)

    def _compact(
        self, keyed_tables: Mapping[str, str], logs: Mapping[str, list[str]]
    ) -> None:
        store, snapshots = self.store, {}
        for table in filter(store.needs_compaction, keyed_tables):
            snapshots[table] = store.read(table, keyed_tables[table])
        for table in filter(store.needs_compaction, logs):
            snapshots[table] = store.read(table).repartitionByRange(*logs[table])
        if snapshots:
            self.store.publish(f"{self.name}-compaction", snapshots)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache ``batch`` within the block so that its stateful operators run only once."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them on start."""
    with _query_start_lock:
        unset_keys = [
            name for name in STATE_STORE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, STATE_STORE_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
