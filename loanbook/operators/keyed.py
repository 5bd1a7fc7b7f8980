"""Union, deduplication and upsert operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the latest row by ``order``.

    This is an aggregate rather than a window, so partial aggregation keeps one row per key in
    each task before the shuffle, however many versions a key has.
    """
    payload = F.struct(*[name for name in df.columns if name != key])
    latest = df.groupBy(key).agg(F.max_by(payload, F.struct(*order)).alias("latest"))
    return latest.select(key, "latest.*").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``key``, replacing matches and inserting new rows."""
    unchanged = target.join(updates.select(key), key, "left_anti")
    return unchanged.unionByName(updates).select(*target.columns)
