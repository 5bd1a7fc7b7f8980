"""Detect skewed groups that are too large for one task, and choose their split points.

Sampling only determines how rows are distributed across tasks. It never affects query results.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Splits are hashed to shuffle partitions, so using several per partition evens out collisions.
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 32_768
SAMPLES_PER_SPLIT = 16
# Overestimates the typical row size on disk, so the sampling rate errs toward a larger sample.
WIDE_ROW_BYTES = 128


def group_hash(keys: Sequence[str]) -> Column:
    """Hash grouping keys of any type to a group id; null keys form a group too."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def group_sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return a struct that sorts rows by group hash, then by ``order``."""
    return F.struct(group_hash(keys).alias("_group"), *order)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> dict[int, list[str]]:
    """Map the hash of each skewed group to its JSON-encoded split points.

    A bounded sample is sorted and divided into equal splits. A group with two or more split
    points spans at least one full split and is considered skewed. At most ``MAX_SPLITS`` split
    points are returned, regardless of the size of ``df``.

    The sampling rate is estimated from the input size, so one pass is usually enough. The rows
    are counted only if the first sample is too small.
    """
    num_splits = min(
        _shuffle_partitions(df.sparkSession) * SPLITS_PER_PARTITION, MAX_SPLITS
    )
    sort_keys = df.select(group_sort_key(keys, order).alias("cut"))
    sample_size = num_splits * SAMPLES_PER_SPLIT
    fraction = sample_size * WIDE_ROW_BYTES / max(estimated_bytes(df), 1)
    split_points = _sample_split_points(sort_keys, fraction, sample_size)
    if fraction < 1 and len(split_points) < num_splits / 2:
        split_points = _sample_split_points(
            sort_keys, sample_size / max(df.count(), 1), sample_size
        )

    points_by_group = defaultdict(list)
    for group_id, point in split_points:
        points_by_group[group_id].append(point)
    return {
        group_id: points
        for group_id, points in points_by_group.items()
        if len(points) > 1
    }


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _sample_split_points(
    sort_keys: DataFrame, fraction: float, sample_size: int
) -> list[Row]:
    """Uniformly sample up to ``sample_size`` keys and return evenly spaced ``(group, key)``."""
    sampled = sort_keys.withColumn("draw", F.rand(0)).filter(F.col("draw") < fraction)
    quantiles = F.filter(
        F.sort_array(F.collect_list("cut")),
        lambda _, index: (index + 1) % SAMPLES_PER_SPLIT == 0,
    )
    as_json = F.to_json("cut", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    points_df = sampled.orderBy("draw").limit(sample_size).agg(quantiles.alias("cuts"))
    return (
        points_df.select(F.explode("cuts").alias("cut"))
        .select("cut._group", as_json)
        .collect()
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
