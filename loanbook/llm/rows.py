"""Helpers to hash, deduplicate, sample and replicate rows without relying on a unique id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

REPEATS_PER_RUN = 4096
FIELD_BYTES = 8


def row_digest(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns, so identical rows get the same digest."""
    columns = _hashable_columns(df)
    # Spark's hash skips nulls, so add null flags to distinguish ("a", null) from (null, "a").
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    halves = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
        for salt in range(2)
    ]
    return F.unhex(F.concat(*halves))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    lengths = [
        F.octet_length(column.cast("string")) for column in _hashable_columns(df)
    ]
    return sum(
        F.coalesce(length, F.lit(0)).cast("long") + FIELD_BYTES for length in lengths
    )


def pack_rows(df: DataFrame) -> DataFrame:
    """Return ``(digest, row)``, nesting all columns in the ``row`` struct to avoid name collisions."""
    return df.select(row_digest(df).alias("digest"), F.struct("*").alias("row"))


def pack_distinct_rows(df: DataFrame) -> DataFrame:
    """Return ``(digest, row, repeats)`` per distinct row, combining duplicates before the shuffle."""
    agg_exprs = F.first("row").alias("row"), F.count("*").alias("repeats")
    return pack_rows(df).groupBy("digest").agg(*agg_exprs)


def explode_repeats(df: DataFrame) -> DataFrame:
    """Replicate each row ``repeats`` times, numbering the copies from 0 in ``occurrence``.

    To avoid skew, rows with very high counts are exploded in chunks spread across all tasks.
    """
    repeats = F.col("repeats")
    chunk_start = F.col("first")
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    regular_df = df.filter(repeats.between(1, REPEATS_PER_RUN)).withColumn(
        "first", F.lit(0)
    )
    skewed_df = (
        df.filter(repeats > REPEATS_PER_RUN)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), repeats - 1, F.lit(REPEATS_PER_RUN))),
        )
        .repartition(num_partitions, "digest", "first")
    )
    occurrences = F.sequence(
        chunk_start, F.least(chunk_start + REPEATS_PER_RUN, repeats) - 1
    )
    return (
        regular_df.unionByName(skewed_df)
        .withColumn("occurrence", F.explode(occurrences))
        .drop("first", "repeats")
    )


def bounded_sample(
    df: DataFrame, size: int, seed: int, total: int | None = None
) -> DataFrame:
    """Sample at most ``size`` distinct rows by content hash, independently of partitioning.

    A hash filter reduces the input to about ``2 * size`` rows before any shuffle. Pass the row
    count as ``total``, if known, to avoid recounting.
    """
    fraction = 2 * size / max(df.count() if total is None else total, 1)
    hashed_df = pack_rows(df).withColumn("draw", hash_uniform(seed, F.col("digest")))
    sampled_df = hashed_df.filter(F.col("draw") < fraction).dropDuplicates(["digest"])
    return sampled_df.orderBy("draw", "digest").limit(size).select("row.*")


def hash_uniform(seed: int, *keys: Column) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        2**52
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, serialising nested types to JSON because Spark does not hash maps."""
    nested_types = ArrayType, MapType, StructType, VariantType
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = {
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
        "timeZone": "UTC",
    }
    columns = []
    for field in df.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        columns.append(
            F.to_json(column, options)
            if isinstance(field.dataType, nested_types)
            else column
        )
    return columns
