"""Uniform random shuffling of a table of any size into equal-sized shards.

Implements the two-pass external shuffle (Rao, 1961; Sandelius, 1962). Rows are partitioned by a
seeded hash into buckets that fit in memory, and a task then applies a Fisher-Yates shuffle to each
bucket. Concatenating the buckets gives a uniformly random permutation. The result depends only on
the seed and the row contents, so a retried task writes the same rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.expressions import let
from loanbook.llm.rows import (
    explode_repeats,
    pack_rows,
    pack_distinct_rows,
    estimate_row_bytes,
    row_digest,
)
from loanbook.workspace import materialize_as_parquet

MAX_BUCKETS = 1 << 22
BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Randomly assign each row a ``shard`` and a ``slot`` in it, both consecutive and zero-based.

    Shard row counts differ by at most one. Any schema is supported, including null values.
    Duplicate rows are all kept and placed independently, which costs an extra shuffle to number them.

    A bucket holds about ``bucket_bytes`` and needs roughly five times that in task memory. The
    bucket count is limited to ``MAX_BUCKETS``, so tables over 140 TB need a larger ``bucket_bytes``.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, not {num_shards}")
    agg_exprs = F.count("*").alias("repeats"), F.sum(estimate_row_bytes(df)).alias(
        "bytes"
    )
    stats_df = materialize_as_parquet(
        df.groupBy(row_digest(df).alias("digest")).agg(*agg_exprs)
    )
    totals = stats_df.agg(F.count("*"), F.sum("repeats"), F.sum("bytes")).first()
    distinct_count, row_count, total_bytes = (total or 0 for total in totals)
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    if num_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{num_buckets} buckets are too many; raise bucket_bytes or lower shards"
        )

    if distinct_count == row_count:
        keys_df, records_df = (
            t.withColumn("occurrence", F.lit(0)) for t in (stats_df, pack_rows(df))
        )
    else:
        keys_df = explode_repeats(stats_df)
        records_df = explode_repeats(pack_distinct_rows(df))
    key = F.struct("digest", F.col("occurrence").cast("long").alias("occurrence"))
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets))
        .cast("int")
        .alias("bucket")
    )

    # There is one row per bucket, so MAX_BUCKETS bounds this unpartitioned window and the broadcast.
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets_df = (
        keys_df.groupBy(bucket).count().select("bucket", bucket_offset.alias("first"))
    )
    bucketed_df = (
        records_df.select(bucket, F.struct(key.alias("key"), "row").alias("record"))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
    )
    shuffled_rows = _shuffle_bucket(F.col("records"), F.xxhash64(F.lit(seed), "bucket"))
    shuffled_df = bucketed_df.select(
        "bucket", F.posexplode(shuffled_rows).alias("place", "row")
    )
    shuffled_df = shuffled_df.join(F.broadcast(offsets_df), "bucket")

    position = F.col("first") + F.col("place")
    shard = _integer_divide(position * num_shards, max(row_count, 1))
    slot = position - _integer_divide(shard * row_count + num_shards - 1, num_shards)
    row = F.col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    return shuffled_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to the new directory ``path`` and read it back.

    Each shard is a ``shard=N`` partition directory of Parquet files. Reading the files in filename
    order returns the rows in slot order.
    """
    sharded_df = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(draws: Column) -> Column:
    """Permute ``0, 1, ...`` by swapping each index ``i``, last to first, with ``draws[i] <= i``.

    Spark arrays are immutable, so sequential swaps would copy the array at every step. Instead,
    the same result is derived from the dependencies between swaps (Shun et al., 2015). Step ``i``
    reads the value left by the last step to write to that index, which is the value that step read
    from its own index. Pointer doubling resolves all these dependency chains at once.
    """
    size = F.size(draws)

    def build_reads(positions: Column, is_drawn: bool) -> Column:
        drawn_flag = F.lit(is_drawn).alias("drawn")
        return F.transform(
            positions,
            lambda p, i: F.struct(p.alias("place"), i.alias("step"), drawn_flag),
        )

    def find_last_writers(sorted_reads: Column) -> Column:
        """Return the step that last wrote to each read's index: own indices first, then drawn."""

        def attach_writer(read: Column, index: Column) -> Column:
            prior_access = F.get(sorted_reads, index + 1)
            writer = F.when(prior_access.place == read.place, prior_access.step)
            return F.struct(
                read.drawn.alias("drawn"), read.step.alias("step"), writer.alias("by")
            )

        return F.sort_array(F.transform(sorted_reads, attach_writer))["by"]

    def resolve_permutation(last_writers: Column) -> Column:
        pointers = F.transform(
            draws, lambda _, step: F.coalesce(last_writers[step], step)
        )
        rounds = F.sequence(F.lit(0), F.log2(size + 1).cast("int"))
        roots_expr = F.aggregate(
            rounds, pointers, lambda acc, _: F.transform(acc, lambda i: acc[i])
        )
        return let(
            roots_expr,
            lambda roots: F.transform(
                draws,
                lambda draw, step: F.coalesce(roots[last_writers[size + step]], draw),
            ),
        )

    own_positions = F.transform(draws, lambda _, step: step)
    reads_by_position = F.sort_array(
        F.concat(build_reads(own_positions, False), build_reads(draws, True))
    )
    return let(let(reads_by_position, find_last_writers), resolve_permutation)


def _shuffle_bucket(records: Column, seed: Column) -> Column:
    """Shuffle a bucket's rows, sorting by key first so the result is independent of input order."""
    indexed_keys = F.transform(
        records, lambda r, i: F.struct(r.key.alias("key"), i.alias("index"))
    )
    draws = F.transform(
        records, lambda _, i: F.pmod(F.xxhash64(seed, i), i + 1).cast("int")
    )
    return let(
        F.sort_array(indexed_keys)["index"],
        lambda sort_order: F.transform(
            let(draws, fisher_yates), lambda i: records[sort_order[i]].row
        ),
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
