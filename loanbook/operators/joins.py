"""A many-to-one join that salts skewed keys to spread them across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.skew import estimated_bytes, group_hash, find_skewed_groups

SALT_COLUMN = "_salt"
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per ``key``.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is left for Spark to broadcast.
    Otherwise, rows with a skewed key are salted by the column ``spread_by``, usually their id,
    and only the lookup rows for skewed keys are replicated, once per salt value.

    Skew detection scans the join key column of ``df``. If ``df`` is expensive to compute, pass
    its stored source table as ``probe``.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    skewed_groups = (
        {}
        if _is_broadcastable(lookup_df)
        else find_skewed_groups(df if probe is None else probe, [key])
    )
    if not skewed_groups:
        return df.join(lookup_df, key, how)
    num_salts = _salt_count(key, skewed_groups)
    salted = df.withColumn(SALT_COLUMN, F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return 0 <= estimated_bytes(df) <= threshold


def _salt_count(key: str, skewed_groups: dict[int, list[str]]) -> Column:
    """Return the key's number of salt buckets: proportional to its size if skewed, otherwise 1."""
    groups_by_size = sorted(
        skewed_groups, key=lambda group_id: -len(skewed_groups[group_id])
    )
    salt_counts = F.map_from_arrays(
        F.lit(groups_by_size).cast("array<long>"),
        F.lit([len(skewed_groups[group_id]) for group_id in groups_by_size]),
    )
    group_id = group_hash([key])
    return F.when(group_id.isin(groups_by_size), salt_counts[group_id]).otherwise(1)
