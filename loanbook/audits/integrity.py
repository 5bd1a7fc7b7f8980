"""Integrity checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from loanbook.functions.columns import all_matching_labels, any_of, has_status
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.policy import APPROVED, DEFAULT, DENIED, ONGOING, PAID
from loanbook.sources.schemas import BORROWERS, LOANS, STAGED_LOANS, USER_DETAILS, Table

VALUE_COLUMN_TYPES = {
    "whole": IntegralType,
    "fractional": FractionalType,
    "moment": TimestampNTZType,
    "text": StringType,
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count, exact distinct count and range of every column in the given tables.

    Each table is scanned once, unpivoted and counted by value. This keeps shuffled rows narrow,
    whereas a distinct count per column would replicate every row with all its columns.
    """
    unpivoted = union_all(_unpivot_columns(name, df) for name, df in tables.items())
    has_value = any_of(F.col(value_col).isNotNull() for value_col in VALUE_COLUMN_TYPES)
    numeric_value = F.coalesce(F.col("whole").cast("double"), "fractional")
    return (
        unpivoted.groupBy("table_name", "column_name", *VALUE_COLUMN_TYPES)
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(~has_value, F.col("rows"))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("moment").alias("earliest"),
            F.max("moment").alias("latest"),
            F.max(F.char_length("text")).alias("max_length"),
        )
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, placing each value in the value column for its data type."""

    def build_cell_struct(field: StructField) -> Column:
        value_cols = [
            (
                F.col(field.name) if isinstance(field.dataType, dtype) else F.lit(None)
            ).alias(name)
            for name, dtype in VALUE_COLUMN_TYPES.items()
        ]
        return F.struct(F.lit(field.name).alias("column_name"), *value_cols)

    # Add an all-null row with a count of zero so that empty tables are still profiled.
    placeholder = df.sparkSession.range(1, numPartitions=1).toDF("rows")
    return union_all([df.withColumn("rows", F.lit(1)), placeholder]).select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*map(build_cell_struct, df.schema))),
        "rows",
    )


def find_constraint_violations(
    staged: DataFrame, borrowers: DataFrame, loans: DataFrame, user_details: DataFrame
) -> DataFrame:
    """Return one row per record, column and violated constraint.

    Stored tables are checked against string length limits. Staged loans are checked against the
    loan table's constraints, including null and duplicate keys. Every row that shares a duplicate
    key is reported.
    """
    non_null_keys = staged.filter(F.col("loan_id").isNotNull())
    duplicate_keys = non_null_keys.groupBy("loan_id").count().filter(F.col("count") > 1)
    staged_rules = {
        **{(name, "null_required"): F.col(name).isNull() for name in LOANS.required},
        ("loan_id", "repeated_key"): F.col("count").isNotNull(),
        **_length_rules(LOANS),
    }
    with_counts = lookup_join(
        staged, duplicate_keys, "loan_id", "left", spread_by="stage_id"
    )
    return union_all(
        [
            _find_violations(with_counts, STAGED_LOANS, staged_rules),
            _find_violations(borrowers, BORROWERS, _length_rules(BORROWERS)),
            _find_violations(loans, LOANS, _length_rules(LOANS)),
            _find_violations(user_details, USER_DETAILS, _length_rules(USER_DETAILS)),
        ]
    )


def find_orphan_loans(
    loans: DataFrame, staged: DataFrame, borrowers: DataFrame
) -> DataFrame:
    """Return stored and staged loans that reference a nonexistent client."""
    output_cols = ["loan_id", "user_id", "loan_amount"]
    candidates = union_all(
        df.filter(F.col("user_id").isNotNull()).select(
            *_record_id_columns(table), *output_cols
        )
        for df, table in [(loans, LOANS), (staged, STAGED_LOANS)]
    )
    client_ids = borrowers.select("user_id")
    orphans = lookup_join(
        candidates, client_ids, "user_id", "left_anti", spread_by="row_key"
    )
    return orphans.select(*candidates.columns)


def audit_record_states(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return clients and loans whose status is unknown or inconsistent with their dates."""
    is_denied = has_status(DENIED)
    is_paid = has_status(PAID)
    has_denial = F.col("denied_reason").isNotNull() | F.col("denied_at").isNotNull()
    client_rules = {
        "unknown_status": ~has_status(APPROVED, DENIED),
        "stray_denial": ~is_denied & has_denial,
        "denial_undated": is_denied & F.col("denied_at").isNull(),
    }
    loan_rules = {
        "unknown_status": ~has_status(PAID, DEFAULT, ONGOING),
        "stray_paid_at": ~is_paid & F.col("paid_at").isNotNull(),
        "paid_undated": is_paid & F.col("paid_at").isNull(),
        "paid_before_issue": F.col("paid_at") < F.col("created_at"),
    }
    return union_all(
        df.select(
            *_record_id_columns(table),
            F.explode(all_matching_labels(rules)).alias("rule")
        )
        for df, table, rules in [
            (borrowers, BORROWERS, client_rules),
            (loans, LOANS, loan_rules),
        ]
    )


def _record_id_columns(table: Table) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_key")]


def _length_rules(table: Table) -> dict[tuple[str, str], Column]:
    return {(name, "too_long"): table.too_long(name) for name in table.max_lengths}


def _find_violations(
    df: DataFrame, table: Table, rules: Mapping[tuple[str, str], Column]
) -> DataFrame:
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            is_violated.alias("broken"),
        )
        for (name, rule), is_violated in rules.items()
    ]
    return (
        df.select(*_record_id_columns(table), F.inline(F.array(*checks)))
        .filter("broken")
        .drop("broken")
    )
