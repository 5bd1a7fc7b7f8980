"""Bulk processing of client insert and update requests, equivalent to applying them sequentially.

An update overwrites all of a client's terms and clients are never deleted. The net effect of any
number of requests therefore depends on only two: the first valid insert and the last valid update.
Both are aggregates, so a client's requests never need to be sorted or replayed in a single task.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import first_matching_label, has_status, is_one_of
from loanbook.functions.times import timestamp_literal
from loanbook.operators.joins import lookup_join
from loanbook.operators.keyed import union_all
from loanbook.policy import DENIED, INSERT, UPDATE
from loanbook.sources.schemas import BORROWERS
from loanbook.workspace import materialize_as_parquet

REQUEST_ORDER = ["requested_at", "request_id"]
TERM_COLUMNS = ["status", "credit_limit", "interest_rate"]
PRECONDITION_COLUMN = "only_if_status"

# State tables that track processed requests across batches.
DECIDING = "deciding_requests"
OUTCOMES = "request_outcomes"
DECIDING_COLUMNS = ["first_insert", "last_update", "exists"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalize request values for storage and report any validation error in ``fault``.

    Numeric values are rounded to integers, and ``denied_reason`` is kept only for denials.
    """
    limit = F.round("credit_limit")
    rate = F.round("interest_rate")
    error_conditions = {
        "unknown_op": ~is_one_of("op", INSERT, UPDATE),
        "user_id_missing": F.col("user_id").isNull(),
        **{
            f"{name}_too_long": BORROWERS.too_long(name)
            for name in BORROWERS.max_lengths
        },
        "credit_limit_out_of_range": _overflows(limit, bits=64),
        "interest_rate_out_of_range": _overflows(rate, bits=32),
    }
    denied_reason = F.when(has_status(DENIED), F.col("denied_reason"))
    return requests.withColumn("denied_reason", denied_reason).withColumns(
        {
            "fault": first_matching_label(error_conditions),
            "credit_limit": limit.try_cast("long"),
            "interest_rate": rate.try_cast("int"),
        }
    )


def get_valid_updates(requests: DataFrame) -> DataFrame:
    """Return updates that pass :func:`validate_requests`, keeping duplicates and unknown clients."""
    return validate_requests(requests.filter(F.col("op") == UPDATE)).filter(
        F.col("fault").isNull()
    )


class RequestBatchResult(NamedTuple):
    """Result of a request batch: changed clients, per-client request state, and outcomes."""

    clients: DataFrame
    deciding: DataFrame
    outcomes: DataFrame


def apply_requests(
    borrowers: DataFrame,
    validated: DataFrame,
    prior_state: DataFrame | None = None,
    prior_outcomes: DataFrame | None = None,
    as_of: datetime | None = None,
) -> RequestBatchResult:
    """Apply the output of :func:`validate_requests` to the current client records.

    New clients and denials are timestamped with ``as_of``, falling back to the request time. Given
    ``prior_state`` and ``prior_outcomes`` from earlier batches, late-arriving requests are applied
    in event-time order: they cannot overwrite a newer request, and no request is applied twice.
    A row is updated only when its effective request changes, which preserves changes made by other
    jobs in the meantime.

    A request may have an ``only_if_status`` precondition. It is rejected if the client's status
    does not match, and it never takes precedence over a request from a later batch.
    """
    if prior_outcomes is not None:
        # Ids increase in arrival order, so this range filter lets the scan skip older outcome files.
        id_range = validated.agg(F.min("request_id"), F.max("request_id")).first()
        recent_outcomes = prior_outcomes.filter(F.col("request_id").between(*id_range))
        validated = validated.distinct().join(
            recent_outcomes, "request_id", "left_anti"
        )
    if PRECONDITION_COLUMN in validated.columns:
        validated = _check_preconditions(validated, borrowers)
    if prior_state is None:
        prior_state = _get_net_changes(validated.limit(0)).withColumn(
            "exists", F.lit(False)
        )
    stored = borrowers.select("user_id", F.struct(*borrowers.columns).alias("stored"))
    previous = prior_state.select(
        "user_id", F.struct(*DECIDING_COLUMNS).alias("before")
    )
    joined = (
        _get_net_changes(validated)
        .join(previous, "user_id", "left")
        .join(stored, "user_id", "left")
    )

    # A client not created by a request is treated as pre-existing. Updates rejected before it was
    # loaded stay rejected.
    is_preloaded = F.col("stored").isNotNull() & F.col("before.first_insert").isNull()
    prior_update = F.when(
        ~is_preloaded | F.col("before.exists"), F.col("before.last_update")
    )
    state_cols = {
        "loaded": is_preloaded,
        "earlier_update": prior_update,
        "first_insert": F.when(
            ~is_preloaded, F.least("first_insert", "before.first_insert")
        ),
        "last_update": F.greatest("last_update", prior_update),
    }
    client_state = materialize_as_parquet(joined.withColumns(state_cols))
    is_created = ~F.col("first_insert").eqNullSafe(F.col("before.first_insert"))
    client_state = client_state.withColumn("created", is_created)

    if prior_outcomes is not None:
        # Re-evaluate past outcomes for clients whose earliest insert arrived late.
        affected_ids = client_state.filter(
            is_created & F.col("before").isNotNull()
        ).select("user_id")
        if not affected_ids.isEmpty():
            to_reprocess = lookup_join(
                prior_outcomes,
                affected_ids,
                "user_id",
                "left_semi",
                spread_by="request_id",
            )
            validated = union_all([validated, to_reprocess])
    update = F.col("last_update")
    next_state = client_state.select(
        "user_id",
        "first_insert",
        F.when(update.conditional, F.col("earlier_update"))
        .otherwise(update)
        .alias("last_update"),
        (F.col("loaded") | F.col("first_insert").isNotNull()).alias("exists"),
    )
    return RequestBatchResult(
        _build_changed_clients(client_state, as_of),
        next_state,
        _build_outcomes(client_state, validated),
    )


def _check_preconditions(validated: DataFrame, borrowers: DataFrame) -> DataFrame:
    statuses = borrowers.select("user_id", F.col("status").alias("status_now"))
    is_mismatch = F.col(PRECONDITION_COLUMN).isNotNull() & ~F.col(
        PRECONDITION_COLUMN
    ).eqNullSafe(F.col("status_now"))
    joined = lookup_join(validated, statuses, "user_id", "left", spread_by="request_id")
    return joined.withColumn(
        "fault", F.coalesce("fault", F.when(is_mismatch, "status_changed"))
    )


def _get_net_changes(validated: DataFrame) -> DataFrame:
    """Aggregate valid requests into the ``first_insert`` and ``last_update`` per ``user_id``."""
    is_conditional = (
        F.col(PRECONDITION_COLUMN).isNotNull()
        if PRECONDITION_COLUMN in validated.columns
        else F.lit(False)
    )
    fields = (
        *REQUEST_ORDER,
        *TERM_COLUMNS,
        "denied_reason",
        "batch",
        is_conditional.alias("conditional"),
    )
    return (
        validated.filter(F.col("fault").isNull())
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col("op") == INSERT, F.struct(*fields))).alias(
                "first_insert"
            ),
            F.max(F.when(F.col("op") == UPDATE, F.struct(*fields))).alias(
                "last_update"
            ),
        )
    )


def _build_changed_clients(
    client_state: DataFrame, as_of: datetime | None
) -> DataFrame:
    def get_timestamp(request: Column) -> Column:
        return timestamp_literal(as_of) if as_of else request.requested_at

    def update_when(condition: Column, **values: Column) -> dict[str, Column]:
        stored = F.col("stored")
        return {
            name: F.when(condition, value).otherwise(stored[name])
            for name, value in values.items()
        }

    # Structs compare field by field, starting with REQUEST_ORDER, so the greatest is the latest.
    insert = F.col("first_insert")
    is_created = F.col("created")
    latest = F.greatest(insert, "last_update")
    latest_changed = ~latest.eqNullSafe(
        F.greatest("before.first_insert", "earlier_update")
    )
    should_set_terms = F.when(F.col("stored").isNull(), is_created).otherwise(
        latest_changed
    )
    terms = {name: latest[name] for name in [*TERM_COLUMNS, "denied_reason"]}
    updates = update_when(
        is_created, created_at=get_timestamp(insert), batch=insert.batch
    )
    updates |= update_when(
        should_set_terms,
        **terms,
        denied_at=F.when(latest.status == DENIED, get_timestamp(latest)),
    )
    return (
        client_state.filter(is_created | should_set_terms)
        .withColumns(updates)
        .select(*BORROWERS.columns)
    )


def _build_outcomes(client_state: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each deduplicated request, with a ``reason`` if it was rejected.

    The result keeps the columns used to derive the outcome, so it can be re-evaluated later.
    """
    insert = F.col("first_insert")
    inserted_by = F.when(insert.isNotNull(), _request_sort_key(insert)).alias(
        "inserted_by"
    )
    client_lookup = client_state.select("user_id", "loaded", inserted_by)
    requests = validated.select("request_id", "user_id", "op", "requested_at", "fault")
    joined = lookup_join(
        requests.distinct(),
        client_lookup,
        "user_id",
        "left",
        spread_by="request_id",
        probe=requests,
    )
    client_exists = F.col("loaded") | (F.col("inserted_by") < F.struct(*REQUEST_ORDER))
    is_insert = F.col("op") == INSERT
    outcome = first_matching_label(
        {
            "unknown_op": F.col("fault") == "unknown_op",
            "invalid": F.col("fault").isNotNull(),
            "duplicate_key": is_insert & client_exists,
            "inserted": is_insert,
            "updated": client_exists,
        },
        otherwise="unknown_client",
    )
    reason = F.when(
        ~F.col("outcome").isin("inserted", "updated"), F.coalesce("fault", "outcome")
    )
    return joined.select(*requests.columns, outcome.alias("outcome")).withColumn(
        "reason", reason
    )


def get_rejected_requests(outcomes: DataFrame) -> DataFrame:
    """Filter ``outcomes`` to rejected requests."""
    return outcomes.filter(F.col("reason").isNotNull()).drop("fault")


def _request_sort_key(request: Column) -> Column:
    return F.struct(*[request[name].alias(name) for name in REQUEST_ORDER])


def _overflows(value: Column, bits: int) -> Column:
    bound = 2.0 ** (bits - 1)
    return (value < -bound) | (value >= bound)
