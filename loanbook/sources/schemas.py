"""Table definitions: columns, keys and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loanbook.functions.columns import any_of

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()

# Maps a declared type to a stored Parquet type that can be read as that type without loss.
COMPATIBLE_TYPES = {BIGINT: INT, TIME: TimestampType()}


class SchemaError(ValueError):
    """Raised when stored data does not match the declared schema."""


@dataclass(frozen=True)
class Table:
    """A table definition. In a feed, rows with the same ``key`` are duplicates."""

    name: str
    key: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The Spark schema used to read the table."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def verify(self, actual_schema: StructType) -> None:
        """Raise :class:`SchemaError` if a declared column is missing or of an incompatible type."""
        actual_types = {column.name: column.dataType for column in actual_schema}
        errors = []
        for name, expected in self.columns.items():
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif actual_types[name] not in (expected, COMPATIBLE_TYPES.get(expected)):
                detail = f"{actual_types[name].simpleString()}, expected {expected.simpleString()}"
                errors.append(f"column {name} is {detail}")
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")

    def too_long(self, name: str) -> Column:
        """Return a condition for column ``name`` exceeding its maximum length in code points."""
        return F.char_length(name) > self.max_lengths[name]

    def row_faults(self) -> dict[str, Column]:
        """Return the conditions for row-level constraint violations, in order of precedence."""
        return {
            "null_required": any_of(F.col(name).isNull() for name in self.required),
            "too_long": any_of(self.too_long(name) for name in self.max_lengths),
        }


BORROWERS = Table(
    name="borrowers",
    key="user_id",
    columns={
        "user_id": BIGINT,
        "created_at": TIME,
        "status": TEXT,
        "batch": INT,
        "credit_limit": BIGINT,
        "interest_rate": INT,
        "denied_reason": TEXT,
        "denied_at": TIME,
    },
    required=("user_id", "created_at"),
    max_lengths={"status": 20, "denied_reason": 200},
)

LOANS = Table(
    name="loans",
    key="loan_id",
    columns={
        "loan_id": BIGINT,
        "user_id": BIGINT,
        "created_at": TIME,
        "due_at": TIME,
        "paid_at": TIME,
        "status": TEXT,
        "loan_amount": DOUBLE,
        "tax": DOUBLE,
        "due_amount": DOUBLE,
        "amount_paid": DOUBLE,
    },
    required=("loan_id", "user_id"),
    max_lengths={"status": 20},
)

USER_DETAILS = Table(
    name="user_details",
    key="user_id",
    columns={
        "user_id": BIGINT,
        "user_name": TEXT,
        "user_email": TEXT,
        "user_address": TEXT,
        "phone_number": TEXT,
    },
    required=("user_id",),
    max_lengths={
        "user_name": 20,
        "user_email": 20,
        "user_address": 100,
        "phone_number": 10,
    },
)

BORROWER_REQUESTS = Table(
    name="borrower_requests",
    key="request_id",
    columns={
        "request_id": BIGINT,
        "op": TEXT,
        "requested_at": TIME,
        "user_id": BIGINT,
        "status": TEXT,
        "batch": INT,
        "credit_limit": DOUBLE,
        "interest_rate": DOUBLE,
        "denied_reason": TEXT,
    },
    required=("request_id", "requested_at"),
)

LOAN_EVENTS = Table(
    name="loan_events",
    key="event_id",
    columns={
        "event_id": BIGINT,
        "loan_id": BIGINT,
        "user_id": BIGINT,
        "kind": TEXT,
        "ts": TIME,
        "amount": DOUBLE,
        "recorded_at": TIME,
    },
    required=("event_id", "loan_id", "user_id", "recorded_at"),
)

STAGED_LOANS = Table(
    name="staged_loans",
    key="stage_id",
    columns={"stage_id": BIGINT, "staged_at": TIME, **LOANS.columns},
    required=("stage_id", "staged_at"),
)

MAIL_LOG = Table(
    name="mail_log",
    key="mail_id",
    columns={
        "mail_id": BIGINT,
        "loan_id": BIGINT,
        "user_id": BIGINT,
        "recipient": TEXT,
        "sent_at": TIME,
        "status": TEXT,
    },
    required=("mail_id", "loan_id", "user_id", "sent_at"),
)

LINE_COLUMNS = {"line_id": BIGINT, "file_name": TEXT, "line": TEXT}
BORROWER_LINES = Table("borrower_lines", "line_id", LINE_COLUMNS, tuple(LINE_COLUMNS))
LOAN_LINES = Table("loan_lines", "line_id", LINE_COLUMNS, tuple(LINE_COLUMNS))

STORED_TABLES = (BORROWERS, LOANS, USER_DETAILS)
