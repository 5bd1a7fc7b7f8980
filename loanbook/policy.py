"""Lending constants, business time and pricing terms."""

import os
from dataclasses import dataclass
from datetime import date, datetime

AS_OF_ENV_VAR = "LOANBOOK_AS_OF"
HISTORY_START = date(2020, 1, 1)

# Client statuses.
APPROVED = "approved"
DENIED = "denied"

# Loan statuses.
PAID = "paid"
DEFAULT = "default"
ONGOING = "ongoing"

# Loan event types: principal disbursed, payment received, notice of full repayment.
ISSUED = "issued"
PAYMENT = "payment"
SETTLED = "paid"

# Client request operations.
INSERT = "insert"
UPDATE = "update"

# Mail log status of a successfully delivered reminder.
DELIVERED = "Success"

# Lookback window for the operations summary.
LOOKBACK_DAYS = 70

# Days between reminder runs.
MAIL_INTERVAL_DAYS = 2


@dataclass(frozen=True)
class LendingTerms:
    """Loan pricing parameters. Taxes are percentages of the principal."""

    term_days: int = 90
    flat_tax: float = 3.8
    daily_tax: float = 0.0082
    days_in_year: int = 365
    compound_interest: bool = False

    @property
    def tax_share(self) -> float:
        """Tax over the whole term, as a fraction of the principal."""
        return (self.flat_tax + self.daily_tax * self.term_days) / 100


STANDARD_TERMS = LendingTerms()


def resolve_business_time(as_of: datetime | None = None) -> datetime:
    """Return ``as_of``, falling back to the ISO time in ``$LOANBOOK_AS_OF``, then the local clock.

    Jobs resolve this once at startup so that all steps use the same timestamp.
    """
    env_value = os.environ.get(AS_OF_ENV_VAR)
    return as_of or (datetime.fromisoformat(env_value) if env_value else datetime.now())
