"""Jobs that publish monthly aggregates of raw payments."""

from pyspark.sql import DataFrame

from paytide.operators.payments import (
    participant_sketches,
    rollup_transactions,
    payments_missing_timestamp,
)
from paytide.sources.store import Store, publish

MONTHLY_ROLLUP = "monthly_rollup"
REJECTED_PAYMENTS = "rejected_payments"
PARTICIPANT_SKETCHES = "participant_sketches"


def save_rollup(payments: DataFrame, output: str) -> Store:
    """Publish the monthly rollup and quarantine payments with a missing timestamp."""
    tables = {
        MONTHLY_ROLLUP: rollup_transactions(payments),
        REJECTED_PAYMENTS: payments_missing_timestamp(payments),
    }
    return publish(output, tables)


def save_participant_sketches(payments: DataFrame, output: str) -> Store:
    """Publish mergeable monthly sketches for estimating distinct payers and banks over longer periods."""
    return publish(output, {PARTICIPANT_SKETCHES: participant_sketches(payments)})
