"""Reference data and lookups for the six tracked payment systems."""

from typing import NamedTuple

from pyspark.sql import Column

from paytide.functions.choices import first_match


class PaymentSystem(NamedTuple):
    """A row of the payment-system dimension."""

    system_id: int
    system_name: str
    system_category: str
    full_name: str
    description: str


RETAIL = "Retail"

# The systems with their keys and categories. Cards are a separate category from retail.
PAYMENT_SYSTEMS = (
    PaymentSystem(
        1, "UPI", RETAIL, "Unified Payments Interface", "Instant payments by phone."
    ),
    PaymentSystem(
        2, "IMPS", RETAIL, "Immediate Payment Service", "Instant bank transfers."
    ),
    PaymentSystem(
        3, "NEFT", RETAIL, "National Electronic Funds Transfer", "Batched transfers."
    ),
    PaymentSystem(
        4,
        "RTGS",
        "Large Value",
        "Real Time Gross Settlement",
        "Large single transfers.",
    ),
    PaymentSystem(
        5, "Credit_Card", "Card", "Credit Card (PoS)", "Credit cards at the till."
    ),
    PaymentSystem(
        6, "Debit_Card", "Card", "Debit Card (PoS)", "Debit cards at the till."
    ),
)
SYSTEM_NAMES = tuple(system.system_name for system in PAYMENT_SYSTEMS)


def is_tracked_system(system_name: Column) -> Column:
    """Check whether the name exactly matches a tracked system."""
    return system_name.isin(*SYSTEM_NAMES)


def system_id(system_name: Column) -> Column:
    """Return the dimension key of a tracked system, or null for any other name."""
    return first_match(
        (system_name == system.system_name, system.system_id)
        for system in PAYMENT_SYSTEMS
    )


def system_category(system_name: Column) -> Column:
    """Return the category of a tracked system, or null for any other name."""
    return first_match(
        (system_name == system.system_name, system.system_category)
        for system in PAYMENT_SYSTEMS
    )
