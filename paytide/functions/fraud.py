"""Keyword tagging of news headlines by fraud type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lower

from paytide.functions.choices import any_of, first_match

NOT_FRAUD = "not_fraud"

# The built-in fraud types with their keywords, in order of precedence.
FRAUD_KEYWORDS: Mapping[str, Sequence[str]] = {
    "phishing": ("phishing", "fake link", "fake upi", "fake id"),
    "sim_swap": ("sim swap", "sim cloning", "number port"),
    "vishing": ("vishing", "voice call fraud", "phone fraud"),
    "qr_fraud": ("qr code", "fake qr", "scan and pay fraud"),
    "account_takeover": ("account takeover", "hacked account", "unauthorized access"),
    "money_mule": ("money mule", "mule account"),
    "general_fraud": ("upi fraud", "digital payment fraud", "online fraud"),
}


def tag_fraud_type(
    headline: Column, taxonomy: Mapping[str, Sequence[str]] = FRAUD_KEYWORDS
) -> Column:
    """Return the first fraud type with a case-insensitive keyword match, or ``not_fraud``.

    Precedence follows taxonomy order, not keyword position in the headline. Keywords are matched
    as substrings, so they also match inside longer words.
    """
    headline_lower = lower(headline)
    return first_match(
        (
            (
                any_of(
                    headline_lower.contains(keyword.lower()) for keyword in keywords
                ),
                fraud_type,
            )
            for fraud_type, keywords in taxonomy.items()
        ),
        default=NOT_FRAUD,
    )
