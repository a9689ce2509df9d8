"""Queries over raw payments."""

from pyspark.sql import DataFrame, SparkSession

from paytide.jobs import models
from paytide.jobs.payments import (
    MONTHLY_ROLLUP,
    PARTICIPANT_SKETCHES,
    save_participant_sketches,
    save_rollup,
)
from paytide.operators import payments
from paytide.session import create_scratch_folder
from paytide.sources.feeds import read_feed


def rollup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments into monthly figures per market and system, and return the saved rollup."""
    return save_rollup(
        _read_payments(spark, data_dir), create_scratch_folder(spark, "rollup")
    ).read(MONTHLY_ROLLUP)


def transaction_growth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's UPI growth timeline directly from raw payments."""
    return payments.transaction_growth_timeline(_read_payments(spark, data_dir))


def transaction_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which systems lead nationally by count and by value in each month."""
    return payments.transaction_market_share(_read_payments(spark, data_dir))


def bank_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly UPI bank ranking, with each bank's share, rank and previous month's rank."""
    return payments.bank_league_table(_read_payments(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and outages by comparing each market's daily payment count with its trailing four weeks."""
    return payments.daily_volume_anomalies(_read_payments(spark, data_dir))


def late_payment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving records, received after month end, restate each market's figures."""
    return payments.late_payment_impact(_read_payments(spark, data_dir))


def approx_active_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payers and banks per system, month and financial year from saved sketches."""
    store = save_participant_sketches(
        _read_payments(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
    return payments.active_participants(store.read(PARTICIPANT_SKETCHES))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ticket size quantiles per system and month."""
    return payments.approx_ticket_quantiles(_read_payments(spark, data_dir))


def payment_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment on amount, hour and delay, using one isolation forest per system."""
    return models.find_payment_outliers(
        _read_payments(spark, data_dir), create_scratch_folder(spark, "forests")
    )


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "payments")
