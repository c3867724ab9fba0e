"""Jobs that report on usage, billing, support and the network."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.churn import billing, network, support, usage
from trunkline.sources.inputs import read_table, read_tables


def usage_drop_alerts(
    spark: SparkSession, data_dir: str, *, baseline_months: int = 3
) -> DataFrame:
    """Find the months in which a customer's data usage fell below half of their recent baseline."""
    return usage.detect_usage_drops(
        read_table(spark, data_dir, "usage_data"), baseline_months
    )


def monthly_billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts collected, failures and late payments by month and payment method, with a running total."""
    return billing.build_monthly_report(read_table(spark, data_dir, "billing_payments"))


def failed_payment_streaks(
    spark: SparkSession, data_dir: str, *, least_failures: int = 2
) -> DataFrame:
    """Find each customer's streaks of consecutive failed payments and whether a successful payment followed."""
    return billing.find_failure_streaks(
        read_table(spark, data_dir, "billing_payments"), least_failures
    )


def payments_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who were charged after churning, with the amounts charged."""
    return billing.find_post_churn_charges(
        *read_tables(spark, data_dir, "billing_payments", "churn_labels")
    )


def ticket_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution times, escalation and satisfaction by ticket type and priority."""
    return support.build_resolution_report(
        read_table(spark, data_dir, "support_tickets")
    )


def ticket_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets opened, resolved and still open, by day and priority."""
    return support.compute_daily_backlog(read_table(spark, data_dir, "support_tickets"))


def network_quality_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network quality by city and week."""
    return network.aggregate_weekly_by_city(
        *read_tables(spark, data_dir, "network_quality", "customers")
    )


def network_before_tickets(
    spark: SparkSession, data_dir: str, *, days: int = 28
) -> DataFrame:
    """Enrich each ticket with its customer's network quality over a lookback window of ``days`` days."""
    return network.compute_quality_before_tickets(
        *read_tables(spark, data_dir, "support_tickets", "network_quality"), days
    )


def network_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency by state and month."""
    return network.estimate_latency_percentiles(
        *read_tables(spark, data_dir, "network_quality", "customers")
    )
