"""Payment reports: amounts collected, failure streaks and post-churn charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    struct,
    trunc,
    when,
)

from trunkline.functions.customers import has_churned, payment_failed, payment_succeeded
from trunkline.functions.measures import sum_amounts
from trunkline.operators.lookup import lookup_join
from trunkline.operators.ordered import Ordering, with_following_min
from trunkline.operators.rows import deduplicate_rows


def build_monthly_report(payments: DataFrame) -> DataFrame:
    """Aggregate payments, failures, lateness and amount collected by month and method, with a running total."""
    monthly = (
        deduplicate_rows(
            payments,
            "payment_id",
            trunc("payment_date", "month").alias("payment_month"),
            "payment_method",
            "payment_status",
            "amount",
            "late_payment",
            "days_late",
        )
        .groupBy("payment_month", "payment_method")
        .agg(
            count("*").alias("payments"),
            count_if(payment_failed()).alias("failed_payments"),
            count_if("late_payment").alias("late_payments"),
            avg(when(col("late_payment"), col("days_late"))).alias("avg_days_late"),
            sum_amounts(when(payment_succeeded(), col("amount"))).alias("collected"),
        )
    )
    cumulative_window = Window.partitionBy("payment_method").orderBy("payment_month")
    return monthly.withColumn(
        "collected_to_date", F.sum("collected").over(cumulative_window)
    )


def find_failure_streaks(payments: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find each customer's streaks of consecutive failed payments, with the date of the next successful payment.

    Failures belong to the same streak if they share the same next successful payment. That payment is found
    using ``with_following_min``, so even a heavily skewed customer is distributed across many tasks.
    """
    attempts = payments.filter(payment_succeeded() | payment_failed()).select(
        "customer_id",
        "payment_date",
        "payment_id",
        "amount",
        payment_failed().alias("failed"),
    )
    sort_cols = ["payment_date", "payment_id"]
    ordering = Ordering.of(
        attempts, sort_cols, group_by=["customer_id"], drop_copies=True
    )
    streaks = (
        with_following_min(
            attempts, ordering, when(~col("failed"), struct(*sort_cols)), "recovery"
        )
        .filter("failed")
        .groupBy("customer_id", "recovery")
        .agg(
            F.min(struct(*sort_cols)).alias("first"),
            F.max("payment_date").alias("last_date"),
            count("*").alias("failures"),
            sum_amounts("amount").alias("failed_amount"),
        )
    )
    return streaks.filter(col("failures") >= min_failures).select(
        "customer_id",
        col("first.payment_id").alias("first_payment_id"),
        col("first.payment_date").alias("first_date"),
        "last_date",
        "failures",
        "failed_amount",
        col("recovery.payment_date").alias("recovered_date"),
    )


def find_post_churn_charges(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the count, net amount and latest date of each customer's successful payments after churning."""
    churned = labels.filter(has_churned() & col("churn_date").isNotNull()).select(
        "customer_id", "churn_date"
    )
    charges = lookup_join(
        payments.filter(payment_succeeded()),
        churned,
        "customer_id",
        spread_by="payment_id",
    )
    post_churn_charges = charges.filter(col("payment_date") > col("churn_date"))
    return (
        deduplicate_rows(
            post_churn_charges,
            "payment_id",
            "customer_id",
            "churn_date",
            "payment_date",
            "amount",
        )
        .groupBy("customer_id", "churn_date")
        .agg(
            count("*").alias("payments"),
            sum_amounts("amount").alias("net_amount"),
            F.max("payment_date").alias("last_payment_date"),
        )
        .withColumn("days_after_churn", date_diff("last_payment_date", "churn_date"))
    )
