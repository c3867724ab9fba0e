"""Point-in-time customer activity features from before the churn period, and their relationship to churn."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    date_format,
    least,
    lit,
    when,
)

from trunkline.functions.customers import (
    payment_failed,
    payment_succeeded,
    valid_rating,
)
from trunkline.functions.measures import mean, zero_if_null, ratio
from trunkline.functions.times import date_literal, is_month
from trunkline.operators.churn.rates import (
    CHURN_PERIOD_START,
    customer_count_aggregates,
)
from trunkline.operators.rows import deduplicate_rows

ACTIVITY_TABLES = (
    "usage_data",
    "support_tickets",
    "billing_payments",
    "network_quality",
)
POOR_CALL_DROP_RATE = 5
HIGH_INCIDENT_COUNT = 3
RECENT_MONTHS = 2

# Features that only the churn model uses.
MODEL_FEATURES = ("recent_data_usage_gb", "escalated_tickets", "avg_satisfaction")
_COUNT_COLUMNS = (
    "usage_months",
    "tickets",
    "unresolved_tickets",
    "escalated_tickets",
    "payments",
    "failed_payments",
    "late_payments",
)


@dataclass(frozen=True)
class Activity:
    """The four activity tables, filtered by a cutoff date to prevent data leakage from the churn period."""

    usage: DataFrame
    tickets: DataFrame
    payments: DataFrame
    measurements: DataFrame
    cutoff: date

    @classmethod
    def before(
        cls,
        usage: DataFrame,
        tickets: DataFrame,
        payments: DataFrame,
        measurements: DataFrame,
        cutoff: date = CHURN_PERIOD_START,
    ) -> "Activity":
        """Filter to rows dated before the cutoff. Usage is limited to months that had ended by then."""
        month = col("usage_month")
        cutoff_date = date_literal(cutoff)
        return cls(
            usage.filter(is_month(month) & (month < f"{cutoff:%Y-%m}")),
            tickets.filter(col("created_date") < cutoff_date),
            payments.filter(col("payment_date") < cutoff_date),
            measurements.filter(col("measurement_date") < cutoff_date),
            cutoff,
        )


def with_activity_features(customers: DataFrame, activity: Activity) -> DataFrame:
    """Add usage, support, billing and network features to a DataFrame with one row per ``customer_id``.

    Each table is pre-aggregated to one row per customer, so the joins are one-to-one, free of skew,
    and reuse the aggregations' partitioning.
    """
    cutoff = date_literal(activity.cutoff)
    resolved_date = col("resolved_date")
    usage = deduplicate_rows(
        activity.usage, "usage_id", "customer_id", "usage_month", "data_usage_gb"
    )
    payments = deduplicate_rows(
        activity.payments,
        "payment_id",
        "customer_id",
        "payment_date",
        "payment_status",
        "late_payment",
    )
    network = deduplicate_rows(
        activity.measurements,
        "quality_id",
        "customer_id",
        "call_drop_rate",
        "latency_ms",
    )
    is_recent = col("usage_month") >= date_format(
        add_months(cutoff, -RECENT_MONTHS), "yyyy-MM"
    )
    last_paid_date = F.max(when(payment_succeeded(), col("payment_date")))
    rollups = [
        usage.groupBy("customer_id").agg(
            count_distinct("usage_month").alias("usage_months"),
            mean("data_usage_gb").alias("avg_data_usage_gb"),
            mean(when(is_recent, col("data_usage_gb"))).alias("recent_data_usage_gb"),
        ),
        activity.tickets.groupBy("customer_id").agg(
            count("*").alias("tickets"),
            count_if(resolved_date.isNull() | (resolved_date >= cutoff)).alias(
                "unresolved_tickets"
            ),
            count_if("escalated").alias("escalated_tickets"),
            avg(valid_rating()).alias("avg_satisfaction"),
        ),
        payments.groupBy("customer_id").agg(
            count("*").alias("payments"),
            count_if(payment_failed()).alias("failed_payments"),
            count_if("late_payment").alias("late_payments"),
            date_diff(cutoff, last_paid_date).alias("days_since_payment"),
        ),
        network.groupBy("customer_id").agg(
            mean("call_drop_rate").alias("avg_call_drop_rate"),
            mean("latency_ms").alias("avg_latency_ms"),
        ),
    ]
    for rollup in rollups:
        customers = customers.join(rollup, "customer_id", "left")
    return customers.fillna(0, _COUNT_COLUMNS)


def churn_by_incidents(labels: DataFrame, activity: Activity) -> DataFrame:
    """Compute the churn rate and its lift over the overall rate, by incident type and prior incident count."""
    poor_measurements = activity.measurements.filter(
        col("call_drop_rate") > POOR_CALL_DROP_RATE
    )
    failed_payments = activity.payments.filter(payment_failed())
    factors = {
        "tickets": activity.tickets,
        "failed_payments": deduplicate_rows(
            failed_payments, "payment_id", "customer_id"
        ),
        "poor_network": deduplicate_rows(
            poor_measurements, "quality_id", "customer_id"
        ),
    }
    for factor, incidents in factors.items():
        per_customer = incidents.groupBy("customer_id").agg(count("*").alias(factor))
        labels = labels.join(per_customer, "customer_id", "left")

    capped_count = (
        least(zero_if_null("rows"), lit(HIGH_INCIDENT_COUNT))
        .cast("int")
        .alias("incidents")
    )
    grouped = labels.unpivot("churned", list(factors), "factor", "rows").groupBy(
        "factor", capped_count
    )
    factor_window = Window.partitionBy("factor")
    overall_rate = ratio(
        F.sum("churned").over(factor_window), F.sum("customers").over(factor_window)
    )
    rate = ratio("churned", "customers")
    return grouped.agg(*customer_count_aggregates()).withColumns(
        {"churn_share": rate, "lift": ratio(rate, overall_rate)}
    )
