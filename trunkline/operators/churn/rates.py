"""Churn rate, churn reason, cohort retention and survival reports.

Each report first aggregates customers to a few rows per group; window functions run only on those aggregates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    last_day,
    product,
    trunc,
    when,
)

from trunkline.functions.customers import has_churned
from trunkline.functions.measures import sum_amounts, percentage, ratio
from trunkline.functions.times import date_literal

# The churn labels cover the six months starting on this date.
CHURN_PERIOD_START = date(2024, 5, 1)
CHURN_PERIOD_MONTHS = 6


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join customers or accounts to their labels, adding the ``churned`` column."""
    return df.join(labels.select("customer_id", "churned"), "customer_id")


def customer_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``customers`` and ``churned`` counts."""
    return [count("*").alias("customers"), count_if(has_churned()).alias("churned")]


def compute_overall_rate(labels: DataFrame) -> DataFrame:
    """Return one row with total, churned and active customer counts and the churn rate as a percentage."""
    counts = labels.agg(*customer_count_aggregates()).withColumnRenamed(
        "customers", "total"
    )
    return counts.withColumns(
        {
            "active": col("total") - col("churned"),
            "churn_rate": percentage("churned", "total"),
        }
    )


def compute_rate_by(labelled_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the churn rate as a percentage, grouped by ``dimensions``."""
    counts = labelled_df.groupBy(*dimensions).agg(*customer_count_aggregates())
    return counts.withColumn("churn_rate", percentage("churned", "customers"))


def compute_rate_cube(labelled_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the churn rate, as in ``compute_rate_by``, for every subset of ``dimensions``.

    ``summed_over`` is the grouping ID: a bitmask of the rolled-up dimensions, with the last as the lowest bit.
    The cube runs on pre-aggregated counts to avoid replicating customer rows for every grouping set.
    """
    base_counts = labelled_df.groupBy(*dimensions).agg(*customer_count_aggregates())
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("summed_over"),
        F.sum("customers").alias("customers"),
        F.sum("churned").alias("churned"),
    )
    rate = percentage("churned", "customers").alias("churn_rate")
    return cube.select("summed_over", *dimensions, "customers", "churned", rate)


def summarise_reasons_by_month(labels: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate churned customers and lost monthly charges by churn month and reason."""
    charges = accounts.groupBy("customer_id").agg(
        F.sum("monthly_charge").alias("charge")
    )
    reason_totals = (
        labels.filter(has_churned())
        .join(charges, "customer_id", "left")
        .groupBy(trunc("churn_date", "month").alias("churn_month"), "churn_reason")
        .agg(
            count("*").alias("customers"),
            sum_amounts("charge").alias("lost_monthly_charge"),
        )
    )
    share = ratio(
        "customers", F.sum("customers").over(Window.partitionBy("churn_month"))
    )
    return reason_totals.select(
        "churn_month",
        "churn_reason",
        "customers",
        share.alias("share_of_month"),
        "lost_monthly_charge",
    )


def cohort_retention(
    customers: DataFrame,
    labels: DataFrame,
    start: date = CHURN_PERIOD_START,
    months: int = CHURN_PERIOD_MONTHS,
) -> DataFrame:
    """Compute month-end retention for each quarterly registration cohort.

    Cohorts include customers who registered before ``start``. Churned customers with no churn date are excluded.
    """
    cohort_members = (
        customers.filter(col("registration_date") < date_literal(start))
        .join(labels, "customer_id")
        .filter(~has_churned() | col("churn_date").isNotNull())
    )
    counts_by_churn_month = cohort_members.groupBy(
        trunc("registration_date", "quarter").alias("cohort"),
        when(has_churned(), last_day("churn_date")).alias("gone_by"),
    ).count()
    month_ends = array(
        *(last_day(add_months(date_literal(start), month)) for month in range(months))
    )
    retained_count = when(col("gone_by") <= col("month_end"), 0).otherwise(col("count"))
    return (
        counts_by_churn_month.withColumn("month_end", explode(month_ends))
        .groupBy("cohort", "month_end")
        .agg(
            F.sum("count").alias("cohort_size"), F.sum(retained_count).alias("retained")
        )
        .withColumn("retention", ratio("retained", "cohort_size"))
    )


def compute_survival_curves(labelled_accounts: DataFrame, group_col: str) -> DataFrame:
    """Estimate the Kaplan-Meier probability of surviving beyond each tenure month, grouped by ``group_col``."""
    valid_accounts = labelled_accounts.filter(col("tenure_months") >= 0)
    tenure_counts = valid_accounts.groupBy(group_col, "tenure_months").agg(
        *customer_count_aggregates()
    )
    group_window = Window.partitionBy(group_col)
    at_risk = F.sum("customers").over(group_window.orderBy(desc("tenure_months")))
    survival = product(1 - ratio("churned", "at_risk")).over(
        group_window.orderBy("tenure_months")
    )
    risk_table = tenure_counts.select(
        group_col, "tenure_months", at_risk.alias("at_risk"), "churned"
    )
    return risk_table.withColumn("survival", survival)
