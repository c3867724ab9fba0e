"""Detect early churn signals in monthly usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trunkline.functions.measures import ratio
from trunkline.functions.times import is_month, month_number
from trunkline.operators.rows import deduplicate_rows


def detect_usage_drops(usage: DataFrame, baseline_months: int = 3) -> DataFrame:
    """Find months where a customer's data usage is below half their average over the prior ``baseline_months``.

    Every baseline month must have a record. The window runs on one row per customer and month.
    """
    valid_usage = usage.filter(
        is_month(col("usage_month")) & col("data_usage_gb").isNotNull()
    )
    monthly_totals = (
        deduplicate_rows(
            valid_usage, "usage_id", "customer_id", "usage_month", "data_usage_gb"
        )
        .groupBy("customer_id", "usage_month")
        .agg(F.sum("data_usage_gb").alias("total"))
    )
    baseline_window = (
        Window.partitionBy("customer_id")
        .orderBy("month_no")
        .rangeBetween(-baseline_months, -1)
    )
    total = col("total")
    baseline_total = col("earlier")
    return (
        monthly_totals.withColumn("month_no", month_number(col("usage_month")))
        .withColumns(
            {
                "earlier": F.sum(total).over(baseline_window),
                "months": count("*").over(baseline_window),
            }
        )
        .filter((col("months") == baseline_months) & (baseline_total > 0))
        .filter(total * (2 * baseline_months) < baseline_total)
        .select(
            "customer_id",
            "usage_month",
            total.cast("decimal(38,2)").alias("data_usage_gb"),
            ratio(baseline_total, "months").alias("baseline_gb"),
            ratio(baseline_total - total * baseline_months, baseline_total).alias(
                "drop_share"
            ),
        )
    )
