"""Reports on support tickets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, greatest, when

from trunkline.functions.customers import valid_rating
from trunkline.functions.measures import zero_if_null, ratio
from trunkline.operators.ranking import nearest_rank, with_cumulative_counts


def build_resolution_report(tickets: DataFrame) -> DataFrame:
    """Summarise resolution time, escalation rate and satisfaction by ticket type and priority.

    Resolution time is derived from ``created_date`` and ``resolved_date``. Exact percentiles are computed
    from a histogram of days, which avoids collecting or sorting each group's tickets.
    """
    group_cols = ["ticket_type", "priority"]
    days = date_diff("resolved_date", "created_date")
    histogram = tickets.groupBy(*group_cols, when(days >= 0, days).alias("days")).agg(
        count("*").alias("count"),
        count_if("escalated").alias("escalations"),
        F.sum(valid_rating()).alias("rating_sum"),
        count(valid_rating()).alias("ratings"),
    )
    return (
        with_cumulative_counts(histogram, group_cols, "days", "count")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("tickets"),
            zero_if_null(F.sum(when(col("days").isNotNull(), col("count")))).alias(
                "resolved_tickets"
            ),
            nearest_rank("days", 50).alias("median_days"),
            nearest_rank("days", 90).alias("p90_days"),
            ratio(F.sum("escalations"), F.sum("count")).alias("escalated_share"),
            ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_satisfaction"),
        )
    )


def compute_daily_backlog(tickets: DataFrame) -> DataFrame:
    """Count opened, resolved and outstanding tickets per priority for each day with activity.

    A ticket whose resolved date precedes its created date is treated as resolved on the created date.
    """
    resolved_on = when(
        col("resolved_date").isNotNull(), greatest("resolved_date", "created_date")
    )
    daily_counts = (
        tickets.select(
            "priority",
            col("created_date").alias("opened"),
            resolved_on.alias("resolved"),
        )
        .unpivot("priority", ["opened", "resolved"], "change", "report_date")
        .filter(col("report_date").isNotNull())
        .groupBy("priority", "report_date")
        .agg(
            *(
                count_if(col("change") == change).alias(change)
                for change in ("opened", "resolved")
            )
        )
    )
    cumulative_window = Window.partitionBy("priority").orderBy("report_date")
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("resolved")).over(cumulative_window)
    )
