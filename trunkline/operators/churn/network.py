"""Network quality reports. Measurements can be heavily skewed towards a single fleet customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    lit,
    percentile_approx,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from trunkline.functions.identifiers import format_padded_id
from trunkline.functions.measures import zero_if_null, ratio
from trunkline.operators.lookup import lookup_join
from trunkline.operators.ordered import Ordering, with_row_number
from trunkline.operators.rows import union_all, deduplicate_rows

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def with_surrogate_ids(measurements: DataFrame) -> DataFrame:
    """Number the distinct measurements from 1 by customer, date and id, and derive a surrogate key from that."""
    ordering = Ordering.of(
        measurements,
        ["customer_id", "measurement_date", "quality_id"],
        drop_copies=True,
    )
    keys = measurements.select("quality_id", "customer_id", "measurement_date")
    numbered = with_row_number(keys, ordering, "row_num")
    return numbered.withColumn(
        "surrogate_id", format_padded_id("QUA", col("row_num"), 8)
    )


def aggregate_weekly_by_city(
    measurements: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute mean speed, latency and drop rate, and minimum availability, by city and week.

    Pre-aggregating by customer and week removes skew from the join and turns the distinct
    customer count into a plain count.
    """
    avg_metrics = {
        "avg_download_mbps": "avg_download_speed_mbps",
        "avg_latency_ms": "latency_ms",
        "avg_call_drop_rate": "call_drop_rate",
    }
    week = trunc("measurement_date", "week").alias("week_start")
    customer_weeks = (
        deduplicate_rows(
            measurements,
            "quality_id",
            "customer_id",
            week,
            "network_availability",
            *avg_metrics.values(),
        )
        .groupBy("customer_id", "week_start")
        .agg(
            F.count("*").alias("rows"),
            F.min("network_availability").alias("availability"),
            *_sums_and_counts(*avg_metrics.values()),
        )
    )
    return (
        customer_weeks.join(customers, "customer_id", "left")
        .groupBy("state", "city", "week_start")
        .agg(
            F.sum("rows").alias("measurements"),
            F.count("*").alias("customers"),
            *(_pooled_mean(metric).alias(name) for name, metric in avg_metrics.items()),
            F.min("availability").alias("min_availability"),
        )
    )


def compute_quality_before_tickets(
    tickets: DataFrame, measurements: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute the customer's network quality over the ``lookback_days`` ending on each ticket's creation date.

    To avoid a range join, tickets and measurements are unioned and aggregated to one row per customer
    and day, and a sliding window runs over those daily rows.
    """
    metrics = ("call_drop_rate", "latency_ms")
    measurement_events = deduplicate_rows(
        measurements,
        "quality_id",
        "customer_id",
        col("measurement_date").alias("day"),
        *metrics,
    )
    ticket_events = tickets.filter(col("customer_id").isNotNull()).select(
        "customer_id", col("created_date").alias("day"), lit(True).alias("has_ticket")
    )
    customer_days = (
        union_all([measurement_events, ticket_events])
        .groupBy("customer_id", "day")
        .agg(
            bool_or("has_ticket").alias("has_ticket"),
            F.count("quality_id").alias("rows"),
            *_sums_and_counts(*metrics),
        )
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("day_no")
    lookback_window = cumulative_window.rangeBetween(1 - lookback_days, 0)
    rolling_quality = customer_days.withColumn("day_no", unix_date("day")).select(
        _customer_day_key("day"),
        "has_ticket",
        F.sum("rows").over(lookback_window).alias("measurements"),
        *(
            _pooled_mean(metric, over=lookback_window).alias(f"avg_{metric}")
            for metric in metrics
        ),
        F.max(when(col("rows") > 0, col("day")))
        .over(cumulative_window)
        .alias("last_measurement_date"),
    )
    keyed_tickets = tickets.select(
        "ticket_id", "customer_id", "created_date", _customer_day_key("created_date")
    )
    ticket_days = rolling_quality.filter("has_ticket").drop("has_ticket")
    enriched = lookup_join(
        keyed_tickets, ticket_days, "customer_day", "left", spread_by="ticket_id"
    )
    return enriched.drop("customer_day").withColumn(
        "measurements", zero_if_null("measurements")
    )


def estimate_latency_percentiles(
    measurements: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate p50, p95 and p99 latency by state and month, using mergeable sketches of bounded size."""
    month = trunc("measurement_date", "month").alias("measurement_month")
    with_latency = measurements.filter(col("latency_ms").isNotNull())
    states = customers.select("customer_id", "state")
    with_state = lookup_join(
        with_latency, states, "customer_id", "left", spread_by="quality_id"
    )
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "latency", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    latency = col("latency_ms").cast("double").alias("latency")
    deduplicated = deduplicate_rows(with_state, "quality_id", "state", month, latency)
    return deduplicated.groupBy("state", "measurement_month").agg(
        F.count("*").alias("measurements"),
        *(
            estimates[index].alias(f"p{percentile}_latency_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )


def _sums_and_counts(*metrics: str) -> list[Column]:
    sums = [F.sum(metric).alias(f"sum_{metric}") for metric in metrics]
    return sums + [F.count(metric).alias(f"count_{metric}") for metric in metrics]


def _pooled_mean(metric: str, over: WindowSpec | None = None) -> Column:
    """Compute a metric's mean from the partial aggregates of ``_sums_and_counts``, per group or over a window."""
    total = F.sum(f"sum_{metric}")
    count = F.sum(f"count_{metric}")
    return (
        ratio(total, count)
        if over is None
        else ratio(total.over(over), count.over(over))
    )


def _customer_day_key(date_col: str) -> Column:
    return concat("customer_id", lit("/"), col(date_col).cast("string")).alias(
        "customer_day"
    )
