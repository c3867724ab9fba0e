"""Incrementally update per-customer usage summaries as usage records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trunkline.functions.measures import mean
from trunkline.operators.churn.views import USAGE_MEASURES
from trunkline.sources.tables import KeyedTable
from trunkline.sources.workspace import resolve_output_folder
from trunkline.streaming.feeds import backfill, create_table_source
from trunkline.streaming.repeats import pre_deduplicate
from trunkline.streaming.runner import StreamJob


def usage_summary(usage_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each batch's updated customer summaries into ``usage_summary``.

    The state holds each customer's sums and counts, so historical data is never rescanned. It also retains
    every record ID for deduplication, because duplicates can arrive arbitrarily late.
    """
    summary_df = (
        pre_deduplicate(
            usage_df.select("usage_id", "customer_id", "usage_month", *USAGE_MEASURES)
        )
        .dropDuplicates(["usage_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("records"),
            F.max("usage_month").alias("latest_month"),
            *(mean(measure).alias(f"avg_{measure}") for measure in USAGE_MEASURES),
        )
    )
    schema_ddl = summary_df.schema.toDDL()
    summary_table = KeyedTable(
        usage_df.sparkSession, f"{folder}/usage_summary", schema_ddl, ["customer_id"]
    )
    return StreamJob(
        summary_df, folder, summary_table, summary_table.upsert, output_mode="update"
    )


def stream_usage_summary_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream usage records and upsert each customer's usage summary."""
    folder = resolve_output_folder(spark, output)
    usage_source = create_table_source(spark, data_dir, "usage_data", folder)
    return backfill(usage_summary(usage_source.stream(), folder), usage_source)
