"""Jobs that generate, publish, sample and validate the customer dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.draws import HashSampler
from trunkline.operators.churn import network, quality, rates, sampling, views
from trunkline.operators.rows import count_rows_and_keys, count_rows, with_total_row
from trunkline.operators.synthetic import choices, tables
from trunkline.operators.synthetic.population import (
    Population,
    generate_customer_ids,
    with_customer_number,
)
from trunkline.operators.synthetic.shares import compare_label_shares
from trunkline.operators.synthetic.tables import DEFAULT_NAMES, NameLists
from trunkline.schemas import CUSTOMER_TABLES
from trunkline.session import run_concurrently
from trunkline.sources.catalog import Schema
from trunkline.sources.inputs import (
    publish_table,
    read_customer_tables,
    read_table,
    read_tables,
)
from trunkline.sources.tables import save_table, save_tables
from trunkline.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def build_dataset(
    schema: Schema, customers: int, names: NameLists = DEFAULT_NAMES
) -> DataFrame:
    """Replace the schema's seven tables and four views with synthetic data for the given number of customers.

    Returns the row count and distinct customer count of each table, plus a total row. Also writes the total,
    churned and active customer counts and the churn rate to ``churn_summary``. The build is idempotent, even
    after an interrupted run.
    """
    schema.drop(tables=CUSTOMER_TABLES, views=reversed(views.VIEWS))
    generators = tables.get_table_generators(
        generate_customer_ids(schema.spark, customers), names
    )
    saved_tables = run_concurrently(
        schema.spark,
        lambda name, generate: schema.replace_table(name, generate()),
        generators,
    )
    publish_views(schema)

    churn_summary = (
        schema.table("churn_summary")
        .replace(rates.compute_overall_rate(saved_tables["churn_labels"]))
        .first()
    )
    log.info(
        "%s holds %d customers: %d churned, %d active, churn rate %s%%",
        schema.name,
        *churn_summary,
    )
    table_counts = count_rows_and_keys(schema.spark, saved_tables, "customer_id")
    return with_total_row(table_counts, F.max("keys").alias("customer_count"))


def publish_views(schema: Schema) -> None:
    """Create or replace the four analysis views over the schema's customer tables."""
    for view in views.VIEWS:
        schema.replace_view(view, views.render_view_sql(view, schema.qualified))


def churn_dataset_build(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str = "trunkline_synthetic",
    customers: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the full synthetic dataset. ``customers`` defaults to the customer count in ``data_dir``."""
    customer_count = (
        read_table(spark, data_dir, "customers").count()
        if customers is None
        else customers
    )
    return build_dataset(
        Schema(spark, schema, resolve_output_folder(spark, output)), customer_count
    )


def churn_views_publish(
    spark: SparkSession, data_dir: str, *, schema: str = "trunkline_customers"
) -> DataFrame:
    """Register the input tables in place, publish the analysis views and return each view's row count."""
    target_schema = Schema(spark, schema)
    for name in views.get_base_tables():
        publish_table(target_schema.entry(name), data_dir, name)
    publish_views(target_schema)
    return count_rows(
        {view: target_schema.read(view) for view in views.VIEWS}, "view_name"
    )


def churn_dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the seven customer tables, plus a total row."""
    return with_total_row(count_rows(read_customer_tables(spark, data_dir)))


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    names: NameLists = DEFAULT_NAMES,
    output: str | None = None,
) -> DataFrame:
    """Generate and save as many synthetic customers as there are real customers in ``data_dir``."""
    return _store_generated(
        tables.customers(_generate_population(spark, data_dir), names),
        "customers",
        output,
    )


def generate_accounts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate and save one synthetic account per customer."""
    return _store_generated(
        tables.build_accounts(_read_population(spark, data_dir)), "accounts", output
    )


def generate_usage_data(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate and save 4 to 23 months of usage for each customer."""
    population = Population.of(_read_population(spark, data_dir))
    return _store_generated(tables.usage_data(population), "usage_data", output)


def generate_support_tickets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate and save one to five support tickets for 60% of the customers."""
    population = Population.of(_read_population(spark, data_dir))
    return _store_generated(
        tables.support_tickets(population), "support_tickets", output
    )


def generate_billing_payments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate and save 7 to 24 payments for each customer."""
    population = Population.of(_read_population(spark, data_dir))
    return _store_generated(
        tables.billing_payments(population), "billing_payments", output
    )


def generate_network_quality(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate and save 11 to 80 weekly network measurements for 80% of the customers."""
    population = Population.of(_read_population(spark, data_dir))
    return _store_generated(
        tables.network_quality(population), "network_quality", output
    )


def generate_churn_labels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score each known customer's account, sample a churn label from the score and save it."""
    customers, accounts = read_tables(spark, data_dir, "customers", "accounts")
    labels = tables.churn_labels(accounts.join(customers, "customer_id", "left_semi"))
    return _store_generated(labels, "churn_labels", output)


def generated_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the generated gender, plan and contract distributions with the expected ones."""
    expected_distributions = {
        "gender": choices.GENDERS,
        "plan_type": choices.PLAN_TYPES,
        "contract_type": choices.CONTRACT_TYPES,
    }
    return compare_label_shares(
        _generate_population(spark, data_dir),
        HashSampler("number"),
        expected_distributions,
    )


def dense_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ordered, consecutive surrogate IDs to network measurements without a single-partition sort."""
    return network.with_surrogate_ids(read_table(spark, data_dir, "network_quality"))


def consistent_customer_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = 60,
    salt: int = 40,
    output: str | None = None,
) -> DataFrame:
    """Save all seven tables for a deterministic sample of customers and return row counts per customer."""
    sampled_tables = sampling.sample_customers(
        read_customer_tables(spark, data_dir), percent, salt
    )
    return sampling.count_rows_per_customer(save_tables(spark, sampled_tables, output))


def customer_data_quality_checks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check the customer tables for orphaned foreign keys, duplicates and invalid values; save the failing IDs."""
    customer_tables = read_customer_tables(spark, data_dir)
    checks = quality.customer_table_checks()
    failures = save_table(
        quality.find_failing_rows(customer_tables, checks), "failed_checks", output
    )
    return quality.summarise_checks(customer_tables, checks, failures)


def _generate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate_customer_ids(
        spark, read_table(spark, data_dir, "customers").count()
    )


def _read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_customer_number(read_table(spark, data_dir, "customers"))


def _store_generated(df: DataFrame, name: str, output: str | None) -> DataFrame:
    saved_df = save_table(df, name, output)
    log.info("generated %d rows of %s", saved_df.count(), name)
    return saved_df
