"""Jobs that profile customers and report on churn and churn risk."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.churn import activity, rates, risk, views
from trunkline.operators.churn.activity import ACTIVITY_TABLES, Activity
from trunkline.operators.churn.rates import CHURN_PERIOD_START
from trunkline.sources.inputs import read_table, read_tables


def customer_support_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ticket counts, mean satisfaction, mean resolution time and escalations per customer."""
    return views.evaluate(
        "customer_support_summary", partial(read_table, spark, data_dir)
    )


def latest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest usage month, with mean usage and extra charges over all months."""
    return views.evaluate("latest_usage", partial(read_table, spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with demographics, account details, churn outcome and risk score."""
    return views.evaluate("customer_360", partial(read_table, spark, data_dir))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active high-risk customers with their support history, highest score first."""
    return views.evaluate("high_risk_customers", partial(read_table, spark, data_dir))


def churn_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, churned and active customer counts and the overall churn rate."""
    return rates.compute_overall_rate(read_table(spark, data_dir, "churn_labels"))


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each plan type."""
    return rates.compute_rate_by(
        _read_labelled_accounts(spark, data_dir), ["plan_type"]
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates for every combination of plan, contract and state, with all subtotals."""
    joined_df = _read_labelled_accounts(spark, data_dir).join(
        read_table(spark, data_dir, "customers"), "customer_id"
    )
    return rates.compute_rate_cube(joined_df, ["plan_type", "contract_type", "state"])


def churn_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise churn and lost monthly revenue by month and churn reason."""
    return rates.summarise_reasons_by_month(
        *read_tables(spark, data_dir, "churn_labels", "accounts")
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, *, start: date = CHURN_PERIOD_START
) -> DataFrame:
    """Compute retention per quarterly registration cohort at each month end of the churn period."""
    return rates.cohort_retention(
        *read_tables(spark, data_dir, "customers", "churn_labels"), start
    )


def churn_survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival probability by month of tenure for each contract type."""
    return rates.compute_survival_curves(
        _read_labelled_accounts(spark, data_dir), "contract_type"
    )


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's churn score and the scorecard rules that contributed to it."""
    return risk.compute_score_breakdown(read_table(spark, data_dir, "accounts"))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise active customers' monthly charges, weighted by churn risk, by plan and contract."""
    return risk.revenue_at_risk(
        risk.compute_expected_losses(_read_labelled_accounts(spark, data_dir))
    )


def retention_call_list(
    spark: SparkSession, data_dir: str, *, per_state: int = 20
) -> DataFrame:
    """List the active customers with the highest expected revenue loss in each state."""
    expected_losses_df = risk.compute_expected_losses(
        _read_labelled_accounts(spark, data_dir)
    )
    return risk.build_call_list(
        expected_losses_df, read_table(spark, data_dir, "customers"), per_state
    )


def scorecard_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed churn at each risk score, with precision and recall at that threshold."""
    return risk.compute_calibration(_read_labelled_accounts(spark, data_dir))


def customer_activity_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CHURN_PERIOD_START
) -> DataFrame:
    """Build usage, support, billing and network features per labelled customer from data before the cutoff."""
    labels_df, *activity_dfs = read_tables(
        spark, data_dir, "churn_labels", *ACTIVITY_TABLES
    )
    prior_activity = Activity.before(*activity_dfs, cutoff)
    features_df = activity.with_activity_features(
        labels_df.select("customer_id", "churned"), prior_activity
    )
    return features_df.drop(*activity.MODEL_FEATURES)


def churn_by_service_experience(
    spark: SparkSession, data_dir: str, *, cutoff: date = CHURN_PERIOD_START
) -> DataFrame:
    """Break down churn by tickets, failed payments and poor network measurements before the cutoff."""
    labels_df, *activity_dfs = read_tables(
        spark, data_dir, "churn_labels", *ACTIVITY_TABLES
    )
    return activity.churn_by_incidents(
        labels_df, Activity.before(*activity_dfs, cutoff)
    )


def _read_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.join_labels(*read_tables(spark, data_dir, "accounts", "churn_labels"))
