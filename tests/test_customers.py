"""Tests for the churn risk scorecard, published views and persisted data quality check results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.support import (
    assert_matches_sql,
    rows_of,
    read_output_table,
    collect_sorted_tuples,
    write_rows,
)
from trunkline.operators.churn.views import VIEWS
from trunkline.plans import churn, dataset
from trunkline.schemas import SCHEMAS
from trunkline.sources.catalog import Schema
from trunkline.sources.inputs import read_table
from trunkline.sources.tables import Table
from trunkline.specs import load_expected_sql

SQL = load_expected_sql()


def test_churn_risk_score_edge_cases(spark, data):
    cases = [
        ("Month-to-Month", 1, "149.99", False, 85, True),
        ("Month-to-Month", 6, "100.01", False, 80, False),
        ("One Year", 11, "100.00", True, 40, False),
        ("Two Year", 12, "30", None, 15, False),
        ("month-to-month", 36, "30", True, 15, False),
        ("Two Year", 37, "30", True, 0, False),
        (None, None, "-1", None, 15, False),
    ]
    accounts = [
        {
            "account_id": str(n),
            "customer_id": str(n),
            "contract_type": contract,
            "tenure_months": tenure,
            "monthly_charge": Decimal(charge),
            "autopay_enabled": autopay,
        }
        for n, (contract, tenure, charge, autopay, _, _) in enumerate(cases)
    ]
    scores = collect_sorted_tuples(
        churn.churn_risk_scores(spark, data.fill(accounts=accounts))
    )
    assert [row[-2:] for row in scores] == [case[-2:] for case in cases]


def test_churn_rate_rounds_half_up(spark, data):
    labels = [
        {"customer_id": str(n), "account_id": "A", "churned": int(n == 0)}
        for n in range(32)
    ]
    assert collect_sorted_tuples(
        churn.churn_rate_overall(spark, data.fill(churn_labels=labels))
    ) == [(32, 1, 31, Decimal("3.13"))]


def test_high_risk_customers_are_sorted_by_descending_score(spark, test_data):
    scores = [
        row["churn_probability_score"]
        for row in rows_of(churn.high_risk_customers(spark, str(test_data / "sf0.01")))
    ]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] > scores[-1] > 60


def test_published_views_match_reference_sql_and_reflect_table_updates(
    spark, awkward, output
):
    dataset.churn_views_publish(spark, awkward, schema="published")
    assert_matches_sql(
        dataset.churn_views_publish(spark, awkward, schema="published"),
        SQL["churn_views_publish"],
        awkward,
    )
    schema = Schema(spark, "published", output)
    for view in VIEWS:
        assert_matches_sql(schema.read(view), SQL[view], awkward)

    schema.replace_table(
        "churn_labels", schema.read("churn_labels").filter("churned = 1")
    )
    assert collect_sorted_tuples(
        schema.read("customer_360").select("churned").distinct()
    ) == [(1,)]
    assert schema.read("high_risk_customers").count() == 0


def test_published_views_reflect_appends_overwrites_and_new_files(
    spark, awkward, tmp_path
):
    customers_table = Table(spark, f"{tmp_path}/customers")
    customers_df = read_table(spark, awkward, "customers")
    for bucket in (1, 2):
        customers_table.append(
            customers_df.filter(f"pmod(hash(customer_id), 3) = {bucket}"),
            f"part-{bucket}",
        )
    for name in ("accounts", "churn_labels", "support_tickets"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward}/{name}.parquet")
    write_rows(
        tmp_path / "usage_data.parquet" / "a.parquet",
        SCHEMAS["usage_data"],
        [{"customer_id": "A"}],
    )
    dataset.churn_views_publish(spark, str(tmp_path), schema="live")

    def get_customer_ids(view):
        return collect_sorted_tuples(spark.table(f"live.{view}"), "customer_id")

    initial_ids = get_customer_ids("customer_360")
    Table(spark, f"{tmp_path}/customers").append(
        customers_df.filter("pmod(hash(customer_id), 3) = 0"), "part-0"
    )
    assert (
        initial_ids
        != get_customer_ids("customer_360")
        == collect_sorted_tuples(churn.customer_360(spark, awkward), "customer_id")
    )
    customers_table.replace(
        customers_df.filter(customers_df.customer_id == initial_ids[0][0])
    )
    assert get_customer_ids("customer_360") == initial_ids[:1]

    write_rows(
        tmp_path / "usage_data.parquet" / "b.parquet",
        SCHEMAS["usage_data"],
        [{"customer_id": "B"}],
    )
    assert get_customer_ids("latest_usage") == [("A",), ("B",)]


def test_dataset_build_writes_churn_summary(spark, output):
    table_sizes_df = dataset.churn_dataset_build(
        spark, "", schema="summarised", customers=40, output=output
    )
    churned_count = spark.table("summarised.churn_labels").filter("churned = 1").count()
    assert collect_sorted_tuples(
        read_output_table(table_sizes_df, output, "churn_summary")
    ) == [(40, churned_count, 40 - churned_count, 2.5 * churned_count)]


def test_failed_rows_are_written_with_table_and_check_name(spark, data, output):
    payment = {
        "payment_id": "P1",
        "customer_id": "nobody",
        "payment_date": date(2024, 1, 1),
        "late_payment": True,
        "days_late": 0,
    }
    data_dir = data.fill(
        customers=[{"customer_id": "C1", "credit_score": 851}],
        billing_payments=[payment] * 3,
    )
    summary_df = dataset.customer_data_quality_checks(spark, data_dir, output=output)

    assert collect_sorted_tuples(
        read_output_table(summary_df, output, "failed_checks")
    ) == [
        ("billing_payments", "P1", "late_mismatch", 3),
        ("billing_payments", "P1", "repeated_row", 2),
        ("billing_payments", "P1", "unknown_customer", 3),
        ("customers", "C1", "credit_range", 1),
        ("customers", "C1", "no_account", 1),
    ]
    assert Counter(
        failed_count
        for (failed_count,) in collect_sorted_tuples(summary_df, "failed_rows")
    ) == {0: 12, 1: 2, 2: 1, 3: 2}
