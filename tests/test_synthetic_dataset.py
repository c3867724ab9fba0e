"""Compare the generated tables row by row with a pure-Python reference implementation."""

import re
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql.functions import avg, col

from tests.murmur3 import Bigint, absolute_hash
from tests.support import (
    assert_same_rows,
    read_input_rows,
    rows_of,
    read_output_table,
    collect_sorted_tuples,
)
from trunkline.functions.draws import CascadingChoice, HashSampler, WeightedChoice
from trunkline.functions.identifiers import format_padded_id
from trunkline.operators.churn.views import VIEWS
from trunkline.operators.synthetic import choices
from trunkline.operators.synthetic.tables import NameLists
from trunkline.plans import churn, dataset
from trunkline.schemas import CUSTOMER_TABLES
from trunkline.sources.catalog import Schema
from trunkline.sources.inputs import read_table


def parse_customer_ids(folder):
    ids = sorted(row["customer_id"] for row in read_input_rows(folder, "customers"))
    return [
        (raw_id, Bigint(raw_id[4:]))
        for raw_id in ids
        if re.fullmatch("CUST[0-9]{1,18}", raw_id)
    ]


def day(offset):
    return date(2023, 1, 1) + timedelta(days=offset)


def expected_uniform_value(low, width, hash_value):
    return (Decimal(low) + Decimal(width) * (hash_value % 10000) / 10000).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def expected_weighted_choice(choice, hash_value):
    return [label for label, weight in choice.weights.items() for _ in range(weight)][
        hash_value % 100
    ]


def expected_cascading_choice(hash_fn, first_salt, thresholds, labels):
    return next(
        (
            labels[n]
            for n, threshold in enumerate(thresholds)
            if hash_fn(first_salt + n) % 100 < threshold
        ),
        labels[-1],
    )


def with_ids(rows, id_column, id_format):
    return [
        {id_column: id_format % row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]


@pytest.fixture(params=["sample", "awkward"])
def folder(request, test_data, awkward):
    return awkward if request.param == "awkward" else str(test_data / "sf0.001")


def test_customers(spark, folder):
    def make_customer(customer_number):
        hash_fn = partial(absolute_hash, Bigint(customer_number))
        return {
            "customer_id": f"CUST{customer_number:06d}",
            "first_name": expected_weighted_choice(choices.FIRST_NAMES, hash_fn(1)),
            "last_name": expected_weighted_choice(choices.LAST_NAMES, hash_fn(2)),
            "age": 18 + hash_fn(6) % 57,
            "gender": ["M", "F", "Other"][hash_fn(3) % 100 // 48],
            "state": expected_weighted_choice(choices.STATES, hash_fn(4)),
            "city": expected_weighted_choice(choices.CITIES, hash_fn(5)),
            "credit_score": 300 + hash_fn(7) % 550,
            "registration_date": day(hash_fn(8) % 730),
        }

    expected = map(
        make_customer, range(1, len(read_input_rows(folder, "customers")) + 1)
    )
    assert_same_rows(rows_of(dataset.generate_customers(spark, folder)), expected)


def test_accounts(spark, folder):
    def make_account(customer_id, customer_number):
        hash_fn = partial(absolute_hash, customer_number)
        flags = {
            "paperless_billing": (16, 60),
            "autopay_enabled": (20, 65),
            "device_protection": (23, 40),
            "tech_support": (24, 35),
            "family_plan": (25, 30),
        }
        methods = ["Credit Card", "Bank Transfer", "Electronic Check", "Mailed Check"]
        return {
            "account_id": f"ACC{customer_number:06d}",
            "customer_id": customer_id,
            "plan_type": expected_cascading_choice(
                hash_fn, 10, [25, 60, 85], ["Basic", "Standard", "Premium", "Unlimited"]
            ),
            "monthly_charge": expected_uniform_value(30, 120, hash_fn(13)),
            "contract_type": expected_cascading_choice(
                hash_fn, 14, [50, 80], ["Month-to-Month", "One Year", "Two Year"]
            ),
            "payment_method": expected_cascading_choice(
                hash_fn, 17, [40, 70, 90], methods
            ),
            "tenure_months": 1 + hash_fn(21) % 71,
            "total_charges": expected_uniform_value(100, 9900, hash_fn(22)),
            "num_lines": expected_cascading_choice(
                hash_fn, 26, [40, 70, 85, 95], [1, 2, 3, 4, 5]
            ),
            **{
                name: hash_fn(salt) % 100 < threshold
                for name, (salt, threshold) in flags.items()
            },
        }

    assert_same_rows(
        rows_of(dataset.generate_accounts(spark, folder)),
        (make_account(*customer) for customer in parse_customer_ids(folder)),
    )


def test_usage(spark, folder):
    def make_usage_rows(customer_id, customer_number):
        start_month = day(absolute_hash(customer_number, 30) % 300).month - 1
        for month_index in range(
            start_month, start_month + 4 + absolute_hash(customer_number, 31) % 20
        ):
            month = f"{2023 + month_index // 12}-{month_index % 12 + 1:02d}"
            hash_fn = partial(absolute_hash, customer_id, month)
            yield {
                "customer_id": customer_id,
                "usage_month": month,
                "voice_minutes": hash_fn(1) % 3000,
                "sms_count": hash_fn(2) % 1000,
                "data_usage_gb": Decimal(hash_fn(3) % 10000).scaleb(-2),
                "roaming_charges": Decimal(hash_fn(4) % 5000).scaleb(-2),
                "overage_charges": Decimal(hash_fn(5) % 3000).scaleb(-2),
                "international_calls": hash_fn(6) % 100,
                "peak_usage_hours": hash_fn(7) % 200,
            }

    expected = with_ids(
        (
            row
            for customer in parse_customer_ids(folder)
            for row in make_usage_rows(*customer)
        ),
        "usage_id",
        "USG%08d",
    )
    assert_same_rows(rows_of(dataset.generate_usage_data(spark, folder)), expected)


def test_tickets(spark, folder):
    def make_tickets(customer_id, customer_number):
        for ticket_number in range(1, 2 + absolute_hash(customer_number, 41) % 5):
            hash_fn = partial(absolute_hash, customer_number, ticket_number)
            resolution_days = 1 + hash_fn(5) % 14 if hash_fn(6) % 100 > 20 else None
            yield {
                "customer_id": customer_id,
                "ticket_type": expected_weighted_choice(
                    choices.TICKET_TYPES, hash_fn(1)
                ),
                "priority": ["Low", "Medium", "High", "Critical"][
                    hash_fn(2) % 100 // 25
                ],
                "status": ["Open", "In Progress", "Resolved", "Closed"][
                    hash_fn(3) % 100 // 25
                ],
                "created_date": day(hash_fn(4) % 680),
                "resolved_date": resolution_days
                and day(hash_fn(4) % 680 + resolution_days),
                "resolution_time_days": resolution_days,
                "satisfaction_score": (
                    1 + hash_fn(7) % 100 % 5 if hash_fn(7) % 100 > 30 else None
                ),
                "escalated": hash_fn(8) % 100 < 20,
            }

    sampled_customers = [
        customer
        for customer in parse_customer_ids(folder)
        if absolute_hash(customer[0], 40) % 100 < 60
    ]
    expected = with_ids(
        (row for customer in sampled_customers for row in make_tickets(*customer)),
        "ticket_id",
        "TKT%07d",
    )
    assert_same_rows(rows_of(dataset.generate_support_tickets(spark, folder)), expected)


def test_payments(spark, folder):
    methods = ["Credit Card"] * 40 + ["Bank Transfer"] * 30 + ["Electronic Check"] * 30

    def make_payments(customer_id, customer_number):
        for billing_cycle in range(7 + absolute_hash(customer_number, 51) % 18):
            payment_date = day(
                absolute_hash(customer_number, 50) % 300 + 30 * billing_cycle
            )
            hash_fn = partial(absolute_hash, customer_id, payment_date)
            is_failed = hash_fn(2) % 100 < 5
            is_late = hash_fn(3) % 100 < 10 and not is_failed
            yield {
                "customer_id": customer_id,
                "payment_date": payment_date,
                "amount": expected_uniform_value(30, 120, hash_fn(1)),
                "payment_status": "Failed" if is_failed else "Success",
                "late_payment": is_late,
                "days_late": is_late * (1 + hash_fn(4) % 30),
                "payment_method": methods[hash_fn(5) % 100],
            }

    expected = with_ids(
        (
            row
            for customer in parse_customer_ids(folder)
            for row in make_payments(*customer)
        ),
        "payment_id",
        "PAY%08d",
    )
    assert_same_rows(
        rows_of(dataset.generate_billing_payments(spark, folder)), expected
    )


def test_network_measurements(spark, folder):
    def make_measurements(customer_id, customer_number):
        for week in range(11 + absolute_hash(customer_number, 62) % 70):
            measurement_date = day(absolute_hash(customer_number, 61) % 300 + 7 * week)
            hash_fn = partial(absolute_hash, customer_id, measurement_date)
            yield {
                "customer_id": customer_id,
                "measurement_date": measurement_date,
                "avg_download_speed_mbps": expected_uniform_value(10, 190, hash_fn(1)),
                "avg_upload_speed_mbps": expected_uniform_value(5, 45, hash_fn(2)),
                "signal_strength": expected_uniform_value(-110, 60, hash_fn(3)),
                "call_drop_rate": Decimal(hash_fn(4) % 1000).scaleb(-2),
                "network_availability": 95 + Decimal(hash_fn(5) % 500).scaleb(-2),
                "latency_ms": expected_uniform_value(10, 140, hash_fn(6)),
                "tower_distance_km": expected_uniform_value("0.5", "14.5", hash_fn(7)),
            }

    sampled_customers = [
        customer
        for customer in parse_customer_ids(folder)
        if absolute_hash(customer[0], 60) % 100 < 80
    ]
    expected = with_ids(
        (row for customer in sampled_customers for row in make_measurements(*customer)),
        "quality_id",
        "QUA%08d",
    )
    assert_same_rows(rows_of(dataset.generate_network_quality(spark, folder)), expected)


def test_churn_labels(spark, folder):
    customer_numbers = dict(parse_customer_ids(folder))

    def add_churn_label(account):
        hash_fn = partial(absolute_hash, customer_numbers[account["customer_id"]])
        churned = hash_fn(70) % 10000 < 100 * account["churn_probability_score"]
        reasons = [*choices.CHURN_REASONS.chances, "Network Issues"]
        return account | {
            "churned": int(churned),
            "churn_date": (
                date(2024, 10, 30) - timedelta(days=hash_fn(71) % 180)
                if churned
                else None
            ),
            "churn_reason": (
                expected_cascading_choice(
                    hash_fn, 72, [14, 29, 43, 57, 71, 86], reasons
                )
                if churned
                else None
            ),
        }

    scored_accounts = rows_of(
        churn.churn_risk_scores(spark, folder).select(
            "customer_id", "account_id", "churn_probability_score"
        )
    )
    expected = (
        add_churn_label(account)
        for account in scored_accounts
        if account["customer_id"] in customer_numbers
    )
    assert_same_rows(rows_of(dataset.generate_churn_labels(spark, folder)), expected)


@pytest.mark.parametrize("table", CUSTOMER_TABLES)
def test_empty_input_generates_empty_table_with_declared_schema(spark, data, table):
    generated_df = getattr(dataset, f"generate_{table}")(spark, data.path)
    assert generated_df.count() == 0
    assert (
        generated_df.drop("churn_probability_score").dtypes
        == read_table(spark, data.path, table).dtypes
    )


def test_name_lists_are_configurable(spark, awkward):
    names = NameLists(states=WeightedChoice(4, {"North": 100, "Nowhere": 0}))
    customers_df = dataset.generate_customers(spark, awkward, names=names)
    assert set(collect_sorted_tuples(customers_df, "state")) == {("North",)}


def test_weights_must_sum_to_100():
    with pytest.raises(ValueError, match="add up to 100"):
        WeightedChoice(1, {"a": 50, "b": 49})


def test_cascading_choice_splits_remaining_probability():
    assert CascadingChoice(1, {"a": 50, "b": 50}, otherwise="c").shares() == {
        "a": 0.5,
        "b": 0.25,
        "c": 0.25,
    }


def test_long_ids_are_not_truncated(spark):
    ids_df = spark.range(999_999, 1_000_002).select(
        format_padded_id("CUST", col("id"), 6)
    )
    assert collect_sorted_tuples(ids_df) == [
        ("CUST1000000",),
        ("CUST1000001",),
        ("CUST999999",),
    ]


def test_sampler_handles_minimum_hash_value_without_overflow(spark):
    key = -1_923_787_498
    assert absolute_hash(key, 1) == 2**31
    sample_col = HashSampler(col("id").cast("int")).below(1, 100)
    assert collect_sorted_tuples(spark.range(key, key + 1).select(sample_col)) == [
        (48,)
    ]


def test_observed_shares_are_exact_and_close_to_intended_shares(spark, test_data):
    shares = rows_of(dataset.generated_share_check(spark, str(test_data / "sf0.1")))
    customer_count = len(read_input_rows(test_data / "sf0.1", "customers"))
    plans = ["Basic", "Standard", "Premium", "Unlimited"]
    expected_plan_counts = Counter(
        expected_cascading_choice(
            partial(absolute_hash, Bigint(n + 1)), 10, [25, 60, 85], plans
        )
        for n in range(customer_count)
    )

    assert {
        row["label"]: row["customers"]
        for row in shares
        if row["attribute"] == "plan_type"
    } == expected_plan_counts
    assert [row["intended_share"] for row in shares] == [
        0.48,
        0.48,
        0.04,
        0.25,
        0.45,
        0.255,
        0.045,
        0.5,
        0.4,
        0.1,
    ]
    for row in shares:
        standard_error = (
            row["intended_share"] * (1 - row["intended_share"]) / customer_count
        ) ** 0.5
        assert (
            row["observed_share"]
            == row["customers"] / customer_count
            == pytest.approx(row["intended_share"], abs=4 * standard_error)
        )


def test_observed_shares_are_null_for_empty_input(spark, data):
    shares_df = dataset.generated_share_check(spark, data.path)
    assert (
        collect_sorted_tuples(shares_df, "customers", "observed_share")
        == [(0, None)] * 10
    )


def expected_sizes(customer_count):
    rows_per_customer = {name: [] for name in CUSTOMER_TABLES}
    for customer_number in range(1, customer_count + 1):
        hash_fn = partial(absolute_hash, Bigint(customer_number))
        id_hash_fn = partial(absolute_hash, f"CUST{customer_number:06d}")
        row_counts = {
            "usage_data": 4 + hash_fn(31) % 20,
            "support_tickets": (1 + hash_fn(41) % 5) * (id_hash_fn(40) % 100 < 60),
            "billing_payments": 7 + hash_fn(51) % 18,
            "network_quality": (11 + hash_fn(62) % 70) * (id_hash_fn(60) % 100 < 80),
        }
        for name, counts in rows_per_customer.items():
            counts.append(row_counts.get(name, 1))
    table_stats = [
        (name, sum(counts), sum(map(bool, counts)))
        for name, counts in rows_per_customer.items()
    ]
    return sorted(
        [
            *table_stats,
            ("TOTAL", sum(stats[1] for stats in table_stats), customer_count),
        ]
    )


def test_builds_full_dataset_with_5000_customers(spark, output):
    schema = Schema(spark, "whole_dataset", output)
    assert collect_sorted_tuples(dataset.build_dataset(schema, 5000)) == expected_sizes(
        5000
    )
    assert {table.name for table in spark.catalog.listTables("whole_dataset")} == {
        *CUSTOMER_TABLES,
        *VIEWS,
    }
    assert schema.read("churn_labels").agg(avg("churned")).first()[0] == pytest.approx(
        0.37, abs=0.02
    )
    assert schema.read("customer_360").count() == 5000
    assert 110 < schema.read("high_risk_customers").count() < 210


def test_built_dataset_is_valid_input_and_passes_all_quality_checks(spark, output):
    dataset.churn_dataset_build(
        spark, "no data needed", schema="checked_dataset", customers=200, output=output
    )
    checks = rows_of(dataset.customer_data_quality_checks(spark, output))
    assert len(checks) == 17
    assert all(
        check["checked_rows"] >= 200 and check["failed_rows"] == 0 for check in checks
    )


def test_rebuild_after_interruption_produces_same_tables(spark, output, monkeypatch):
    schema = Schema(spark, "rebuilt_dataset", output)
    dataset.build_dataset(schema, 40)
    snapshot = {name: rows_of(schema.read(name)) for name in (*CUSTOMER_TABLES, *VIEWS)}

    def interrupt_build(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dataset, "publish_views", interrupt_build)
        dataset.build_dataset(schema, 7)

    assert collect_sorted_tuples(dataset.build_dataset(schema, 40)) == expected_sizes(
        40
    )
    for name, rows in snapshot.items():
        assert_same_rows(rows_of(schema.read(name)), rows)


def test_builds_dataset_with_no_customers(spark, data):
    assert collect_sorted_tuples(
        dataset.churn_dataset_build(spark, data.path)
    ) == expected_sizes(0)


@pytest.mark.parametrize(("percent", "salt"), [(60, 40), (25, 7)])
def test_sample_keeps_all_rows_for_sampled_customers(
    spark, awkward, no_broadcast, output, percent, salt
):
    counts_df = dataset.consistent_customer_sample(
        spark, awkward, percent=percent, salt=salt, output=output
    )
    ids = (row["customer_id"] for row in read_input_rows(awkward, "customers"))
    sampled_ids = {
        customer_id
        for customer_id in ids
        if absolute_hash(customer_id, salt) % 100 < percent
    }
    sampled_rows = {
        name: [
            row
            for row in read_input_rows(awkward, name)
            if row["customer_id"] in sampled_ids
        ]
        for name in CUSTOMER_TABLES
    }

    for name, rows in sampled_rows.items():
        assert_same_rows(rows_of(read_output_table(counts_df, output, name)), rows)
    table_counts = [
        Counter(row["customer_id"] for row in sampled_rows[name])
        for name in CUSTOMER_TABLES[1:]
    ]
    assert collect_sorted_tuples(counts_df) == sorted(
        (customer_id, *(counts[customer_id] for counts in table_counts))
        for customer_id in sampled_ids
    )
